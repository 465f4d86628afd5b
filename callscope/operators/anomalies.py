"""z-score anomalies of minutes and of single requests.

Statistics are one-row aggregates; joining them back to the rows is a
broadcast of a single row, so the request rows are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_of, sample_sd, squared_deviation_sum
from callscope.operators.series import latency_means
from callscope.operators.window import DEFAULT_HOURS, AsOf, requests_window

Z_LIMIT = 2.5
SEVERE_Z = 3.5
MIN_OK_ROWS = 5
TOP_N = 20
# Decimal places kept when summing per-minute means exactly.
MEAN_SCALE = 10


def _z(value: Column, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd, a zero deviation counting as 1; NULL when sd is undefined."""
    sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return (value - mean) / sd


def _with_one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def bucket_anomalies(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Minutes whose mean ok latency is more than 2.5 sample deviations from the mean of all minutes."""
    return minute_anomalies(latency_means(requests, as_of, hours, model_name))


def minute_anomalies(latency_minutes: DataFrame) -> DataFrame:
    """Outlying minutes of an already computed per-minute latency series."""
    minutes = latency_minutes.select("minute", "avg_latency_ms")
    v = F.col("avg_latency_ms")
    means = minutes.agg(mean_of(v, MEAN_SCALE).alias("m"), F.count(v).alias("k"))
    with_mean = _with_one(minutes).join(F.broadcast(_with_one(means)), "_one")
    spread_ = with_mean.groupBy("_one", "m", "k").agg(squared_deviation_sum(v, F.col("m")).alias("_ss"))
    stats = spread_.select("_one", "m", sample_sd(F.col("_ss"), F.col("k")).alias("s"))
    joined = _with_one(minutes).join(F.broadcast(stats), "_one")
    z = _z(v, F.col("m"), F.col("s"))
    return (
        joined.select("minute", "avg_latency_ms", z.alias("z"))
        .where(F.abs(F.col("z")) > Z_LIMIT)
        .orderBy("minute")
    )


def scored_requests(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Window rows with latency z (ok rows) and cost z (all rows); empty below five ok rows."""
    df = requests_window(
        requests, ["timestamp", "model_name", "latency_ms", "estimated_cost", "is_error"], as_of, hours, model_name
    )
    ok_lat = F.when(~F.col("is_error"), F.col("latency_ms"))
    cost = F.col("estimated_cost")
    means = df.agg(
        F.count_if(~F.col("is_error")).alias("_ok_rows"),
        mean_of(ok_lat).alias("_lm"),
        F.count(ok_lat).alias("_ln"),
        mean_of(cost, 10).alias("_cm"),
        F.count(cost).alias("_cn"),
    ).where(F.col("_ok_rows") >= MIN_OK_ROWS)
    # Two passes over the window: exact means first, then exact sums of squared deviations,
    # so the deviations do not depend on how partitions are combined. Both are one row.
    keyed = _with_one(df).join(F.broadcast(_with_one(means)), "_one")
    spreads = keyed.groupBy("_one", "_lm", "_ln", "_cm", "_cn").agg(
        squared_deviation_sum(ok_lat, F.col("_lm")).alias("_lss"),
        squared_deviation_sum(cost, F.col("_cm"), 18).alias("_css"),
    )
    stats = spreads.select(
        "_one",
        "_lm",
        sample_sd(F.col("_lss"), F.col("_ln")).alias("_ls"),
        "_cm",
        sample_sd(F.col("_css"), F.col("_cn")).alias("_cs"),
    )
    joined = _with_one(df).join(F.broadcast(stats), "_one")
    return joined.select(
        "id",
        "timestamp",
        "model_name",
        "latency_ms",
        "estimated_cost",
        "is_error",
        F.when(~F.col("is_error"), _z(F.col("latency_ms"), F.col("_lm"), F.col("_ls"))).alias("latency_z"),
        _z(F.col("estimated_cost"), F.col("_cm"), F.col("_cs")).alias("cost_z"),
    )


def _flagged(scored: DataFrame) -> DataFrame:
    lat = F.coalesce(F.abs(F.col("latency_z")) > Z_LIMIT, F.lit(False))
    cost = F.coalesce(F.abs(F.col("cost_z")) > Z_LIMIT, F.lit(False))
    return scored.withColumn("_lat_flag", lat).withColumn("_cost_flag", cost)


def request_anomalies(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """One row per anomalous request; a latency outlier wins over a cost outlier."""
    flagged = _flagged(scored_requests(requests, as_of, hours, model_name))
    return flagged.where(F.col("_lat_flag") | F.col("_cost_flag")).select(
        "id",
        "timestamp",
        "model_name",
        "latency_ms",
        F.col("estimated_cost").cast("double").alias("estimated_cost"),
        F.when(F.col("_lat_flag"), F.lit("Latency")).otherwise(F.lit("Cost")).alias("signal"),
        F.when(F.col("_lat_flag"), F.col("latency_z")).otherwise(F.col("cost_z")).alias("z_score"),
    )


def anomaly_summary(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """One row: anomalies after merging, spikes of each kind before merging, worst |z|, severity."""
    flagged = _flagged(scored_requests(requests, as_of, hours, model_name))
    z = F.when(F.col("_lat_flag"), F.col("latency_z")).when(F.col("_cost_flag"), F.col("cost_z"))
    agg = flagged.agg(
        F.count_if(F.col("_lat_flag") | F.col("_cost_flag")).cast("bigint").alias("n_anomalies"),
        F.count_if(F.col("_lat_flag")).cast("bigint").alias("latency_spikes"),
        F.count_if(F.col("_cost_flag")).cast("bigint").alias("cost_spikes"),
        F.coalesce(F.max(F.abs(z)), F.lit(0.0)).alias("worst_abs_z"),
    )
    return agg.withColumn("severe", F.col("worst_abs_z") > SEVERE_Z)


def top_anomalies(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    model_name: str | None = None,
    n: int = TOP_N,
) -> DataFrame:
    """The ``n`` anomalies with the largest |z|, ties by id; planned as a top-k, not a full sort."""
    anomalies = request_anomalies(requests, as_of, hours, model_name)
    top = anomalies.orderBy(F.abs(F.col("z_score")).desc(), F.col("id").asc()).limit(n)
    order = Window.orderBy(F.abs(F.col("z_score")).desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *anomalies.columns).orderBy("rank")
