"""Per-minute series of the request log, sparse or zero-filled, and what is derived from them.

Rows are aggregated to minutes first; only those per-minute rows (at most one
per minute of the window, 43,200 for thirty days) ever meet a window function
without a partition key, so the ordered steps never touch raw requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_of
from callscope.operators.metrics import EXACT, minute_of, ok_latency
from callscope.operators.percentiles import interpolated_percentiles
from callscope.operators.window import DEFAULT_HOURS, AsOf, requests_window

TREND_POINTS = 30


def _minutes(requests: DataFrame, columns: list[str], as_of: AsOf, hours: int, model_name: str | None) -> DataFrame:
    df = requests_window(requests, ["timestamp", *columns], as_of, hours, model_name)
    return df.withColumn("minute", minute_of())


def _ok_minutes(requests: DataFrame, as_of: AsOf, hours: int, model_name: str | None) -> DataFrame:
    df = _minutes(requests, ["latency_ms", "is_error"], as_of, hours, model_name)
    return df.select("minute", ok_latency().alias("v")).where(F.col("v").isNotNull())


def latency_means(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Per minute with ok latencies: the mean only (what minute anomalies need)."""
    ok = _ok_minutes(requests, as_of, hours, model_name)
    return ok.groupBy("minute").agg(mean_of("v").alias("avg_latency_ms"))


def latency_series(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Per minute with ok latencies: mean and interpolated p95, ascending."""
    ok = _ok_minutes(requests, as_of, hours, model_name)
    means = ok.groupBy("minute").agg(mean_of("v").alias("avg_latency_ms"))
    p95 = interpolated_percentiles(ok, ["minute"], "v", [0.95], ["p95_latency_ms"])
    return means.join(p95.select("minute", "p95_latency_ms"), "minute").orderBy("minute")


def dense_minutes(per_minute: DataFrame, fill: dict[str, Column]) -> DataFrame:
    """Every minute from the first to the last of ``per_minute``, missing measures filled.

    The grid comes from the two end points, so its size is bounded by the window
    length, not by the number of requests.
    """
    ends = per_minute.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")).where(F.col("lo").isNotNull())
    grid = ends.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    joined = grid.join(per_minute, "minute", "left")
    return joined.select("minute", *[F.coalesce(F.col(name), value).alias(name) for name, value in fill.items()])


def _cost_per_minute(requests: DataFrame, as_of: AsOf, hours: int, model_name: str | None) -> DataFrame:
    df = _minutes(requests, ["estimated_cost"], as_of, hours, model_name)
    per_minute = df.groupBy("minute").agg(F.sum(F.col("estimated_cost").cast(EXACT)).alias("cost"))
    return dense_minutes(per_minute, {"cost": F.lit(0).cast(EXACT)})


def cost_series(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Zero-filled per-minute total cost."""
    dense = _cost_per_minute(requests, as_of, hours, model_name)
    return dense.select("minute", F.col("cost").cast("double").alias("cost")).orderBy("minute")


def token_series(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Zero-filled per-minute prompt and completion token sums."""
    df = _minutes(requests, ["prompt_tokens", "completion_tokens"], as_of, hours, model_name)
    per_minute = df.groupBy("minute").agg(
        F.sum("prompt_tokens").alias("prompt_tokens"), F.sum("completion_tokens").alias("completion_tokens")
    )
    dense = dense_minutes(per_minute, {"prompt_tokens": F.lit(0), "completion_tokens": F.lit(0)})
    return dense.select(
        "minute", F.col("prompt_tokens").cast("bigint"), F.col("completion_tokens").cast("bigint")
    ).orderBy("minute")


def request_rate(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Zero-filled per-minute request counts."""
    df = _minutes(requests, [], as_of, hours, model_name)
    per_minute = df.groupBy("minute").agg(F.count(F.lit(1)).alias("request_count"))
    dense = dense_minutes(per_minute, {"request_count": F.lit(0)})
    return dense.select("minute", F.col("request_count").cast("bigint")).orderBy("minute")


def _cumulative(requests: DataFrame, as_of: AsOf, hours: int, model_name: str | None) -> DataFrame:
    dense = _cost_per_minute(requests, as_of, hours, model_name)
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select(
        "minute",
        "cost",
        F.sum("cost").over(upto).alias("cumulative_cost"),
        (F.row_number().over(Window.orderBy("minute")) - 1).alias("x"),
    )


def cumulative_cost(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Running total of the zero-filled per-minute cost (exact decimal sums)."""
    cum = _cumulative(requests, as_of, hours, model_name)
    return cum.select(
        "minute", F.col("cost").cast("double").alias("cost"), F.col("cumulative_cost").cast("double")
    ).orderBy("minute")


def cost_forecast(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, model_name: str | None = None
) -> DataFrame:
    """Least-squares line through the cumulative cost, extended h = max(6, n // 4) minutes."""
    cum = _cumulative(requests, as_of, hours, model_name).select(
        "minute", F.col("cumulative_cost").cast("decimal(24,12)").alias("y"), "x"
    )
    # Centred fit from exact sums: with x' = 2x - (n - 1), sum x' = 0 and sum x'^2 = (n^3 - n) / 3,
    # so b = 2 sum(x' y) / sum(x'^2) and a = mean(y) - b (n - 1) / 2, whatever the row order.
    ends = cum.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_sy"), F.max("minute").alias("last")).where(
        F.col("n") >= 4
    )
    # Narrow decimal operands keep the product exact (35 digits, 12 places).
    centred = (F.lit(2) * F.col("x") - (F.col("n") - 1)).cast("decimal(10,0)")
    sums = (
        cum.withColumn("_one", F.lit(1))
        .join(F.broadcast(ends.withColumn("_one", F.lit(1))), "_one")
        .groupBy("n", "_sy", "last")
        .agg(F.sum(centred * F.col("y")).alias("_sxy"))
    )
    n = F.col("n").cast("double")
    b = F.lit(2.0) * F.col("_sxy").cast("double") / ((n * n * n - n) / F.lit(3.0))
    fit = sums.select(
        "n",
        "last",
        b.alias("b"),
        (F.col("_sy").cast("double") / n - b * ((n - F.lit(1.0)) / F.lit(2.0))).alias("a"),
    )
    steps = fit.select(
        "a",
        "b",
        "n",
        "last",
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(6), F.floor(F.col("n") / 4).cast("int")))).alias("step"),
    )
    x = (F.col("n") - 1 + F.col("step")).cast("double")
    return steps.select(
        F.col("step").cast("int"),
        (F.col("last") + F.make_dt_interval(mins=F.col("step"))).alias("minute"),
        (F.col("a") + F.col("b") * x).alias("forecast_cost"),
    ).orderBy("step")


def recent_trend(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    model_name: str | None = None,
    points: int = TREND_POINTS,
) -> DataFrame:
    """Latest ``points`` per-minute values of four sparkline measures; rank 1 is the latest minute."""
    df = _minutes(
        requests, ["latency_ms", "is_error", "estimated_cost", "total_tokens"], as_of, hours, model_name
    )
    per_minute = df.groupBy("minute").agg(
        mean_of(ok_latency()).alias("latency"),
        mean_of("estimated_cost", 10).alias("cost"),
        mean_of("total_tokens").alias("tokens"),
        F.count(F.lit(1)).alias("requests"),
    )
    sparse = per_minute.select(
        "minute",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("latency", "cost", "tokens")]
            )
        ).alias("_m"),
    ).select("minute", "_m.measure", "_m.value").where(F.col("value").isNotNull())
    counts = dense_minutes(per_minute.select("minute", "requests"), {"requests": F.lit(0)}).select(
        "minute", F.lit("requests").alias("measure"), F.col("requests").cast("double").alias("value")
    )
    both = sparse.unionByName(counts)
    latest = Window.partitionBy("measure").orderBy(F.col("minute").desc())
    ranked = both.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= points)
    return ranked.select("measure", F.col("rank").cast("int"), "minute", "value").orderBy("measure", "rank")
