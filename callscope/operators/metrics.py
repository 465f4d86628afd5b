"""Aggregate metrics of the request log: summaries, key figures, buckets, shares, percentiles.

Every operator takes the raw request log and the window parameters, prunes to
the columns it needs, counts each request id once, and aggregates with Spark's
partial + final aggregation. Percentiles use :mod:`callscope.operators.percentiles`
so no group is buffered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_of, pct, round_half_up
from callscope.operators.enrich import DEFAULT_COST_LIMIT_USD, DEFAULT_LATENCY_LIMIT_MS, DEFAULT_PROVIDER
from callscope.operators.percentiles import approx_percentiles, interpolated_percentiles, nearest_rank_percentiles
from callscope.operators.window import DEFAULT_HOURS, AsOf, check_hours, requests_window, within

EXACT = "decimal(38,12)"
# Bucket origin: 2000-01-01 00:00:00 UTC in microseconds since the epoch.
BUCKET_ORIGIN_US = 946_684_800 * 1_000_000


def ok_latency() -> Column:
    """Latency of successful calls, NULL for failed ones."""
    return F.when(~F.col("is_error"), F.col("latency_ms"))


def exact_sum(c: Column | str) -> Column:
    """Sum as decimal so totals do not depend on the order rows are added."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def one_row_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def bucket_start(ts: Column | str, minutes: int, origin_us: int = BUCKET_ORIGIN_US) -> Column:
    """Timestamp floored to a multiple of ``minutes`` counted from ``origin_us``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = minutes * 60 * 1_000_000
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin_us), F.lit(width)))


def minute_of(ts: str = "timestamp") -> Column:
    return F.date_trunc("minute", F.col(ts))


def summary(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    model_name: str | None = None,
) -> DataFrame:
    """One-row summary: volume, mean latency (all rows), nearest-rank p50/p95 (ok rows), cost, tokens, errors."""
    check_hours(hours)
    df = requests_window(
        requests, ["latency_ms", "is_error", "estimated_cost", "total_tokens"], as_of, hours, model_name
    )
    base = df.agg(
        F.count(F.lit(1)).alias("total_requests"),
        mean_of("latency_ms").alias("_avg_latency"),
        exact_sum("estimated_cost").alias("_cost"),
        F.sum("total_tokens").alias("_tokens"),
        mean_of("total_tokens").alias("_avg_tokens"),
        F.count_if(F.col("is_error")).alias("error_count"),
    )
    pcts = nearest_rank_percentiles(df.select(ok_latency().alias("v")), [], "v", [50, 95])
    joined = one_row_key(base).join(one_row_key(pcts), "_one", "left")
    return joined.select(
        F.col("total_requests").cast("bigint"),
        F.coalesce(round_half_up("_avg_latency", 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(round_half_up("p50", 2), F.lit(0.0)).alias("p50_latency_ms"),
        F.coalesce(round_half_up("p95", 2), F.lit(0.0)).alias("p95_latency_ms"),
        F.coalesce(F.round("_cost", 6).cast("double"), F.lit(0.0)).alias("total_cost_usd"),
        F.coalesce(F.col("_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.coalesce(round_half_up("_avg_tokens", 2), F.lit(0.0)).alias("avg_tokens"),
        F.col("error_count").cast("bigint"),
        F.coalesce(round_half_up(pct("error_count", "total_requests"), 2), F.lit(0.0)).alias("error_rate_pct"),
        F.lit(hours).cast("int").alias("hours"),
    )


def kpis(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    model_name: str | None = None,
    percentiles: bool = True,
) -> DataFrame:
    """Dashboard key figures, unrounded; percentiles interpolated over successful latencies.

    With ``percentiles`` False the three percentile columns are NULL and cost nothing,
    for callers such as the health flags that do not read them.
    """
    df = requests_window(
        requests,
        ["latency_ms", "is_error", "estimated_cost", "total_tokens", "feedback_score"],
        as_of,
        hours,
        model_name,
    )
    base = df.agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(~F.col("is_error")).alias("_ok"),
        mean_of(ok_latency()).alias("avg_latency_ms"),
        exact_sum("estimated_cost").alias("_cost"),
        F.count_if(F.col("is_error")).alias("error_count"),
        mean_of("total_tokens").alias("avg_tokens"),
        mean_of("feedback_score").alias("avg_feedback"),
    )
    if percentiles:
        pcts = interpolated_percentiles(
            df.select(ok_latency().alias("v")), [], "v", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]
        )
        joined = one_row_key(base).join(one_row_key(pcts), "_one", "left")
    else:
        joined = base.select("*", *[F.lit(None).cast("double").alias(p) for p in ("p50", "p95", "p99")])

    def pick(name: str) -> Column:
        return F.when(F.col("_ok") == 0, F.lit(0.0)).otherwise(F.col(name)).alias(f"{name}_latency_ms")

    return joined.select(
        F.col("request_count").cast("bigint"),
        F.col("avg_latency_ms"),
        pick("p50"),
        pick("p95"),
        pick("p99"),
        F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)).alias("total_cost"),
        F.col("error_count").cast("bigint"),
        F.coalesce(pct("error_count", "request_count"), F.lit(0.0)).alias("error_rate_pct"),
        F.col("avg_tokens"),
        F.col("avg_feedback"),
    )


def health_flags(kpi_row: DataFrame, overrides: DataFrame, model_name: str | None = None) -> DataFrame:
    """Flags of one kpis row against the limits; a model filter selects that model's overrides."""
    limits = overrides.where(F.col("model_name") == F.lit(model_name)) if model_name else overrides.limit(0)
    limits = limits.select(F.col("latency_ms").alias("_lat"), F.col("cost_usd").alias("_cost"))
    joined = one_row_key(kpi_row).join(one_row_key(limits), "_one", "left")
    lat = F.coalesce(F.col("_lat"), F.lit(DEFAULT_LATENCY_LIMIT_MS))
    cost = F.coalesce(F.col("_cost"), F.lit(DEFAULT_COST_LIMIT_USD))
    return joined.select(
        lat.alias("latency_limit_ms"),
        cost.alias("cost_limit_usd"),
        F.coalesce(F.col("avg_latency_ms") > lat, F.lit(False)).alias("latency_high"),
        F.coalesce(F.col("total_cost") > cost, F.lit(False)).alias("cost_high"),
        F.coalesce(F.col("error_rate_pct") > F.lit(5.0), F.lit(False)).alias("error_high"),
    )


def check_bucket_minutes(bucket_minutes: int) -> int:
    if not isinstance(bucket_minutes, int) or not 1 <= bucket_minutes <= 60:
        raise ValueError(f"bucket_minutes must be an integer in 1..60, got {bucket_minutes!r}")
    return bucket_minutes


def bucket_measures() -> list[Column]:
    """The per-bucket request measures shared by batch and streaming time series."""
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(round_half_up(mean_of(ok_latency()), 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.round(exact_sum("estimated_cost"), 8).cast("double"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.count_if(F.col("is_error")).cast("bigint").alias("error_count"),
    ]


REQUEST_METRIC_COLUMNS = ["timestamp", "latency_ms", "is_error", "estimated_cost", "total_tokens"]


def timeseries(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    bucket_minutes: int = 5,
    model_name: str | None = None,
) -> DataFrame:
    """Sparse per-bucket request metrics, buckets aligned to 2000-01-01 UTC, ascending."""
    check_bucket_minutes(bucket_minutes)
    df = requests_window(requests, REQUEST_METRIC_COLUMNS, as_of, hours, model_name)
    return (
        df.groupBy(bucket_start("timestamp", bucket_minutes).alias("bucket_start"))
        .agg(*bucket_measures())
        .orderBy("bucket_start")
    )


def model_breakdown(requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Per model as stored: volume, ok mean latency, cost, tokens, errors; busiest first."""
    df = requests_window(requests, ["model_name", *REQUEST_METRIC_COLUMNS], as_of, hours)
    out = df.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"),
        F.coalesce(round_half_up(mean_of(ok_latency()), 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(F.round(exact_sum("estimated_cost"), 6).cast("double"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.count_if(F.col("is_error")).cast("bigint").alias("error_count"),
    )
    return out.orderBy(F.col("request_count").desc(), F.col("model_name"))


def nearest_rank_by_model(requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 of ok latency per model; 0 for a model without values."""
    df = requests_window(requests, ["model_name", "latency_ms", "is_error"], as_of, hours)
    out = nearest_rank_percentiles(df.select("model_name", ok_latency().alias("v")), ["model_name"], "v", [50, 95, 99])
    return out.select(
        "model_name",
        F.col("n").cast("bigint"),
        F.col("p50").alias("p50_latency_ms"),
        F.col("p95").alias("p95_latency_ms"),
        F.col("p99").alias("p99_latency_ms"),
    )


def approx_by_model(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Sketch-based p50/p95/p99 of ok latency per model, for logs too large for exact ranks."""
    df = requests_window(requests, ["model_name", "latency_ms", "is_error"], as_of, hours)
    out = approx_percentiles(
        df.select("model_name", ok_latency().alias("v")),
        ["model_name"],
        "v",
        [0.5, 0.95, 0.99],
        ["p50_latency_ms", "p95_latency_ms", "p99_latency_ms"],
        accuracy,
    )
    return out.select("model_name", F.col("n").cast("bigint"), "p50_latency_ms", "p95_latency_ms", "p99_latency_ms")


HISTOGRAM_BINS = 40


def latency_histogram(
    requests: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
    model_name: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Equal-width histogram of ok latency from min to max; the max falls in the last bin."""
    df = requests_window(requests, ["latency_ms", "is_error"], as_of, hours, model_name)
    values = df.select(ok_latency().alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), mean_of("v").alias("mean_latency_ms"), F.count("v").alias("k")
    ).where(F.col("k") > 0)
    p95 = interpolated_percentiles(values, [], "v", [0.95], ["p95_latency_ms"]).select("p95_latency_ms")
    stats = one_row_key(stats).join(one_row_key(p95), "_one").withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    # ``stats`` is a single row by construction, so broadcasting it is bounded.
    binned = one_row_key(values).join(F.broadcast(stats.select("_one", "lo", "w")), "_one")
    index = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    )
    counts = binned.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "w", "mean_latency_ms", "p95_latency_ms")
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean_latency_ms",
            "p95_latency_ms",
        )
        .orderBy("bin")
    )


def _share(df: DataFrame, key: Column, key_name: str, count_name: str, pct_name: str) -> DataFrame:
    counts = df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    # The window runs over one row per group, not over the log.
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn(pct_name, pct(F.col(count_name), total))


def model_share(requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Request count and percent of all requests per model as stored."""
    df = requests_window(requests, ["model_name"], as_of, hours)
    return _share(df, F.col("model_name"), "model_name", "request_count", "share_pct")


def provider_share(requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Shares per stored provider; NULL counts as the default provider (not re-derived)."""
    df = requests_window(requests, ["provider"], as_of, hours)
    return _share(df, F.coalesce(F.col("provider"), F.lit(DEFAULT_PROVIDER)), "provider", "request_count", "share_pct")


def latency_impact(
    requests: DataFrame,
    violations: DataFrame,
    as_of: AsOf = None,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Per minute with both: mean screening latency and mean ok model latency."""
    if as_of is None:
        as_of_req = requests.select(F.max("timestamp")).scalar()
    else:
        as_of_req = as_of
    req = requests_window(requests, ["timestamp", "latency_ms", "is_error"], as_of_req, hours)
    model = (
        req.where(~F.col("is_error") & F.col("latency_ms").isNotNull())
        .groupBy(minute_of().alias("minute"))
        .agg(mean_of("latency_ms").alias("model_latency_ms"))
    )
    guard = (
        within(violations, as_of_req, hours)
        .where(F.col("latency_ms").isNotNull())
        .groupBy(minute_of().alias("minute"))
        .agg(mean_of("latency_ms").alias("guard_latency_ms"))
    )
    return guard.join(model, "minute").select("minute", "guard_latency_ms", "model_latency_ms").orderBy("minute")


def models_seen(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL model names of the whole log, sorted."""
    return requests.select("model_name").where(F.col("model_name").isNotNull()).distinct().orderBy("model_name")


def priced_models(prices: DataFrame) -> DataFrame:
    """Price rows sorted by model name."""
    return prices.select("model_name", "input_price", "output_price").orderBy("model_name")


def error_breakdown(requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS) -> DataFrame:
    """Per model and error message: failed calls, their share of the model's calls, first and last seen."""
    df = requests_window(requests, ["timestamp", "model_name", "is_error", "error"], as_of, hours)
    per = df.groupBy("model_name", "error").agg(
        F.count_if(F.col("is_error")).cast("bigint").alias("error_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(F.col("is_error"), F.col("timestamp"))).alias("first_seen"),
        F.max(F.when(F.col("is_error"), F.col("timestamp"))).alias("last_seen"),
    )
    # The window runs over one row per (model, message), not over the log.
    model_rows = F.sum("_rows").over(Window.partitionBy("model_name"))
    return (
        per.withColumn("share_pct", pct(F.col("error_count"), model_rows))
        .where(F.col("error_count") > 0)
        .select("model_name", "error", "error_count", "share_pct", "first_seen", "last_seen")
        .orderBy(F.col("error_count").desc(), "model_name", "error")
    )
