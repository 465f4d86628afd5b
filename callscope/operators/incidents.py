"""Service incidents: unbroken stretches of time in which a model failed too often or was too slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.enrich import with_thresholds
from callscope.operators.metrics import bucket_start, check_bucket_minutes, exact_sum, ok_latency

MAX_ERROR_PERCENT = 5


def service_incidents(
    requests_once: DataFrame, overrides: DataFrame, bucket_minutes: int = 5, max_error_percent: int = MAX_ERROR_PERCENT
) -> DataFrame:
    """One row per incident and model, with start, end, extent and cause.

    A time bucket is bad if more than ``max_error_percent`` of its requests failed or the mean
    latency of the others is above the model's limit. An incident is a longest run of bad
    buckets next to each other. Requests are reduced to buckets before any ordering, so
    a model's window holds its buckets, not its requests.
    """
    check_bucket_minutes(bucket_minutes)
    buckets = requests_once.groupBy("model_name", bucket_start("timestamp", bucket_minutes).alias("start")).agg(
        F.count("*").alias("requests"),
        F.count_if("is_error").alias("errors"),
        exact_sum(ok_latency()).alias("latency"),
        F.count(ok_latency()).alias("timed"),
    )
    mean = F.try_divide(F.col("latency").cast("double"), F.col("timed"))
    judged = with_thresholds(buckets, overrides).withColumns(
        {
            "many_errors": F.col("errors") * 100 > F.col("requests") * max_error_percent,
            "slow": F.coalesce(mean > F.col("latency_limit_ms"), F.lit(False)),
        }
    )
    width = F.expr(f"INTERVAL {bucket_minutes} MINUTES")
    # Neighbouring buckets keep the same distance to their place in the row of bad buckets.
    place = F.row_number().over(Window.partitionBy("model_name").orderBy("start"))
    bad = judged.where("many_errors OR slow").withColumn("run", F.unix_seconds("start") - place * bucket_minutes * 60)
    total = F.sum("latency").cast("double")
    return bad.groupBy("model_name", "run").agg(
        F.min("start").alias("started_at"),
        (F.max("start") + width).alias("ended_at"),
        F.sum("requests").alias("request_count"),
        F.sum("errors").alias("error_count"),
        F.try_divide(total, F.sum("timed")).alias("avg_latency_ms"),
        F.bool_or("many_errors").alias("high_errors"),
        F.bool_or("slow").alias("high_latency"),
    ).drop("run")
