"""Live bucket tables over the logs read as streams.

Copies of a request are dropped with ``dropDuplicatesWithinWatermark`` and
late rows are kept while they are within the lateness bound. Buckets are
event-time windows, so Spark evicts a bucket's state once the watermark has
passed it. Each micro-batch writes the buckets it changed (update mode) into
its own batch partition; the current table keeps, per bucket, the row of the
latest batch. A restart replays at most the unfinished batch, which rewrites
its own partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.metrics import BUCKET_ORIGIN_US, REQUEST_METRIC_COLUMNS, bucket_measures, check_bucket_minutes, ok_latency
from callscope.operators.violations import VIOLATION_BUCKET_MINUTES
from callscope.sources.tables import read_stream
from callscope.streaming.runtime import latest_per_key, run_available, run_dir, write_batch

# Rows arrive up to 48 hours late; the watermark allows a margin beyond that.
LATENESS = "49 hours"


def _window(minutes: int, origin_us: int) -> tuple[str, str, str]:
    width_s = minutes * 60
    offset_s = (origin_us // 1_000_000) % width_s
    return f"{width_s} seconds", f"{width_s} seconds", f"{offset_s} seconds"


def _requests_stream(spark: SparkSession, base_dir: str, columns: list[str], max_files: int | None) -> DataFrame:
    stream = read_stream(spark, base_dir, "llm_requests", max_files).select("id", *columns)
    return stream.withWatermark("timestamp", LATENESS).dropDuplicatesWithinWatermark(["id"])


def _bucket_sink(table: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return sink


def live_request_metrics(
    spark: SparkSession,
    base_dir: str,
    bucket_minutes: int = 5,
    run: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the request log into a bucket table of request metrics; returns the current table."""
    check_bucket_minutes(bucket_minutes)
    d = run_dir(spark, "live_request_metrics", run)
    rows = _requests_stream(spark, base_dir, REQUEST_METRIC_COLUMNS, max_files_per_trigger)
    buckets = rows.groupBy(F.window("timestamp", *_window(bucket_minutes, BUCKET_ORIGIN_US)).alias("w")).agg(
        *bucket_measures()
    )
    out = buckets.select(F.col("w.start").alias("bucket_start"), *[c for c in buckets.columns if c != "w"])
    run_available(out.writeStream.outputMode("update").foreachBatch(_bucket_sink(f"{d}/table")), f"{d}/checkpoint")
    return current_buckets(spark, f"{d}/table", ["bucket_start"])


def live_violation_counts(
    spark: SparkSession, base_dir: str, run: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the violation log into per-bucket, per-type counts, late rows included; returns the current table."""
    d = run_dir(spark, "live_violation_counts", run)
    rows = read_stream(spark, base_dir, "guardrail_logs", max_files_per_trigger).select(
        "id", "timestamp", "violation_type"
    )
    # The violation log carries no lateness bound, so no row may be dropped as late: bucket
    # state is kept without a watermark. It grows with the number of 5-minute buckets
    # and types (about 100,000 buckets a year), not with the number of rows.
    counts = rows.groupBy(F.window("timestamp", *_window(VIOLATION_BUCKET_MINUTES, 0)).alias("w"), "violation_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("violation_count")
    )
    out = counts.select(F.col("w.start").alias("bucket_start"), "violation_type", "violation_count")
    run_available(out.writeStream.outputMode("update").foreachBatch(_bucket_sink(f"{d}/table")), f"{d}/checkpoint")
    return current_buckets(spark, f"{d}/table", ["bucket_start", "violation_type"])


def stream_latency_percentiles(
    spark: SparkSession,
    base_dir: str,
    accuracy: int = 10_000,
    run: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream per 5-minute bucket and model: exact count and sketch p95 of successful latency."""
    d = run_dir(spark, "stream_latency_percentiles", run)
    rows = _requests_stream(spark, base_dir, ["timestamp", "model_name", "latency_ms", "is_error"], max_files_per_trigger)
    ok = rows.select("timestamp", "model_name", ok_latency().alias("v")).where(F.col("v").isNotNull())
    agg = ok.groupBy(F.window("timestamp", *_window(5, 0)).alias("w"), "model_name").agg(
        F.count("v").cast("bigint").alias("n"), F.percentile_approx("v", 0.95, accuracy).alias("p95_latency_ms")
    )
    out = agg.select(F.col("w.start").alias("bucket_start"), "model_name", "n", "p95_latency_ms")
    run_available(out.writeStream.outputMode("update").foreachBatch(_bucket_sink(f"{d}/table")), f"{d}/checkpoint")
    return current_buckets(spark, f"{d}/table", ["bucket_start", "model_name"])


def current_buckets(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current bucket table: per key, the values written by the latest micro-batch."""
    return latest_per_key(spark.read.parquet(table), keys).orderBy(*keys)
