"""Requests that came too late for a stream, and the time buckets they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.metrics import bucket_measures, bucket_start, check_bucket_minutes

# Ids are numbered within their source: source * 10^12 + number.
IDS_PER_SOURCE = 1_000_000_000_000


def with_lateness(requests_once: DataFrame, allowed_minutes: int = 60, block: int = 100_000) -> DataFrame:
    """Add ``late``: whether the newest earlier arrival of the same source is over ``allowed_minutes`` newer.

    The requests of a source arrive in id order. The running maximum is taken within
    blocks of ids and continued from the maxima of earlier blocks, so that one source
    with most of the requests is still the work of many tasks.
    """
    placed = requests_once.withColumns(
        {"_source": F.floor(F.col("id") / IDS_PER_SOURCE), "_block": F.floor(F.col("id") / block)}
    )
    earlier_blocks = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("_source", "_block")
        .agg(F.max("timestamp").alias("_newest"))
        .select("_source", "_block", F.max("_newest").over(earlier_blocks).alias("_before"))
    )
    in_block = Window.partitionBy("_source", "_block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("timestamp").over(in_block), F.col("_before"))
    late = F.col("timestamp") < newest - F.make_dt_interval(mins=F.lit(allowed_minutes))
    joined = placed.join(before, ["_source", "_block"]).withColumn("late", F.coalesce(late, F.lit(False)))
    return joined.select(*requests_once.columns, "late")


def late_buckets(requests_with_lateness: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """The right metrics of every time bucket with late requests, and how many of these it has."""
    check_bucket_minutes(bucket_minutes)
    buckets = requests_with_lateness.groupBy(bucket_start("timestamp", bucket_minutes).alias("bucket_start"))
    counted = buckets.agg(F.count_if("late").alias("late_count"), *bucket_measures())
    return counted.where("late_count > 0")


def replace_rows(stored: DataFrame, corrected: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the rows of ``corrected`` in place of those with the same keys."""
    return stored.join(corrected, keys, "left_anti").select(*stored.columns).unionByName(corrected.select(*stored.columns))
