"""Jobs over the whole request log that look across requests: reply caching and drifting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import drift, reply_cache
from callscope.operators.window import once
from callscope.sources.tables import read_table


def cache_savings(spark: SparkSession, base_dir: str, ttl_seconds: int = reply_cache.DEFAULT_TTL_SECONDS) -> DataFrame:
    """What a reply cache would have saved per model: requests that repeat an earlier one, their cost and waiting time."""
    return reply_cache.cache_savings(once(read_table(spark, base_dir, "llm_requests"), "id"), ttl_seconds)


def model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a model's latency, reply length or feedback is distributed differently from the week before."""
    columns = ["id", "timestamp", "model_name", "is_error", *drift.MEASURES]
    return drift.model_drift(once(read_table(spark, base_dir, "llm_requests").select(*columns), "id"))
