"""Trace spans: one ``llm.generate`` span per logged request, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import char_length
from callscope.operators.enrich import provider_of

SPAN_NAME = "llm.generate"
DEFAULT_MAX_TOKENS = 1024


def request_spans(requests_once: DataFrame, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """Span attributes of each request: model, provider, sizes, tokens, latency, cost, template tag, error."""
    tag = F.when(
        F.col("prompt_template_name").isNotNull(),
        F.concat(F.col("prompt_template_name"), F.lit(":v"), F.col("prompt_template_version").cast("string")),
    )
    return requests_once.select(
        F.col("id").alias("request_id"),
        F.lit(SPAN_NAME).alias("span_name"),
        F.col("timestamp").alias("start_time"),
        "trace_id",
        F.col("model_name").alias("model"),
        provider_of("model_name").alias("provider"),
        F.length("prompt").cast("bigint").alias("prompt_length"),
        F.lit(max_tokens).cast("int").alias("max_tokens"),
        tag.alias("prompt_template"),
        "prompt_tokens",
        "completion_tokens",
        (F.col("prompt_tokens") + F.col("completion_tokens")).cast("bigint").alias("total_tokens"),
        char_length("response").alias("response_length"),
        "latency_ms",
        F.col("estimated_cost").alias("estimated_cost_usd"),
        F.col("is_error").alias("error"),
        F.col("error").alias("error_message"),
    )
