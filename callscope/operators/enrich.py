"""Per-call enrichment: provider, usage columns, cost, and alert limits.

All of these are narrow projections or joins to small dimensions (prices,
threshold overrides); the fact rows are never shuffled for them. The dimension
joins carry no broadcast hint: Spark broadcasts them when their measured size
is under its broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import char_length, col_of
from callscope.schemas import MONEY

# Lower-cased model-name prefixes and the provider they select; anything else is anthropic.
PROVIDER_PREFIXES: list[tuple[str, tuple[str, ...]]] = [
    ("openai", ("gpt-", "o1", "o3", "o4-")),
    ("google", ("gemini-",)),
    ("mistral", ("mistral-", "mixtral-", "codestral-", "pixtral-")),
]
DEFAULT_PROVIDER = "anthropic"

# USD per million tokens for models missing from the price list.
DEFAULT_INPUT_PRICE = "3.00"
DEFAULT_OUTPUT_PRICE = "15.00"

# Global alert limits; per-model overrides replace each one separately.
DEFAULT_LATENCY_LIMIT_MS = 5000.0
DEFAULT_COST_LIMIT_USD = 0.10


def provider_of(model_name: Column | str) -> Column:
    """Provider from the lower-cased model name (not trimmed)."""
    name = F.lower(col_of(model_name))
    expr = None
    for provider, prefixes in PROVIDER_PREFIXES:
        cond = None
        for prefix in prefixes:
            c = name.startswith(prefix)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(provider)) if expr is None else expr.when(cond, F.lit(provider))
    return expr.otherwise(F.lit(DEFAULT_PROVIDER))


def with_provider(df: DataFrame, model_col: str = "model_name", out_col: str = "provider") -> DataFrame:
    """Add the provider derived from the model name."""
    return df.withColumn(out_col, provider_of(model_col))


def variables_or_null(variables_json: Column | str) -> Column:
    """The variables JSON text, or NULL when it is NULL or an empty JSON object."""
    v = col_of(variables_json)
    parsed = F.try_parse_json(v)
    empty = F.coalesce(F.schema_of_variant(parsed) == F.lit("OBJECT<>"), F.lit(False))
    return F.when(v.isNull() | empty, F.lit(None).cast("string")).otherwise(v)


def usage_columns(
    prompt_tokens: str = "prompt_tokens",
    completion_tokens: str = "completion_tokens",
    error: str = "error",
    elapsed: str = "elapsed_ms",
    response: str = "response",
) -> dict[str, Column]:
    """Usage columns of one reply: totals, error flag, latency (NULL on error), response length."""
    failed = F.col(error).isNotNull()
    return {
        "total_tokens": (F.col(prompt_tokens) + F.col(completion_tokens)).cast("bigint"),
        "is_error": failed,
        "latency_ms": F.when(failed, F.lit(None).cast("double")).otherwise(F.col(elapsed).cast("double")),
        "response_length": char_length(response),
    }


def price_list(prices: DataFrame) -> DataFrame:
    return prices.select(
        F.col("model_name").alias("_price_model"),
        F.col("input_price").alias("_input_price"),
        F.col("output_price").alias("_output_price"),
    )


def with_cost(
    df: DataFrame,
    prices: DataFrame,
    model_col: str = "model_name",
    prompt_tokens: str = "prompt_tokens",
    completion_tokens: str = "completion_tokens",
    out_col: str = "estimated_cost",
    priced_col: str | None = "priced",
) -> DataFrame:
    """Add the call's cost in USD as decimal(18,8): tokens x price per million, rounded half-up.

    The model name must equal a price row exactly; otherwise the default prices apply.
    NULL token counts count as 0.
    """
    joined = df.join(price_list(prices), F.col(model_col) == F.col("_price_model"), "left")
    p_in = F.coalesce(F.col("_input_price"), F.lit(DEFAULT_INPUT_PRICE).cast("decimal(10,4)"))
    p_out = F.coalesce(F.col("_output_price"), F.lit(DEFAULT_OUTPUT_PRICE).cast("decimal(10,4)"))
    tin = F.coalesce(F.col(prompt_tokens), F.lit(0)).cast("decimal(20,0)")
    tout = F.coalesce(F.col(completion_tokens), F.lit(0)).cast("decimal(20,0)")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    cost = F.round(tin * p_in / million + tout * p_out / million, 8).cast(MONEY)
    out = joined.withColumn(out_col, cost)
    if priced_col:
        out = out.withColumn(priced_col, F.col("_price_model").isNotNull())
    return out.drop("_price_model", "_input_price", "_output_price")


def limits_for(overrides: DataFrame) -> DataFrame:
    """Per-model limits from an override table, each NULL limit falling back on its own."""
    return overrides.select(
        F.col("model_name").alias("_limit_model"),
        F.coalesce(F.col("latency_ms"), F.lit(DEFAULT_LATENCY_LIMIT_MS)).alias("latency_limit_ms"),
        F.coalesce(F.col("cost_usd"), F.lit(DEFAULT_COST_LIMIT_USD)).alias("cost_limit_usd"),
    )


def with_thresholds(df: DataFrame, overrides: DataFrame, model_col: str = "model_name") -> DataFrame:
    """Add ``latency_limit_ms``, ``cost_limit_usd`` and ``overridden`` for each row's model (exact name)."""
    joined = df.join(limits_for(overrides), F.col(model_col) == F.col("_limit_model"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("latency_limit_ms"), F.lit(DEFAULT_LATENCY_LIMIT_MS)).alias("latency_limit_ms"),
        F.coalesce(F.col("cost_limit_usd"), F.lit(DEFAULT_COST_LIMIT_USD)).alias("cost_limit_usd"),
        F.col("_limit_model").isNotNull().alias("overridden"),
    )
