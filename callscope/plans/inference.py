"""Batch inference: send prompts to a model from the executors and record what came back.

The model client is supplied by the caller as a factory, created once per task
(partition), and called with a bounded number of requests in flight. A failed
call becomes a row with an error and zero tokens; it never fails the task.
``trace_id`` is passed to the client so a retried task can be recognised by the
provider as the same request.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import is_empty_or_null
from callscope.operators.enrich import provider_of
from callscope.operators.templates import render_templates, resolve_templates

DEFAULT_MAX_TOKENS = 1024
REPLY_COLUMNS = "response string, prompt_tokens bigint, completion_tokens bigint, elapsed_ms double, error string"

# A client takes (provider, model, prompt, system, max_tokens, trace_id) and returns
# (text, prompt_tokens, completion_tokens).
Client = Callable[[str, str, str, str | None, int, str | None], tuple[str, int, int]]


def with_prompts(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """The calls that have a prompt to send: the rendered template they name, else the prompt they came with."""
    resolved = resolve_templates(calls, registry)
    filled = F.col("rendered").isNotNull()
    rendered = render_templates(resolved).withColumns(
        {
            "prompt": F.coalesce("rendered", "prompt"),
            "system": F.when(filled, F.col("system_prompt")).otherwise(F.col("system")),
        }
    )
    parts = [calls.where(is_empty_or_null("template_name")), resolved.where(F.col("status") != "ok"), rendered]
    plain, unresolved, templated = (part.select(*calls.columns) for part in parts)
    return plain.union(unresolved).union(templated).where(F.col("prompt").isNotNull())


def _complete_partition(client_factory: Callable[[], Client], max_tokens: int, concurrency: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()

        def one(row: tuple) -> tuple:
            call_id, provider, model, prompt, system, trace_id = row
            start = time.perf_counter()
            try:
                text, p_tokens, c_tokens = client(provider, model, prompt, system, max_tokens, trace_id)
                return (call_id, text, int(p_tokens), int(c_tokens), (time.perf_counter() - start) * 1000.0, None)
            except Exception as exc:  # a failed call is recorded, not raised
                return (call_id, None, 0, 0, (time.perf_counter() - start) * 1000.0, f"{type(exc).__name__}: {exc}")

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                rows = list(
                    zip(
                        pdf["id"].tolist(),
                        pdf["provider"].tolist(),
                        pdf["model_name"].tolist(),
                        pdf["prompt"].tolist(),
                        pdf["system"].tolist(),
                        pdf["trace_id"].tolist(),
                    )
                )
                results = list(pool.map(one, rows))
                yield pd.DataFrame(
                    results,
                    columns=["call_id", "response", "prompt_tokens", "completion_tokens", "elapsed_ms", "error"],
                )

    return run


def complete(
    calls: DataFrame,
    client_factory: Callable[[], Client],
    max_tokens: int = DEFAULT_MAX_TOKENS,
    concurrency: int = 4,
) -> DataFrame:
    """Replies for ``calls`` (id, model_name, prompt, optional system and trace_id), one row per call.

    Model calls are not repeatable: materialise the result (checkpoint or write)
    before using it more than once.
    """
    cols = set(calls.columns)
    staged = calls.select(
        "id",
        provider_of("model_name").alias("provider"),
        "model_name",
        "prompt",
        (F.col("system") if "system" in cols else F.lit(None).cast("string")).alias("system"),
        (F.col("trace_id") if "trace_id" in cols else F.lit(None).cast("string")).alias("trace_id"),
    )
    schema = f"call_id {calls.schema['id'].dataType.simpleString()}, {REPLY_COLUMNS}"
    return staged.mapInPandas(_complete_partition(client_factory, max_tokens, concurrency), schema=schema)


NO_REPLY_ERROR = "no reply recorded for this call"


def recorded_completions(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies taken from a recorded reply table instead of a live model: one row per call,
    a repeated recorded reply counted once, a missing one an error with zero tokens."""
    once = replies.dropDuplicates(["call_id"]).select(
        F.col("call_id").alias("_rid"), "response", "prompt_tokens", "completion_tokens", "elapsed_ms", "error"
    )
    joined = calls.select(F.col("id").alias("call_id")).join(once, F.col("call_id") == F.col("_rid"), "left")
    found = F.col("_rid").isNotNull()
    return joined.select(
        "call_id",
        "response",
        F.when(found, F.col("prompt_tokens")).otherwise(F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.when(found, F.col("completion_tokens")).otherwise(F.lit(0)).cast("bigint").alias("completion_tokens"),
        "elapsed_ms",
        F.when(found, F.col("error")).otherwise(F.lit(NO_REPLY_ERROR)).alias("error"),
    )
