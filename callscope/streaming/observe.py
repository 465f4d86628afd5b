"""The observe write path over calls arriving as a stream.

Each micro-batch runs the batch write path against the static registry, reply
and price tables and writes its requests, violations and rejects into its own
batch partition. A replayed batch overwrites its own partition, so after any
stop and restart from the checkpoint every call is written exactly once, and
the union of the batches equals the batch job over all calls.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from callscope.operators.guardrails import DEFAULT_POLICY, ScreeningPolicy
from callscope.plans.observe import observe
from callscope.sources.tables import read_stream, read_table
from callscope.streaming.runtime import run_available, run_dir, write_batch

OUTPUTS = ("requests", "violations", "rejects")


def stream_observe_calls(
    spark: SparkSession,
    base_dir: str,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    run: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Observe calls as they arrive; returns the request table written so far."""
    d = run_dir(spark, "stream_observe_calls", run)
    registry = read_table(spark, base_dir, "prompt_templates")
    replies = read_table(spark, base_dir, "model_replies")
    prices = read_table(spark, base_dir, "model_prices")
    calls = read_stream(spark, base_dir, "call_inputs", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        kept: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            # Screened texts are kept for the three writes of this batch; a lost block is
            # recomputed from the batch, which the stream can replay.
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        result = observe(batch, registry, replies, prices, policy=policy, materialize=keep)
        try:
            for name in OUTPUTS:
                write_batch(result[name], f"{d}/{name}", batch_id)
        finally:
            for df in kept:
                df.unpersist()

    run_available(calls.writeStream.foreachBatch(process), f"{d}/checkpoint")
    return read_output(spark, d, "requests")


def read_output(spark: SparkSession, d: str, name: str) -> DataFrame:
    """One output table (requests, violations or rejects) of a streamed observe run."""
    return spark.read.parquet(f"{d}/{name}").drop("batch_id")
