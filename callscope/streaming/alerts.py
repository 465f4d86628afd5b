"""Threshold alerts with cooldown over the request log read as a stream.

Whether a breach fires depends on all earlier ones in event time, and a request may
arrive late by any amount. So the stream only finds breaches, a small part of the log,
and keeps them in a table of their own. Each micro-batch writes its own partition: a
replayed batch rewrites its rows, and none is lost or counted twice. Once the stream
has read what there is, the cooldown is settled over all breaches found so far, and
the result replaces the outbox in one step. A late breach thus corrects what had fired
before it came, and the outbox always equals the batch job over the same requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callscope.operators.alerts import CHANNELS, DEFAULT_COOLDOWN_SECONDS, alert_cooldown, alert_outbox, threshold_alerts
from callscope.sources.tables import read_stream, read_table
from callscope.sources.versioned import current_table, parquet_or_none, replace_table
from callscope.streaming.runtime import run_available, run_dir, write_batch

BREACH_SCHEMA = (
    "request_id bigint, metric string, alert_type string, timestamp timestamp, model_name string, "
    "value double, threshold double, title string, color string, message string"
)
OUTBOX_SCHEMA = (
    "alert_type string, request_id bigint, channel string, fired_at timestamp, model_name string, "
    "title string, color string, body string"
)


def stream_alerts(
    spark: SparkSession,
    base_dir: str,
    channels: Sequence[str] = (),
    cooldown_seconds: int = DEFAULT_COOLDOWN_SECONDS,
    run: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the request log as a stream to its present end, settle the alerts and return the outbox.

    ``run`` names the folder of an earlier run to continue from its checkpoint.
    """
    unknown = set(channels) - set(CHANNELS)
    if unknown:
        raise ValueError(f"unknown channels {sorted(unknown)}")
    d = run_dir(spark, "stream_alerts", run)
    overrides = read_table(spark, base_dir, "threshold_overrides")
    rows = read_stream(spark, base_dir, "llm_requests", max_files_per_trigger).select(
        "id", "timestamp", "model_name", "latency_ms", "estimated_cost"
    )

    def find_breaches(batch: DataFrame, batch_id: int) -> None:
        write_batch(threshold_alerts(batch, overrides), f"{d}/breaches", batch_id)

    run_available(rows.writeStream.foreachBatch(find_breaches), f"{d}/checkpoint")
    return settle_alerts(spark, d, cooldown_seconds, channels)


def settle_alerts(
    spark: SparkSession, d: str, cooldown_seconds: int = DEFAULT_COOLDOWN_SECONDS, channels: Sequence[str] = ()
) -> DataFrame:
    """Apply the cooldown to all breaches found so far and make the fired alerts the outbox of run folder ``d``."""
    found = parquet_or_none(spark, f"{d}/breaches", f"{BREACH_SCHEMA}, batch_id bigint")
    breaches = spark.createDataFrame([], BREACH_SCHEMA) if found is None else found.drop("batch_id")
    # A request delivered twice breaches its limit once.
    once = breaches.dropDuplicates(["alert_type", "request_id"])
    return replace_table(alert_outbox(alert_cooldown(once, cooldown_seconds), channels), f"{d}/outbox")


def read_outbox(spark: SparkSession, d: str) -> DataFrame:
    """The settled outbox of a run folder; empty before the first settlement."""
    settled = current_table(spark, f"{d}/outbox")
    return spark.createDataFrame([], OUTBOX_SCHEMA) if settled is None else settled
