"""Threshold alerts, per-type cooldown, and the outbox of channel messages.

Breaches are found with a narrow projection and a join to the small override
table. The cooldown is a sequential rule per alert type (a breach fires only if
the last *fired* one is old enough), so it cannot be a window aggregate: breaches
are hash-partitioned by type, sorted inside each partition, and folded by one
pass over Arrow batches that keeps only the last fired time per type. Memory
stays bounded by the number of types, and the sort spills like any Spark sort.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.numbers import fixed
from callscope.operators.cooldown import fired_chain
from callscope.operators.enrich import provider_of, with_thresholds

DEFAULT_COOLDOWN_SECONDS = 300
CHANNELS = ("slack", "discord", "pagerduty", "teams")
FALLBACK_CHANNEL = "log"

ALERT_COLUMNS = [
    "request_id",
    "metric",
    "alert_type",
    "timestamp",
    "model_name",
    "value",
    "threshold",
    "title",
    "color",
    "message",
]


def _latency_message(value: Column, limit: Column) -> Column:
    return F.concat(
        F.lit("Request took "), F.format_number(value, 0), F.lit("ms — threshold is "), F.format_number(limit, 0), F.lit("ms")
    )


def _cost_message(value: Column, limit: Column) -> Column:
    return F.concat(
        F.lit("Request cost $"),
        fixed(value, 6),
        F.lit(" — threshold is $"),
        fixed(limit, 2),
    )


def threshold_alerts(requests_once: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per breach: latency above its limit, cost above its limit; NULLs and equality never breach."""
    df = requests_once.select(
        F.col("id").alias("request_id"), "timestamp", "model_name", "latency_ms", F.col("estimated_cost").cast("double")
    )
    df = with_thresholds(df, overrides)
    lat, cost = F.col("latency_ms"), F.col("estimated_cost")
    lat_limit, cost_limit = F.col("latency_limit_ms"), F.col("cost_limit_usd")
    breaches = F.array_compact(
        F.array(
            F.when(
                lat > lat_limit,
                F.struct(
                    F.lit("latency").alias("metric"),
                    F.concat(F.lit("high_latency_"), F.col("model_name")).alias("alert_type"),
                    lat.alias("value"),
                    lat_limit.alias("threshold"),
                    F.lit("High Latency Alert").alias("title"),
                    F.lit("danger").alias("color"),
                    _latency_message(lat, lat_limit).alias("message"),
                ),
            ),
            F.when(
                cost > cost_limit,
                F.struct(
                    F.lit("cost").alias("metric"),
                    F.concat(F.lit("high_cost_"), F.col("model_name")).alias("alert_type"),
                    cost.alias("value"),
                    cost_limit.alias("threshold"),
                    F.lit("High Cost Alert").alias("title"),
                    F.lit("warning").alias("color"),
                    _cost_message(cost, cost_limit).alias("message"),
                ),
            ),
        )
    )
    out = df.select("request_id", "timestamp", "model_name", F.inline(breaches))
    return out.select(*ALERT_COLUMNS)


def _cooldown_fold(cooldown_us: int):
    """Keep the rows that fire; rows arrive sorted by (alert_type, ts_us, request_id).

    Within a run of one alert type the next fire is the first breach at or after
    the last fire plus the cooldown, found by binary search, so the work per batch
    is one step per fired alert, not per breach. A row with ``_prior`` true is an
    alert that fired in an earlier run: it sets the clock and is not emitted again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_fired: dict[str, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            types = pdf["alert_type"].to_numpy(dtype=object)
            stamps = pdf["ts_us"].to_numpy(dtype=np.int64)
            prior = pdf["_prior"].to_numpy(dtype=bool)
            keep = np.zeros(len(pdf), dtype=bool)
            cuts = np.flatnonzero(types[1:] != types[:-1]) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(pdf)]):
                alert_type = types[lo]
                last = last_fired.get(alert_type)
                carried = prior[lo:hi]
                if carried.any():
                    newest = int(stamps[lo:hi][carried].max())
                    last = newest if last is None else max(last, newest)
                positions = np.flatnonzero(~carried) + lo
                times = stamps[positions]
                i = 0 if last is None else int(np.searchsorted(times, last + cooldown_us, side="left"))
                while i < len(times):
                    keep[positions[i]] = True
                    last = int(times[i])
                    i = max(i + 1, int(np.searchsorted(times, last + cooldown_us, side="left")))
                if last is not None:
                    last_fired[alert_type] = last
            yield pdf[keep]

    return run


# Alert types with more breaches than this are not folded by one task but resolved
# by the parallel chain search in :mod:`callscope.operators.cooldown`.
HOT_TYPE_BREACHES = 20_000_000


def _fold(alerts: DataFrame, cooldown_seconds: int, last_fired: DataFrame | None) -> DataFrame:
    staged = alerts.withColumn("ts_us", F.unix_micros("timestamp")).drop("timestamp").withColumn("_prior", F.lit(False))
    if last_fired is not None:
        carried = last_fired.select(
            F.col("alert_type"), F.col("last_fired_us").alias("ts_us"), F.lit(True).alias("_prior")
        )
        staged = staged.unionByName(carried, allowMissingColumns=True)
    ordered = staged.repartition("alert_type").sortWithinPartitions(
        "alert_type", "ts_us", F.col("_prior").desc(), "request_id"
    )
    fired = ordered.mapInPandas(_cooldown_fold(int(cooldown_seconds) * 1_000_000), schema=staged.schema)
    return (
        fired.withColumn("fired_at", F.timestamp_micros("ts_us"))
        .drop("ts_us", "_prior")
        .withColumn("timestamp", F.col("fired_at"))
    )


def _chain(alerts: DataFrame, cooldown_seconds: int) -> DataFrame:
    nodes = alerts.select("alert_type", F.col("request_id").alias("node"), F.unix_micros("timestamp").alias("ts_us"))
    fired = fired_chain(nodes, int(cooldown_seconds) * 1_000_000).withColumnRenamed("node", "request_id")
    return alerts.join(fired, ["alert_type", "request_id"], "left_semi").withColumn("fired_at", F.col("timestamp"))


def alert_cooldown(
    alerts: DataFrame,
    cooldown_seconds: int = DEFAULT_COOLDOWN_SECONDS,
    last_fired: DataFrame | None = None,
    hot_type_breaches: int | None = HOT_TYPE_BREACHES,
) -> DataFrame:
    """Breaches that fire: per alert type in (timestamp, request_id) order, at least ``cooldown_seconds``
    after the last fired one. Returns the alert columns of the fired rows plus ``fired_at``.

    ``last_fired`` (alert_type, last_fired_us) carries the clock of earlier runs. Types with
    more than ``hot_type_breaches`` breaches are resolved in parallel instead of by one task
    (one small count per type decides; None always folds).
    """
    if last_fired is not None or hot_type_breaches is None:
        return _fold(alerts, cooldown_seconds, last_fired)
    alerts = alerts.persist(StorageLevel.MEMORY_AND_DISK)
    hot = [
        r["alert_type"]
        for r in alerts.groupBy("alert_type").count().where(F.col("count") > hot_type_breaches).collect()
    ]
    if not hot:
        return _fold(alerts, cooldown_seconds, None)
    is_hot = F.col("alert_type").isin(hot)
    cold = _fold(alerts.where(~is_hot), cooldown_seconds, None)
    return cold.unionByName(_chain(alerts.where(is_hot), cooldown_seconds).select(*cold.columns))


def _detail_map() -> Column:
    lat = F.col("metric") == "latency"
    value = F.when(lat, F.concat(F.format_number("value", 0), F.lit(" ms"))).otherwise(
        F.concat(F.lit("$"), fixed("value", 6))
    )
    threshold = F.when(lat, F.concat(F.format_number("threshold", 0), F.lit(" ms"))).otherwise(
        F.concat(F.lit("$"), fixed("threshold", 2))
    )
    label = F.when(lat, F.lit("Latency")).otherwise(F.lit("Cost"))
    return F.map_from_arrays(
        F.array(F.lit("Model"), F.lit("Provider"), label, F.lit("Threshold")),
        F.array(F.col("model_name"), provider_of("model_name"), value, threshold),
    )


def _slack_block(kind: str, text: Column | None = None, fields: Column | None = None) -> Column:
    """A message block; all have one type, as an array needs, and JSON leaves out what is NULL."""
    text_type, list_type = "struct<type: string, text: string>", "array<struct<type: string, text: string>>"
    return F.struct(
        F.lit(kind).alias("type"),
        (F.lit(None) if text is None else text).cast(text_type).alias("text"),
        (F.lit(None) if fields is None else fields).cast(list_type).alias("fields"),
    )


def _body(channel: Column) -> Column:
    """The channel's JSON message; delivery credentials are never part of a row."""
    details = F.col("_details")
    fields = F.transform(F.map_entries(details), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))

    def markdown(text: Column) -> Column:
        return F.struct(F.lit("mrkdwn").alias("type"), text.alias("text"))

    slack = F.to_json(
        F.struct(
            F.lit("LLM monitoring alert").alias("text"),
            F.array(
                _slack_block("header", F.struct(F.lit("plain_text").alias("type"), F.col("title").alias("text"))),
                _slack_block("section", markdown(F.col("message"))),
                _slack_block("section", fields=F.transform(F.map_entries(details), lambda e: markdown(F.concat(F.lit("*"), e["key"], F.lit("*\n"), e["value"])))),
            ).alias("blocks"),
        )
    )
    discord_color = F.when(F.col("color") == "danger", F.lit(0xF43F5E)).when(F.col("color") == "warning", F.lit(0xF59E0B)).otherwise(F.lit(0x6366F1))
    discord = F.to_json(
        F.struct(
            F.array(
                F.struct(
                    F.col("title").alias("title"),
                    F.col("message").alias("description"),
                    discord_color.alias("color"),
                    fields.alias("fields"),
                )
            ).alias("embeds")
        )
    )
    severity = F.when(F.col("color") == "danger", F.lit("critical")).when(F.col("color") == "warning", F.lit("warning")).otherwise(F.lit("info"))
    pagerduty = F.to_json(
        F.struct(
            F.lit("trigger").alias("event_action"),
            F.col("alert_type").alias("dedup_key"),
            F.struct(
                F.concat(F.col("title"), F.lit(": "), F.col("message")).alias("summary"),
                severity.alias("severity"),
                F.lit("llm-monitoring").alias("source"),
                details.alias("custom_details"),
            ).alias("payload"),
        )
    )
    facts = F.transform(F.map_entries(details), lambda e: F.struct(e["key"].alias("title"), e["value"].alias("value")))
    no_facts = F.lit(None).cast("array<struct<title: string, value: string>>")
    block = F.lit("TextBlock").alias("type")
    card = F.struct(
        F.lit("AdaptiveCard").alias("type"),
        F.lit("1.4").alias("version"),
        F.array(
            F.struct(block, F.col("title").alias("text"), no_facts.alias("facts")),
            F.struct(block, F.col("message").alias("text"), no_facts.alias("facts")),
            F.struct(F.lit("FactSet").alias("type"), F.lit(None).cast("string").alias("text"), facts.alias("facts")),
        ).alias("body"),
    )
    attachment = F.struct(F.lit("application/vnd.microsoft.card.adaptive").alias("contentType"), card.alias("content"))
    teams = F.to_json(F.struct(F.lit("message").alias("type"), F.array(attachment).alias("attachments")))
    log = F.to_json(F.struct("alert_type", "title", "message", details.alias("details")))
    return (
        F.when(channel == "slack", slack)
        .when(channel == "discord", discord)
        .when(channel == "pagerduty", pagerduty)
        .when(channel == "teams", teams)
        .otherwise(log)
    )


def alert_outbox(fired: DataFrame, channels: Sequence[str] = ()) -> DataFrame:
    """One row per fired alert and enabled channel with that channel's message; 'log' when none is enabled."""
    unknown = set(channels) - set(CHANNELS)
    if unknown:
        raise ValueError(f"unknown channels {sorted(unknown)}; choose from {CHANNELS}")
    enabled = list(dict.fromkeys(channels)) or [FALLBACK_CHANNEL]
    rows = fired.withColumn("_details", _detail_map()).withColumn(
        "channel", F.explode(F.array(*[F.lit(c) for c in enabled]))
    )
    return rows.select(
        "alert_type", "request_id", "channel", "fired_at", "model_name", "title", "color", _body(F.col("channel")).alias("body")
    )


def raise_alerts(
    requests_once: DataFrame,
    overrides: DataFrame,
    channels: Sequence[str] = (),
    cooldown_seconds: int = DEFAULT_COOLDOWN_SECONDS,
) -> DataFrame:
    """Threshold breaches, thinned by the per-type cooldown, as outbox rows."""
    fired = alert_cooldown(threshold_alerts(requests_once, overrides), cooldown_seconds)
    return alert_outbox(fired, channels)
