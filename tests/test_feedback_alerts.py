"""Feedback merging, judge parsing, call validation, pricing, and alerts with cooldown,
on small rows built here; the cooldown is also checked against a plain Python fold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators.alerts import alert_cooldown, alert_outbox, threshold_alerts
from callscope.operators.enrich import provider_of, with_cost
from callscope.schemas import  MODEL_PRICES, THRESHOLD_OVERRIDES
from callscope.sources.tables import read_table

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def test_cost_and_provider(spark):
    prices = spark.createDataFrame([("gpt-4o", 5.0, 15.0)], "model_name string, input_price double, output_price double")
    prices = prices.select("model_name", *[F.col(c).cast("decimal(10,4)") for c in ("input_price", "output_price")])
    calls = spark.createDataFrame(
        [(1, "gpt-4o", 1000, 500), (2, "GPT-4o", 1000, 500), (3, "unlisted-model", 1000, 500), (4, " o3", None, 7)],
        "id int, model_name string, prompt_tokens bigint, completion_tokens bigint",
    )
    got = {r["id"]: r for r in with_cost(calls, prices).withColumn("provider", provider_of("model_name")).collect()}
    assert float(got[1]["estimated_cost"]) == 0.0125 and got[1]["provider"] == "openai" and got[1]["priced"]
    assert float(got[2]["estimated_cost"]) == 0.0105 and got[2]["provider"] == "openai" and not got[2]["priced"]
    assert float(got[3]["estimated_cost"]) == 0.0105 and got[3]["provider"] == "anthropic"
    assert float(got[4]["estimated_cost"]) == 0.000105 and got[4]["provider"] == "anthropic"
    assert MODEL_PRICES.fieldNames() == ["model_name", "input_price", "output_price"]


def breaches(spark, seconds, model="m"):
    rows = [(i, T0 + dt.timedelta(seconds=s), model, 6000.0, 0.0) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, model_name string, latency_ms double, estimated_cost double")
    return threshold_alerts(df, spark.createDataFrame([], THRESHOLD_OVERRIDES))


def test_cooldown_counts_from_fired_alerts(spark):
    fired = alert_cooldown(breaches(spark, [0, 200, 300, 500, 599, 600]), 300).collect()
    assert sorted((r["fired_at"] - T0).total_seconds() for r in fired) == [0, 300, 600]


def test_thresholds_and_messages(spark):
    df = spark.createDataFrame(
        [(1, T0, "m", 5000.0, 0.1), (2, T0, "m", 12345.5, 0.25), (3, T0, "o", None, None), (4, T0, "o", 2600.0, 0.0011)],
        "id bigint, timestamp timestamp, model_name string, latency_ms double, estimated_cost double",
    )
    over = spark.createDataFrame([("o", 2500.0, None)], THRESHOLD_OVERRIDES)
    got = {(r["request_id"], r["metric"]): r for r in threshold_alerts(df, over).collect()}
    assert set(got) == {(2, "latency"), (2, "cost"), (4, "latency")}
    assert got[(2, "latency")]["message"] == "Request took 12,346ms — threshold is 5,000ms"
    assert got[(2, "cost")]["message"] == "Request cost $0.250000 — threshold is $0.10"
    assert got[(4, "latency")]["alert_type"] == "high_latency_o" and got[(2, "cost")]["color"] == "warning"


def test_cooldown_matches_a_python_fold_on_the_log(spark, sf001):
    from callscope.operators.window import once

    req = once(read_table(spark, sf001, "llm_requests"), "id")
    alerts = threshold_alerts(req, read_table(spark, sf001, "threshold_overrides"))
    cooldown = 3600
    got = {(r["alert_type"], r["request_id"]) for r in alert_cooldown(alerts, cooldown).collect()}
    rows = sorted(((r["alert_type"], r["timestamp"], r["request_id"]) for r in alerts.collect()))
    want, last = set(), {}
    for t, ts, rid in rows:
        if t not in last or (ts - last[t]).total_seconds() >= cooldown:
            last[t] = ts
            want.add((t, rid))
    assert got == want and len(got) > 0


def test_outbox_rows_per_channel(spark):
    fired = alert_cooldown(breaches(spark, [0, 10]), 300)
    box = alert_outbox(fired, ["slack", "pagerduty"]).collect()
    assert sorted(r["channel"] for r in box) == ["pagerduty", "slack"]
    pd = [r for r in box if r["channel"] == "pagerduty"][0]
    assert '"dedup_key":"high_latency_m"' in pd["body"] and '"severity":"critical"' in pd["body"]
    assert [r["channel"] for r in alert_outbox(fired).collect()] == ["log"]
    with pytest.raises(ValueError):
        alert_outbox(fired, ["email"])


def test_parallel_chain_equals_the_fold(spark, sf001):
    import random

    from callscope.operators.alerts import _chain, _fold
    from callscope.operators.window import once

    req = once(read_table(spark, sf001, "llm_requests"), "id")
    alerts = threshold_alerts(req, read_table(spark, sf001, "threshold_overrides"))
    # Made up for the test: dense breaches of two types, with equal timestamps and long gaps.
    rng = random.Random(3)
    stamps = sorted(rng.choice([0, 1, 2, 5, 299, 300, 301, 600, 3600, 7200]) * 1.0 + rng.random() * 50 for _ in range(400))
    dense = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=round(s)), "m" if i % 3 else "n", 9000.0, 0.0) for i, s in enumerate(stamps)],
        "id bigint, timestamp timestamp, model_name string, latency_ms double, estimated_cost double",
    )
    dense_alerts = threshold_alerts(dense, spark.createDataFrame([], THRESHOLD_OVERRIDES))
    for frame in (alerts, dense_alerts):
        for cooldown in (60, 300, 3600):
            chain = {(r["alert_type"], r["request_id"]) for r in _chain(frame, cooldown).collect()}
            fold = {(r["alert_type"], r["request_id"]) for r in _fold(frame, cooldown, None).collect()}
            assert chain == fold and chain, cooldown


def test_hot_types_take_the_parallel_path(spark):
    fired = alert_cooldown(breaches(spark, [0, 200, 300, 500, 599, 600]), 300, hot_type_breaches=2).collect()
    assert sorted((r["fired_at"] - T0).total_seconds() for r in fired) == [0, 300, 600]


def test_message_numbers_round_like_python_formatting(spark):
    # 0.0012345 is stored just below the tie, so six places give ...234, as Python prints it.
    df = spark.createDataFrame(
        [(1, T0, "m", 1.0, 0.0012345), (2, T0, "m", 5000.5, 0.0)],
        "id bigint, timestamp timestamp, model_name string, latency_ms double, estimated_cost double",
    )
    over = spark.createDataFrame([("m", 5000.0, 0.001)], THRESHOLD_OVERRIDES)
    got = {(r["request_id"], r["metric"]): r["message"] for r in threshold_alerts(df, over).collect()}
    assert got[(1, "cost")] == f"Request cost ${0.0012345:.6f} — threshold is ${0.001:.2f}"
    assert got[(2, "latency")] == f"Request took {5000.5:,.0f}ms — threshold is {5000.0:,.0f}ms"
