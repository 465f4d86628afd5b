"""Reply caching and model drift against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from callscope.operators.drift import MEASURES, model_drift
from callscope.operators.reply_cache import cache_lookups, cache_savings
from callscope.operators.window import once
from callscope.plans import traffic
from callscope.sources.tables import read_table

START = dt.datetime(2026, 2, 1)
LOG = (
    "id bigint, timestamp timestamp, model_name string, prompt string, prompt_template_name string, prompt_template_version int, "
    "is_error boolean, response string, estimated_cost double, latency_ms double"
)


def request(number, seconds, prompt="q", name=None, failed=False, response="a"):
    return (number, START + dt.timedelta(seconds=seconds), "m", prompt, name, None, failed, response, 0.25, 10.0)


def hits_by_loop(log, ttl):
    stored, hits = {}, set()
    for r in sorted(log, key=lambda r: (r["timestamp"], r["id"])):
        question = (r["model_name"], r["prompt"], r["prompt_template_name"], r["prompt_template_version"])
        if question in stored and r["timestamp"] - stored[question] <= dt.timedelta(seconds=ttl):
            hits.add(r["id"])
        elif not r["is_error"] and r["response"]:
            stored[question] = r["timestamp"]
    return hits


def test_hits_do_not_renew_a_reply(spark):
    log = spark.createDataFrame([request(i, s) for i, s in enumerate([0, 80_000, 90_000, 170_000])], LOG)
    assert {r["id"] for r in cache_lookups(log).where("hit").collect()} == {1, 3}
    assert [tuple(r) for r in cache_savings(log).collect()] == [("m", 4, 2, 0.5, 20.0)]


@pytest.mark.parametrize("ttl", [0, 7, 50])
def test_lookups_equal_a_plain_loop(spark, ttl):
    log = [
        request(i, (i * 37) % 192, prompt="qQ"[i % 2], name=[None, "", "t"][i % 3], failed=i % 5 == 0, response=["a", "", None, "b"][i % 4])
        for i in range(400)
    ]
    table = spark.createDataFrame(log, LOG)
    found = {r["id"] for r in cache_lookups(table, ttl).where("hit").collect()}
    assert found == hits_by_loop(table.collect(), ttl) and found


def test_savings_of_the_log(spark, odd_dir):
    log = once(read_table(spark, odd_dir, "llm_requests"), "id").collect()
    hits, expected = hits_by_loop(log, 86_400), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in log:
        sums = expected[r["model_name"]]
        sums[0] += 1
        if r["id"] in hits:
            sums[1] += 1
            sums[2] += r["estimated_cost"] or 0
            sums[3] += r["latency_ms"] or 0
    got = {r[0]: list(r)[1:] for r in traffic.cache_savings(spark, odd_dir).collect()}
    assert got == {model: pytest.approx(sums) for model, sums in expected.items()}


def test_nothing_is_saved_on_an_empty_log(spark):
    assert cache_savings(spark.createDataFrame([], LOG)).count() == 0


def drift_by_loop(log):
    values = defaultdict(list)
    for r in log:
        for measure in MEASURES:
            if not r["is_error"] and r[measure] is not None:
                values[r["model_name"], r["timestamp"].date(), measure].append(float(r[measure]))
    rows = {}
    for (model, day, measure), today in values.items():
        base = [v for ago in range(1, 8) for v in values.get((model, day - dt.timedelta(days=ago), measure), [])]
        if base:
            n, m = len(today), len(base)
            distance = max(abs(sum(v <= x for v in today) / n - sum(v <= x for v in base) / m) for x in {*today, *base})
            shifted = distance > 1.36 * math.sqrt((n + m) / (n * m))
            rows[model, day, measure] = (n, m, pytest.approx(sum(today) / n), pytest.approx(sum(base) / m), pytest.approx(distance), shifted)
    return rows


def test_drift_equals_a_plain_loop(spark, odd_dir):
    log = once(read_table(spark, odd_dir, "llm_requests").select("id", "timestamp", "model_name", "is_error", *MEASURES), "id").collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in traffic.model_drift(spark, odd_dir).select("model_name", "day", "measure", "day_count", "base_count", "day_mean", "base_mean", "distance", "shifted").collect()}
    assert got == drift_by_loop(log) and got


def test_equal_shares_have_no_distance(spark):
    rows = [(START + dt.timedelta(days=day), "m", False, value) for day, copies in ((0, 2), (1, 1)) for value in (-3.0, 0.0, 0.5, 7.0) for _ in range(copies)]
    rows.append((START + dt.timedelta(days=20), "m", False, 1.0))
    log = spark.createDataFrame(rows, "timestamp timestamp, model_name string, is_error boolean, latency_ms double")
    result = model_drift(log, ("latency_ms",)).collect()
    assert [(r["day"].day, r["day_count"], r["base_count"], r["distance"], r["shifted"]) for r in result] == [(2, 4, 8, 0.0, False)]
