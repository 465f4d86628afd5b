"""Incidents and repairs of stored tables against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from callscope.operators import metrics
from callscope.operators.window import once
from callscope.plans import repairs
from callscope.sources.tables import read_table
from callscope.sources.versioned import current_table
from tests.conftest import spark_rows as rows

ORIGIN = dt.datetime(2000, 1, 1)


def bucket_of(stamp, minutes):
    return stamp - (stamp - ORIGIN) % dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("minutes", [5, 60])
def test_incidents_equal_a_plain_loop(spark, odd_dir, minutes):
    log = once(read_table(spark, odd_dir, "llm_requests").select("id", "timestamp", "model_name", "latency_ms", "is_error"), "id").collect()
    limits = {r["model_name"]: r["latency_ms"] for r in read_table(spark, odd_dir, "threshold_overrides").collect()}
    buckets = defaultdict(list)
    for r in log:
        buckets[r["model_name"], bucket_of(r["timestamp"], minutes)].append(r)
    expected, last = [], None
    for (model, start), held in sorted(buckets.items()):
        timed = [r["latency_ms"] for r in held if not r["is_error"] and r["latency_ms"] is not None]
        errors = sum(r["is_error"] for r in held)
        many = errors / len(held) > 0.05
        slow = bool(timed) and sum(timed) / len(timed) > (limits.get(model) or 5000)
        if not (many or slow):
            continue
        if last is None or (last["model"], last["end"]) != (model, start):
            last = dict(model=model, start=start, n=0, errors=0, timed=[], many=False, slow=False)
            expected.append(last)
        last |= dict(end=start + dt.timedelta(minutes=minutes), n=last["n"] + len(held), errors=last["errors"] + errors,
                     timed=last["timed"] + timed, many=last["many"] or many, slow=last["slow"] or slow)
    got = repairs.service_incidents(spark, odd_dir, minutes).orderBy("model_name", "started_at").collect()
    assert [tuple(r[:5]) + tuple(r[6:]) for r in got] == [
        (e["model"], e["start"], e["end"], e["n"], e["errors"], e["many"], e["slow"]) for e in expected
    ]
    assert [r["avg_latency_ms"] for r in got] == [pytest.approx(sum(e["timed"]) / len(e["timed"])) if e["timed"] else None for e in expected]


def test_late_buckets_are_corrected(spark, odd_dir, scratch_dir):
    log = once(read_table(spark, odd_dir, "llm_requests").select("id", "timestamp"), "id").orderBy("id").collect()
    newest, late = {}, defaultdict(int)
    for r in log:
        source = r["id"] // 10**12
        if source in newest and r["timestamp"] < newest[source] - dt.timedelta(minutes=60):
            late[bucket_of(r["timestamp"], 5)] += 1
        newest[source] = max(newest.get(source, r["timestamp"]), r["timestamp"])
    corrected = repairs.correct_live_metrics(spark, odd_dir, table=scratch_dir)
    assert {r["bucket_start"]: r["late_count"] for r in corrected.collect()} == late and late
    whole = rows(metrics.timeseries(read_table(spark, odd_dir, "llm_requests"), None, None))
    assert rows(current_table(spark, scratch_dir)) == whole
    repairs.correct_live_metrics(spark, odd_dir, table=scratch_dir)
    assert rows(current_table(spark, scratch_dir)) == whole


def test_lateness_is_carried_over_blocks(spark, odd_dir):
    from callscope.operators.late import with_lateness

    log = once(read_table(spark, odd_dir, "llm_requests").select("id", "timestamp"), "id")
    assert rows(with_lateness(log, block=7)) == rows(with_lateness(log))


def test_backfill_fills_once(spark, odd_dir, scratch_dir):
    first = {r["id"]: r for r in repairs.backfill_requests(spark, odd_dir, scratch_dir).collect()}
    for r in once(read_table(spark, odd_dir, "llm_requests"), "id").collect():
        now = first.pop(r["id"])
        tokens = None if None in (r["prompt_tokens"], r["completion_tokens"]) else r["prompt_tokens"] + r["completion_tokens"]
        assert now["total_tokens"] == (tokens if r["total_tokens"] is None else r["total_tokens"])
        assert now["response_length"] == (len(r["response"] or "") if r["response_length"] is None else r["response_length"])
        assert (now["estimated_cost"] is None) == (r["estimated_cost"] is None and tokens is None) and now["provider"]
        assert now["filled"] == [c for c in repairs.DERIVABLE if r[c] is None and now[c] is not None]
    assert not first
    again = repairs.backfill_requests(spark, odd_dir, scratch_dir)
    assert again.where("size(filled) > 0").count() == 0


def test_logged_violations_are_not_found_again(spark, odd_dir):
    missing = repairs.audit_violation_log(spark, odd_dir).cache()
    keys = ["request_id", "stage", "violation_type"]
    assert missing.count() == missing.select(*keys).distinct().count() > 0
    log = read_table(spark, odd_dir, "guardrail_logs")
    assert missing.join(log, keys).count() == 0
    added = log.unionByName(repairs.as_log_rows(missing))
    assert repairs.unlogged_violations(read_table(spark, odd_dir, "llm_requests"), added).count() == 0
