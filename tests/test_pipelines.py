"""Landing, the observe write path, and streams that must end equal to their batch jobs,
including a stop and restart from the checkpoint between input files."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callscope.operators import alerts as alert_ops
from callscope.operators import metrics
from callscope.operators.window import once
from callscope.plans import log_jobs, pipelines
from callscope.plans.observe import observe
from callscope.sources.tables import read_table
from callscope.streaming import alerts as stream_alerts
from callscope.streaming import live
from callscope.streaming import observe as stream_observe

STATIC = ["prompt_templates", "model_replies", "model_prices", "threshold_overrides"]


def split_table(src_dir, dst_dir, name, parts, first=None):
    """Write ``name`` as ``parts`` files in row order (oldest file first); only the first ``first`` now."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    written = 0

    def write_next(k):
        nonlocal written
        for i in range(written, min(k, parts)):
            pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))
            time.sleep(0.05)
        written = min(k, parts)

    write_next(first if first is not None else parts)
    return write_next


def link_static(src_dir, dst_dir):
    for name in STATIC:
        os.symlink(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_landing_twice_gives_the_same_table(spark, odd_dir, scratch_dir):
    table = os.path.join(scratch_dir, "requests")
    quarantine = os.path.join(scratch_dir, "quarantine")
    log_jobs.ingest_requests(spark, odd_dir, table, quarantine)
    first = rows(spark.read.parquet(table))
    log_jobs.ingest_requests(spark, odd_dir, table, quarantine)
    second = spark.read.parquet(table)
    assert rows(second) == first
    assert second.count() == second.select("id").distinct().count()
    raw = read_table(spark, odd_dir, "llm_requests")
    bad = spark.read.parquet(quarantine)
    assert second.count() + bad.select("id").distinct().count() >= raw.select("id").distinct().count() - 1
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_violation_metadata_is_parsed_field_by_field(spark, odd_dir):
    landed = log_jobs.ingest_violations(spark, odd_dir)
    raw = read_table(spark, odd_dir, "guardrail_logs")
    assert landed.count() <= raw.count()
    ok = landed.where(F.col("metadata_json").startswith('{"pii_types": ['))
    assert ok.where(F.col("pii_types").isNull()).count() == 0


def test_observe_write_path(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "observed")
    requests = pipelines.observe_calls(spark, sf001, out_dir=out)
    written = {name: spark.read.parquet(os.path.join(out, name)).drop("batch_id") for name in ("requests", "violations", "rejects", "alerts")}
    assert rows(written["requests"]) == rows(requests)
    reqs = written["requests"]
    assert reqs.count() == reqs.select("id").distinct().count()
    rejected = {r["id"] for r in written["rejects"].collect()}
    assert not rejected & {r["id"] for r in reqs.collect()}
    blocked = written["violations"].where(F.col("action_taken") == "block")
    assert blocked.where(F.col("request_id").isNotNull()).count() == 0
    assert reqs.where(F.col("is_error") & F.col("error").isNull()).count() == 0
    assert reqs.where(~F.col("is_error") & F.col("latency_ms").isNull()).count() == 0
    assert reqs.where(F.col("trace_id").isNull()).count() == 0


def test_observe_stream_equals_batch_across_restart(spark, sf001, scratch_dir):
    base = os.path.join(scratch_dir, "tables")
    os.makedirs(base)
    link_static(sf001, base)
    write_next = split_table(sf001, base, "call_inputs", 3, first=2)
    run = os.path.join(scratch_dir, "stream")
    stream_observe.stream_observe_calls(spark, base, run=run, max_files_per_trigger=1)
    write_next(3)
    got = stream_observe.stream_observe_calls(spark, base, run=run, max_files_per_trigger=1)
    batch = observe(
        read_table(spark, sf001, "call_inputs"),
        read_table(spark, sf001, "prompt_templates"),
        read_table(spark, sf001, "model_replies"),
        read_table(spark, sf001, "model_prices"),
    )
    assert rows(got) == rows(batch["requests"])
    for side in ("violations", "rejects"):
        streamed = stream_observe.read_output(spark, run, side)
        assert rows(streamed) == rows(batch[side])


@pytest.mark.parametrize("cooldown", [300, 3600])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])  # in the odd table, first copies come up to 720 hours late
def test_stream_alerts_equal_batch_across_restart(spark, request, folder, scratch_dir, cooldown):
    source = request.getfixturevalue(folder)
    base = os.path.join(scratch_dir, "tables")
    os.makedirs(base)
    link_static(source, base)
    write_next = split_table(source, base, "llm_requests", 4, first=2)
    run = os.path.join(scratch_dir, "alerts")
    stream_alerts.stream_alerts(spark, base, cooldown_seconds=cooldown, run=run, max_files_per_trigger=1)
    write_next(4)
    stream_alerts.stream_alerts(spark, base, cooldown_seconds=cooldown, run=run, max_files_per_trigger=1)
    got = stream_alerts.read_outbox(spark, run)
    req = once(read_table(spark, source, "llm_requests"), "id")
    want = alert_ops.raise_alerts(req, read_table(spark, source, "threshold_overrides"), (), cooldown)
    assert rows(got) == rows(want)


def test_streamed_percentiles_are_input_values_near_the_rank(spark, sf001):
    got = live.stream_latency_percentiles(spark, sf001).collect()
    req = once(read_table(spark, sf001, "llm_requests"), "id").where(~F.col("is_error") & F.col("latency_ms").isNotNull())
    per = {}
    for r in req.select(metrics.bucket_start("timestamp", 5, 0).alias("b"), "model_name", "latency_ms").collect():
        per.setdefault((r["b"], r["model_name"]), []).append(r["latency_ms"])
    assert len(got) == len(per)
    for r in got:
        values = sorted(per[(r["bucket_start"], r["model_name"])])
        n = len(values)
        assert r["n"] == n and r["p95_latency_ms"] in values
        exact = max(1, -(-n * 95 // 100))
        ranks = [i + 1 for i, x in enumerate(values) if x == r["p95_latency_ms"]]
        assert min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
