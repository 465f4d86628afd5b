"""Written outputs and sketch accuracy: one CSV with a header, span and outbox tables, and
sketch percentiles that are input values near the exact rank."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from callscope.operators.window import once
from callscope.plans import log_jobs, request_metrics
from callscope.sources.tables import read_table


def test_full_export_keeps_the_row_order_over_its_parts(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    rows = log_jobs.export_requests_full(spark, sf0001, out_path=out)
    ids = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".csv")):
        with open(os.path.join(out, name), encoding="utf-8") as part:
            assert part.readline().strip().split(",") == rows.columns
        ids += [int(r["id"]) for r in spark.read.option("header", "true").option("multiLine", "true").option("escape", "\\").csv(os.path.join(out, name)).collect()]
    assert ids == [r["id"] for r in rows.collect()]


def test_sketch_percentiles_are_values_near_the_exact_rank(spark, sf001):
    got = request_metrics.approx_latency_percentiles(spark, sf001).collect()
    req = once(read_table(spark, sf001, "llm_requests"), "id").where(~F.col("is_error") & F.col("latency_ms").isNotNull())
    per = {}
    for r in req.select("model_name", "latency_ms").collect():
        per.setdefault(r["model_name"], []).append(r["latency_ms"])
    assert len(got) == len(per)
    for r in got:
        values = sorted(per[r["model_name"]])
        n = len(values)
        assert r["n"] == n
        for p in (50, 95, 99):
            v = r[f"p{p}_latency_ms"]
            assert v in values
            exact = max(1, math.ceil(n * p / 100))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
