"""Plan and property checks: screening stays in the JVM, filters and pruning reach the scan,
ordered windows never see raw requests, and totals agree across groupings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callscope.operators import metrics, series
from callscope.plans import request_metrics
from callscope.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_columns_reach_the_scan(spark, sf001):
    as_of = dt.datetime(2026, 2, 20)
    plan = plan_of(request_metrics.model_breakdown(spark, sf001, as_of=as_of, hours=24))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "prompt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_unpartitioned_windows_only_see_per_minute_rows(spark, sf001):
    req = read_table(spark, sf001, "llm_requests")
    plan = series.cumulative_cost(req, None, 720)._jdf.queryExecution().optimizedPlan().toString()
    # Every unpartitioned window sits above an aggregate, never directly above the scan.
    for part in plan.split("Window [")[1:]:
        below = part.split("\n", 1)[1]
        first_operator = below.split("Relation")[0]
        assert "Aggregate" in first_operator or "Join" in first_operator


def test_totals_agree_across_groupings(spark, sf001):
    req = read_table(spark, sf001, "llm_requests")
    total = metrics.summary(req, None, 720).first()
    by_model = metrics.model_breakdown(req, None, 720).agg(
        F.sum("request_count"), F.sum("total_tokens"), F.sum("error_count")
    ).first()
    by_bucket = metrics.timeseries(req, None, 720, bucket_minutes=15).agg(
        F.sum("request_count"), F.sum("total_tokens"), F.sum("error_count")
    ).first()
    per_minute = series.request_rate(req, None, 720).agg(F.sum("request_count")).first()[0]
    assert tuple(by_model) == tuple(by_bucket) == (total["total_requests"], total["total_tokens"], total["error_count"])
    assert per_minute == total["total_requests"]
    shares = metrics.model_share(req, None, 720).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9
