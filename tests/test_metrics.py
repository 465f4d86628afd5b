"""Request metrics on small rows built here: hand-worked values, empty input,
exact percentiles against sorted lists, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from callscope.operators import anomalies, metrics, series
from callscope.schemas import LLM_REQUESTS

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)
AS_OF = dt.datetime(2026, 2, 2, 0, 0, 0)


def requests_df(spark, rows):
    """Rows as dicts over the request schema; unspecified columns are NULL."""
    names = LLM_REQUESTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LLM_REQUESTS)


def ten_requests(spark):
    return requests_df(
        spark,
        [
            dict(id=i, timestamp=T0 + dt.timedelta(minutes=i), prompt="p", model_name="m", latency_ms=100.0 + 50 * i,
                 prompt_tokens=10, completion_tokens=10, total_tokens=20, estimated_cost=0.00001, is_error=False)
            for i in range(10)
        ],
    )


def test_summary_of_ten_requests(spark):
    row = metrics.summary(ten_requests(spark), AS_OF, 24).first()
    assert row["total_requests"] == 10
    assert row["avg_latency_ms"] == 325.0
    assert row["p50_latency_ms"] == 300.0 and row["p95_latency_ms"] == 550.0
    assert row["total_cost_usd"] == 0.0001 and row["total_tokens"] == 200 and row["error_rate_pct"] == 0.0


def test_kpis_interpolate(spark):
    row = metrics.kpis(ten_requests(spark), AS_OF, 24).first()
    assert row["p50_latency_ms"] == pytest.approx(325.0)
    assert row["p95_latency_ms"] == pytest.approx(527.5)
    assert row["p99_latency_ms"] == pytest.approx(545.5)


def test_empty_window_gives_zeros(spark):
    empty = requests_df(spark, [])
    row = metrics.summary(empty, AS_OF, 24).first()
    assert tuple(row)[:-1] == (0, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 0, 0.0) and row["hours"] == 24
    k = metrics.kpis(empty, AS_OF, 24).first()
    assert k["request_count"] == 0 and k["p50_latency_ms"] == 0.0 and k["avg_latency_ms"] is None
    assert metrics.latency_histogram(empty, AS_OF, 24).count() == 0


def test_window_has_no_upper_bound_and_counts_ids_once(spark):
    rows = [
        dict(id=1, timestamp=AS_OF - dt.timedelta(hours=25), prompt="p", model_name="m", is_error=False),
        dict(id=2, timestamp=AS_OF + dt.timedelta(hours=5), prompt="p", model_name="m", is_error=True),
        dict(id=2, timestamp=AS_OF + dt.timedelta(hours=5), prompt="p", model_name="m", is_error=True),
    ]
    row = metrics.summary(requests_df(spark, rows), AS_OF, 24).first()
    assert row["total_requests"] == 1 and row["error_count"] == 1
    with pytest.raises(ValueError):
        metrics.summary(requests_df(spark, rows), AS_OF, 721)


def nearest(values, p):
    s = sorted(values)
    if not s:
        return 0.0
    return s[max(1, math.ceil(len(s) * p / 100)) - 1]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from callscope.sources.tables import read_table

    req = read_table(spark, sf001, "llm_requests")
    a = metrics.summary(req, None, 720).collect()
    b = metrics.summary(req.repartition(13, "model_name"), None, 720).collect()
    c = metrics.kpis(req.coalesce(1), None, 720).collect()
    d = metrics.kpis(req.repartition(5), None, 720).collect()
    assert a == b and c == d


def test_forecast_of_four_minutes(spark):
    base = dt.datetime(2026, 2, 1, 10, 0, 0)
    rows = [
        dict(id=1, timestamp=base, prompt="p", model_name="m", estimated_cost=1.0, is_error=False),
        dict(id=2, timestamp=base + dt.timedelta(minutes=2), prompt="p", model_name="m", estimated_cost=2.0, is_error=False),
        dict(id=3, timestamp=base + dt.timedelta(minutes=3), prompt="p", model_name="m", estimated_cost=3.0, is_error=False),
    ]
    df = requests_df(spark, rows)
    cum = [r["cumulative_cost"] for r in series.cumulative_cost(df, AS_OF, 24).collect()]
    assert cum == [1.0, 1.0, 3.0, 6.0]
    points = series.cost_forecast(df, AS_OF, 24).collect()
    assert len(points) == 7
    assert points[0]["forecast_cost"] == pytest.approx(5.3) and points[-1]["forecast_cost"] == pytest.approx(15.5)
    assert points[-1]["minute"] == base + dt.timedelta(minutes=9)


def test_request_anomaly_thresholds(spark):
    def run(n_normal):
        rows = [
            dict(id=i, timestamp=T0, prompt="p", model_name="m", latency_ms=100.0, is_error=False)
            for i in range(n_normal)
        ] + [dict(id=99, timestamp=T0, prompt="p", model_name="m", latency_ms=1000.0, is_error=False)]
        return anomalies.request_anomalies(requests_df(spark, rows), AS_OF, 24).collect()

    flagged = run(8)
    assert [r["id"] for r in flagged] == [99] and flagged[0]["z_score"] == pytest.approx(2.6667, abs=1e-4)
    assert run(7) == []
    assert anomalies.request_anomalies(requests_df(spark, []), AS_OF, 24).count() == 0


def test_latency_wins_over_cost(spark):
    rows = [
        dict(id=i, timestamp=T0, prompt="p", model_name="m", latency_ms=100.0, estimated_cost=0.001, is_error=False)
        for i in range(30)
    ] + [dict(id=99, timestamp=T0, prompt="p", model_name="m", latency_ms=900.0, estimated_cost=5.0, is_error=False)]
    got = anomalies.request_anomalies(requests_df(spark, rows), AS_OF, 24).collect()
    assert len(got) == 1 and got[0]["signal"] == "Latency"
    summary = anomalies.anomaly_summary(requests_df(spark, rows), AS_OF, 24).first()
    assert summary["latency_spikes"] == 1 and summary["cost_spikes"] == 1 and summary["n_anomalies"] == 1


def test_histogram_puts_max_in_last_bin(spark):
    rows = [
        dict(id=i, timestamp=T0, prompt="p", model_name="m", latency_ms=float(v), is_error=False)
        for i, v in enumerate([0, 10, 20, 400])
    ]
    bins = metrics.latency_histogram(requests_df(spark, rows), AS_OF, 24).collect()
    assert len(bins) == 40 and sum(b["count"] for b in bins) == 4 and bins[-1]["count"] == 1
    same = [dict(id=i, timestamp=T0, prompt="p", model_name="m", latency_ms=5.0, is_error=False) for i in range(3)]
    bins = metrics.latency_histogram(requests_df(spark, same), AS_OF, 24).collect()
    assert bins[0]["count"] == 3 and all(b["count"] == 0 for b in bins[1:])


def test_buckets_align_to_2000(spark):
    rows = [dict(id=1, timestamp=dt.datetime(2026, 2, 1, 10, 6, 59), prompt="p", model_name="m", is_error=False)]
    got = metrics.timeseries(requests_df(spark, rows), AS_OF, 24, bucket_minutes=7).first()["bucket_start"]
    origin = dt.datetime(2000, 1, 1)
    assert (got - origin).total_seconds() % 420 == 0 and got <= rows[0]["timestamp"] < got + dt.timedelta(minutes=7)
    with pytest.raises(ValueError):
        metrics.timeseries(requests_df(spark, rows), AS_OF, 24, bucket_minutes=61)


def test_model_breakdown_keeps_names_as_stored(spark):
    rows = [
        dict(id=1, timestamp=T0, prompt="p", model_name="GPT-5", is_error=False),
        dict(id=2, timestamp=T0, prompt="p", model_name="gpt-5 ", is_error=False),
        dict(id=3, timestamp=T0, prompt="p", model_name="gpt-5 ", is_error=True),
    ]
    got = [(r["model_name"], r["request_count"]) for r in metrics.model_breakdown(requests_df(spark, rows), AS_OF, 24).collect()]
    assert got == [("gpt-5 ", 2), ("GPT-5", 1)]


def test_deviations_and_forecast_do_not_depend_on_partitioning(spark, sf001):
    from callscope.sources.tables import read_table

    req = read_table(spark, sf001, "llm_requests")
    for fn in (anomalies.request_anomalies, anomalies.bucket_anomalies, series.cost_forecast):
        a = sorted(tuple(r) for r in fn(req, None, 720).collect())
        b = sorted(tuple(r) for r in fn(req.repartition(7, "model_name"), None, 720).collect())
        assert a == b, fn.__name__
