"""Repeated deliveries, a zero cooldown, judge scores that are not numbers, and missing A/B versions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pandas as pd

from callscope.operators.alerts import _cooldown_fold
from callscope.operators.experiments import ab_scaled
from callscope.plans import log_jobs
from tests.conftest import duck, duck_rows, spark_rows


def test_zero_cooldown_fires_every_breach():
    rows = pd.DataFrame({"alert_type": ["a"] * 4, "ts_us": [1, 1, 2, 5], "_prior": [False] * 4})
    assert len(next(_cooldown_fold(0)(iter([rows])))) == 4


def test_missing_version_gives_no_rows(spark):
    rows = [("t", 1, 10, 1.0, 0.1, 0.5, 0), ("t", 2, 10, 1.0, 0.1, 0.5, 0)]
    schema = "template_name string, version int, request_count bigint, avg_latency_ms double, avg_cost double, avg_feedback double, errors bigint"
    metrics = spark.createDataFrame(rows, schema)
    assert ab_scaled(metrics, 1, 99).count() == 0 and ab_scaled(metrics, 1, 2).count() == 8


def test_old_logs_in_current_columns(spark, sf001):
    got = spark_rows(log_jobs.conform_old_logs(spark, sf001))
    assert got == duck_rows(duck(sf001), log_jobs.CONFORM_OLD_LOGS_SQL)
