"""Jobs that write: what they return is what is stored, and running them again changes nothing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from callscope.plans import log_jobs, pipelines, registry
from callscope.sources.tables import read_table
from callscope.sources.versioned import current_table, replace_table
from tests.conftest import spark_rows as rows


def test_a_table_is_replaced_from_itself_or_not_at_all(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert current_table(spark, path) is None
    replace_table(spark.range(5).toDF("id"), path)
    replace_table(current_table(spark, path).where("id > 1"), path)
    assert rows(current_table(spark, path)) == [(2,), (3,), (4,)]
    stops_half_way = current_table(spark, path).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(stops_half_way, path)
    assert rows(current_table(spark, path)) == [(2,), (3,), (4,)]


@pytest.mark.parametrize("job", [log_jobs.ingest_requests, log_jobs.ingest_violations])
def test_landing_again_changes_nothing(spark, odd_dir, scratch_dir, job):
    paths = [os.path.join(scratch_dir, name) for name in ("table", "quarantine")]
    first = rows(job(spark, odd_dir, *paths))
    assert first == rows(job(spark, odd_dir, *paths)) == rows(job(spark, odd_dir))


def test_observing_again_rewrites_the_same_tables(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "observed")
    first = rows(pipelines.observe_calls(spark, sf0001, out_dir=out))
    violations = spark.read.parquet(f"{out}/violations")
    assert violations.where("id IS NULL OR timestamp IS NULL").count() == 0
    assert violations.count() == violations.select("id").distinct().count()
    before = rows(violations)
    assert first == rows(pipelines.observe_calls(spark, sf0001, out_dir=out))
    assert before == rows(spark.read.parquet(f"{out}/violations"))


def test_registry_is_updated_in_place(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "registry")
    accepted = rows(registry.register_templates(spark, sf0001, path).drop("seq"))
    stored = current_table(spark, path)
    assert rows(stored) == sorted(rows(read_table(spark, sf0001, "prompt_templates")) + accepted, key=repr)
    keys = stored.where("name = 'ticket-triage'").select("name", "version")
    first = rows(registry.deactivate_templates(spark, sf0001, keys, path))
    assert current_table(spark, path).where("name = 'ticket-triage' AND is_active").count() == 0
    assert first == rows(registry.deactivate_templates(spark, sf0001, keys, path)) and len(first) == stored.count()


def test_request_page_moves_no_texts(spark, sf0001):
    plan = log_jobs.request_page(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("LeftSemi") < plan.index("GlobalLimit")
