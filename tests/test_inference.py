"""Batch inference with a stub model client: one reply per call, failures as rows,
one client per task, and A/B arms sent through it."""

from __future__ import annotations

import datetime as dt

from callscope.plans.ab_tests import run_ab_tests
from callscope.plans.inference import complete, recorded_completions, with_prompts
from callscope.plans.pipelines import complete_prompts
from callscope.sources.tables import read_table
from callscope.schemas import AB_REQUESTS, LLM_REQUESTS, PROMPT_TEMPLATES


def stub_factory():
    """A made-up model for the test: echoes the prompt upper-cased, fails on 'boom'."""

    def call(provider, model, prompt, system, max_tokens, trace_id):
        if "boom" in prompt:
            raise RuntimeError("provider unavailable")
        return f"{provider}:{prompt.upper()}", len(prompt.split()), 3

    return call


def test_complete_calls_once_per_row_and_records_failures(spark):
    calls = spark.createDataFrame(
        [(1, "gpt-4o", "hello there"), (2, "gemini-3", "boom"), (3, "claude", "hi")] * 1,
        "id bigint, model_name string, prompt string",
    ).repartition(3)
    got = {r["call_id"]: r for r in complete(calls, stub_factory, concurrency=2).collect()}
    assert got[1]["response"] == "openai:HELLO THERE" and got[1]["prompt_tokens"] == 2
    assert got[2]["response"] is None and got[2]["completion_tokens"] == 0 and "provider unavailable" in got[2]["error"]
    assert got[3]["response"] == "anthropic:HI" and got[3]["elapsed_ms"] >= 0


def test_recorded_replies_count_once(spark):
    calls = spark.createDataFrame([(1,), (2,)], "id bigint")
    replies = spark.createDataFrame(
        [(1, "a", 1, 2, 5.0, None), (1, "a", 1, 2, 5.0, None)],
        "call_id bigint, response string, prompt_tokens bigint, completion_tokens bigint, elapsed_ms double, error string",
    )
    got = {r["call_id"]: r for r in recorded_completions(calls, replies).collect()}
    assert len(got) == 2 and got[1]["response"] == "a" and got[2]["error"] is not None and got[2]["prompt_tokens"] == 0


def test_ab_arms_through_a_client(spark):
    now = dt.datetime(2026, 2, 1)
    registry = spark.createDataFrame(
        [(1, "t", 1, "Q: {prompt}", None, None, now, True), (2, "t", 2, "{missing}", None, None, now, True)],
        PROMPT_TEMPLATES,
    )
    ab = spark.createDataFrame([(1, now, "t", None, None, None, "why", None)], AB_REQUESTS)
    log = spark.createDataFrame([], LLM_REQUESTS)
    row = run_ab_tests(ab, registry, log, model_name="gpt-4o", client_factory=stub_factory).first()
    assert row["version_a"] == 1 and row["status_a"] == "ok" and row["error_rate_a"] == 0.0
    assert row["version_b"] == 2 and row["status_b"] == "rejected" and row["reason_b"] == "missing_variable"


def test_calls_that_only_name_a_template_are_completed(spark):
    # Made-up calls and templates.
    registry = spark.createDataFrame(
        [(1, "greet", 1, "Hello {name}", "be kind", True)],
        "id bigint, name string, version int, content string, system_prompt string, is_active boolean",
    )
    calls = spark.createDataFrame(
        [
            (1, "plain", None, None, None, None),
            (2, None, None, "greet", None, '{"name": "Ann"}'),
            (3, "own", None, "greet", None, '{"name": "Bo"}'),
            (4, "own", "mine", "absent", None, None),
            (5, "own", "mine", "greet", None, None),
            (6, None, None, "greet", None, None),
            (7, None, None, None, None, None),
        ],
        "id bigint, prompt string, system string, template_name string, template_version int, variables_json string",
    )
    got = {r["id"]: (r["prompt"], r["system"]) for r in with_prompts(calls, registry).collect()}
    assert got == {
        1: ("plain", None), 2: ("Hello Ann", "be kind"), 3: ("Hello Bo", "be kind"), 4: ("own", "mine"), 5: ("own", "mine"),
    }


def test_registered_completion_answers_templated_calls(spark, sf001):
    calls = {r["id"]: r for r in read_table(spark, sf001, "call_inputs").collect()}
    answered = [r["call_id"] for r in complete_prompts(spark, sf001).collect()]
    assert {i for i, r in calls.items() if r["prompt"] is not None} < set(answered)
