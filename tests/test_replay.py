"""Replay of logged traffic on a model that answers at length. Model, judge and texts are made up for the tests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from callscope.plans.observe import LiveServices
from callscope.plans.replay import replay_on_model
from callscope.sources.versioned import current_table

REPLY = "call_id bigint, response string, prompt_tokens bigint, completion_tokens bigint, elapsed_ms double, error string"


def model(questions):
    """Answers with the system prompt it got; call 3 fails, call 4 gets no answer at all."""

    def answer(batches):
        for calls in batches:
            calls = calls[calls["id"] != 4]
            failed = calls["id"] == 3
            yield pd.DataFrame(
                {"call_id": calls["id"], "response": [None if f else f"{s or 'none'}" for f, s in zip(failed, calls["system"])],
                 "prompt_tokens": 1_000_000, "completion_tokens": 0, "elapsed_ms": 2.5, "error": [("down" if f else None) for f in failed]}
            )

    return questions.select("id", "system").mapInPandas(answer, REPLY)


def longer_is_better(pairs):
    return pairs.select("id", (F.length("response") / 100).alias("score"))


def test_replay_compares_each_answered_request(spark, scratch_dir):
    base, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    calls = [
        (1, "m", "hi", "four", 0.5, False, "greet", 2), (1, "m", "hi", "four", 0.5, False, "greet", 2),
        (2, "m", "hi", "four", None, False, None, None), (3, "m", "hi", "four", 0.5, False, None, None),
        (4, "m", "hi", "four", 0.5, False, None, None), (5, "m", "hi", None, 0.5, True, None, None),
        (6, "m", "hi", "", 0.5, False, None, None), (7, "n", "hi", "a long reply", None, False, "greet", 9),
    ]
    log = spark.createDataFrame(
        calls, "id bigint, model_name string, prompt string, response string, estimated_cost double, is_error boolean, "
        "prompt_template_name string, prompt_template_version int"
    )
    log.write.parquet(f"{base}/llm_requests.parquet")
    templates = spark.createDataFrame([("greet", 2, "be kind", False)], "name string, version int, system_prompt string, is_active boolean")
    templates.write.parquet(f"{base}/prompt_templates.parquet")
    spark.createDataFrame([("new", 2, 4)], "model_name string, input_price int, output_price int").selectExpr(
        "model_name", "CAST(input_price AS decimal(10,4)) input_price", "CAST(output_price AS decimal(10,4)) output_price"
    ).write.parquet(f"{base}/model_prices.parquet")

    services = LiveServices(model, judge=longer_is_better)
    result = {r[0]: tuple(r)[1:] for r in replay_on_model(spark, base, services, "new", out).collect()}
    # 'be kind' beats 'four', and 'none' is as long; the logged cost of call 2 is unknown.
    assert result == {"m": (4, 2, 1, 0, 0.5, 2.0), "n": (1, 0, 0, 1, None, None)}
    replays = {r["id"]: r for r in current_table(spark, f"{out}/replays").collect()}
    assert {i: r["error"] for i, r in replays.items()} == {1: None, 2: None, 3: "down", 4: "no reply", 7: None}
    assert (replays[1]["response"], replays[1]["elapsed_ms"], float(replays[1]["new_cost"])) == ("be kind", 2.5, 2.0)
