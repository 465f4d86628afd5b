"""A/B runs: each request is run through two versions of one template, side by side.

Each request becomes two template calls (arms A and B). An arm goes through the
same checks as any call (variables, version, template lookup, rendering, input
screening); a rejected arm reports its reason without failing the other. The
outcome of an arm comes from a live model when a client is given, and otherwise
from what the request log has observed for that template version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.calls import call_reasons
from callscope.operators.experiments import version_metrics
from callscope.operators.guardrails import DEFAULT_POLICY, ScreeningPolicy, scan_input
from callscope.operators.templates import render_templates, resolve_templates, variables_map, variables_valid
from callscope.plans.inference import Client, complete


def _default_versions(registry: DataFrame) -> DataFrame:
    """The two lowest registered versions of each name (active or not)."""
    ranked = registry.select(
        "name", "version", F.row_number().over(Window.partitionBy("name").orderBy("version")).alias("_r")
    ).where(F.col("_r") <= 2)
    return ranked.groupBy(F.col("name").alias("_dname")).agg(
        F.max(F.when(F.col("_r") == 1, F.col("version"))).alias("_low1"),
        F.max(F.when(F.col("_r") == 2, F.col("version"))).alias("_low2"),
    )


def merged_variables(variables_json: Column, prompt: Column) -> Column:
    """Variables as JSON with ``prompt`` added unless already present; invalid JSON stays as given."""
    base = variables_map(variables_json)
    add = prompt.isNotNull() & ~F.map_contains_key(base, F.lit("prompt"))
    merged = F.when(add, F.map_concat(base, F.create_map(F.lit("prompt"), prompt))).otherwise(base)
    return F.when(~variables_valid(variables_json), variables_json).otherwise(
        F.when(F.size(merged) > 0, F.to_json(merged))
    )


def ab_arms(ab_requests: DataFrame, registry: DataFrame, policy: ScreeningPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per request and arm with the arm's status, reason, rendered prompt and input action."""
    with_defaults = ab_requests.join(_default_versions(registry), F.col("name") == F.col("_dname"), "left")
    arms = with_defaults.select(
        F.col("id").alias("ab_id"),
        "timestamp",
        "name",
        "system",
        merged_variables(F.col("variables_json"), F.col("prompt")).alias("variables_json"),
        F.inline(
            F.array(
                F.struct(F.lit("A").alias("arm"), F.coalesce(F.col("version_a"), F.col("_low1")).alias("version")),
                F.struct(F.lit("B").alias("arm"), F.coalesce(F.col("version_b"), F.col("_low2")).alias("version")),
            )
        ),
    )
    calls = arms.select(
        F.concat_ws(":", F.col("ab_id").cast("string"), F.col("arm")).alias("id"),
        "ab_id",
        "arm",
        "timestamp",
        F.lit(None).cast("string").alias("prompt"),
        F.col("name").alias("template_name"),
        F.col("version").cast("int").alias("template_version"),
        "variables_json",
        "system",
        F.lit(None).cast("double").alias("feedback_score"),
    )
    checked = calls.withColumn("_reasons", call_reasons())
    no_version = F.col("template_version").isNull()
    resolved = resolve_templates(checked, registry)
    rendered = render_templates(resolved)
    rendered_cols = rendered.select("id", "render_status", "rendered")
    joined = resolved.join(rendered_cols, "id", "left")
    screened = scan_input(joined.withColumn("_text", F.col("rendered")), "_text", policy, redact=False)
    reason = (
        F.when(no_version, F.lit("version_missing"))
        .when(F.size("_reasons") > 0, F.array_join("_reasons", ","))
        .when(F.col("status") != "ok", F.lit("template_not_found"))
        .when(F.col("render_status") != "ok", F.col("render_status"))
        .when(F.col("blocked"), F.col("block_reason"))
    )
    return screened.select(
        "ab_id",
        "arm",
        "template_name",
        F.col("template_version").alias("version"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("rendered")).alias("rendered_prompt"),
        F.col("action").alias("input_action"),
        F.col("id").alias("call_id"),
        "system",
    )


def run_ab_tests(
    ab_requests: DataFrame,
    registry: DataFrame,
    requests: DataFrame,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    model_name: str | None = None,
    client_factory: Callable[[], Client] | None = None,
) -> DataFrame:
    """Both arms of each A/B request in one row.

    Without ``client_factory`` an arm's outcome is its version's observed means in the
    request log (latency, cost, error rate, feedback). With one, accepted arms are sent
    to ``model_name`` and the reply's latency, tokens and error are reported; rejected
    arms report zeros and their reason.
    """
    arms = ab_arms(ab_requests, registry, policy)
    if client_factory is None:
        observed = version_metrics(requests, None, 720).select(
            "template_name",
            "version",
            F.col("avg_latency_ms").alias("latency_ms"),
            F.col("avg_cost").alias("cost"),
            (F.col("errors") / F.greatest(F.col("request_count"), F.lit(1))).cast("double").alias("error_rate"),
            F.col("avg_feedback").alias("feedback"),
        )
        outcome = arms.join(observed, ["template_name", "version"], "left")
    else:
        ok = arms.where(F.col("status") == "ok").select(
            F.col("call_id").alias("id"), F.col("rendered_prompt").alias("prompt"), "system", F.lit(model_name).alias("model_name")
        )
        replies = complete(ok, client_factory)
        outcome = arms.join(replies.withColumnRenamed("call_id", "_cid"), F.col("call_id") == F.col("_cid"), "left").select(
            *arms.columns,
            F.coalesce(F.col("elapsed_ms"), F.lit(0.0)).alias("latency_ms"),
            F.lit(None).cast("double").alias("cost"),
            F.when(F.col("error").isNotNull() | (F.col("status") != "ok"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("error_rate"),
            F.lit(None).cast("double").alias("feedback"),
        )
    measures = ["version", "status", "reason", "input_action", "latency_ms", "cost", "error_rate", "feedback"]
    per = outcome.groupBy("ab_id", "template_name").agg(
        *[
            F.max(F.when(F.col("arm") == arm, F.col(m))).alias(f"{m}_{arm.lower()}")
            for arm in ("A", "B")
            for m in measures
        ]
    )
    return per.withColumnRenamed("ab_id", "id")
