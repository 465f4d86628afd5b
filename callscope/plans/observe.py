"""The observe write path over a table of calls.

validate -> resolve and render templates -> screen the prompt -> attach the
model's reply -> screen the reply -> usage, cost, provider -> request rows,
violation rows, rejects and alerts.

Every step is a narrow projection or a join to a small dimension (registry,
prices, overrides) except the reply join, which is keyed by call id. Replies
are counted once per call even when they were delivered twice. Rejections are
rows with reasons, never exceptions.

Replies come from a table, or from live services: then the screened prompts go to a
model, an external policy check sees both texts, and a judge scores the replies.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.text import char_length, is_empty_or_null
from callscope.operators.alerts import DEFAULT_COOLDOWN_SECONDS, alert_cooldown, threshold_alerts
from callscope.operators.calls import call_reasons
from callscope.operators.enrich import provider_of, variables_or_null, with_cost
from callscope.operators.guardrails import (
    DEFAULT_POLICY,
    INPUT_POLICY_TAG,
    OUTPUT_POLICY_TAG,
    ScreeningPolicy,
    scan_input,
    scan_output,
    violation_rows,
)
from callscope.operators.templates import render_templates, resolve_templates
from callscope.schemas import LLM_REQUESTS, MONEY, THRESHOLD_OVERRIDES

NO_REPLY_ERROR = "no reply recorded for this call"

REQUEST_COLUMNS = LLM_REQUESTS.fieldNames()


def trace_id_for(id_col: str = "id"):
    """A stable 32-hex trace id per call, so reruns and restarts write the same value."""
    return F.substring(F.sha2(F.concat(F.lit("trace:"), F.col(id_col).cast("string")), 256), 1, 32)


@dataclass(frozen=True)
class LiveServices:
    """The services a live call needs, each a function from a table of questions to a table of answers.

    ``model``: (id, timestamp, model_name, prompt, system, trace_id) to (call_id, response,
    prompt_tokens, completion_tokens, elapsed_ms, error); a failed call is a row with an error.
    ``check``: (id, text) and the stage, input or output, to (id, verdict).
    ``judge``: (id, prompt, response) to (id, score).
    None leaves a service out. Answers are used more than once, so each function must keep what it got.
    """

    model: Callable[[DataFrame], DataFrame]
    check: Callable[[DataFrame, str], DataFrame] | None = None
    judge: Callable[[DataFrame], DataFrame] | None = None


def _with_hits(df: DataFrame, services: LiveServices | None, text: str, stage: str, tag: str) -> DataFrame:
    """Add ``_hit``: whether the external policy check objects to ``text``."""
    if services is None or services.check is None:
        return df.withColumn("_hit", F.lit(False))
    questions = df.where(F.col(text).isNotNull()).select("id", F.col(text).alias("text"))
    verdicts = services.check(questions, stage).select("id", F.coalesce(F.col("verdict").contains(tag), F.lit(False)).alias("_hit"))
    return df.join(verdicts, "id", "left")


def _judged(requests: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Requests with the judge's score as feedback where a successful one has none."""
    open_ = requests.where("NOT is_error AND feedback_score IS NULL").select("id", "prompt", "response")
    scores = judge(open_).select("id", F.col("score").cast("double").alias("_score"))
    feedback = F.coalesce("feedback_score", "_score").alias("feedback_score")
    return requests.join(scores, "id", "left").select(*[feedback if c == "feedback_score" else c for c in requests.columns])


def _rejects(df: DataFrame, stage: str, reasons) -> DataFrame:
    return df.select("id", F.lit(stage).alias("stage"), reasons.cast("array<string>").alias("reasons"))


def observe(
    calls: DataFrame,
    registry: DataFrame,
    replies: DataFrame | LiveServices,
    prices: DataFrame,
    overrides: DataFrame | None = None,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    cooldown_seconds: int = DEFAULT_COOLDOWN_SECONDS,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Run the write path; returns ``requests``, ``violations``, ``rejects`` and ``alerts`` DataFrames.

    Violation rows carry an id that follows from call, stage and kind, and the call's time. Their
    ``latency_ms`` is the mean time of screening one text, known only if ``materialize`` runs it here.

    ``materialize`` (for example a checkpoint) is applied to the screened prompts and
    the screened replies, the two costly steps every output shares, so writing all
    four outputs screens each text once.
    """
    live = replies if isinstance(replies, LiveServices) else None

    def keep(df: DataFrame) -> DataFrame:
        """Screened texts, kept if they are to be, with the mean time that screening one took."""
        start = time.perf_counter()
        kept = materialize(df) if materialize else df
        spent = (time.perf_counter() - start) * 1000
        texts = kept.count() if materialize and live else 0
        return kept.withColumn("_screening_ms", F.lit(spent / texts if texts else None).cast("double"))

    def logged(scans: DataFrame) -> DataFrame:
        found = violation_rows(scans, carried=["timestamp", "_screening_ms"])
        own_id = F.xxhash64("call_id", "stage", "violation_type").bitwiseAND(F.lit(2**63 - 1))
        return found.withColumnRenamed("_screening_ms", "latency_ms").withColumn("id", own_id)

    checked = calls.withColumn("_reasons", call_reasons())
    rejects = [_rejects(checked.where(F.size("_reasons") > 0), "validate", F.col("_reasons"))]
    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")

    named = valid.where(~is_empty_or_null("template_name"))
    plain = valid.where(is_empty_or_null("template_name"))
    resolved = resolve_templates(named, registry)
    rejects.append(_rejects(resolved.where(F.col("status") != "ok"), "template", F.array(F.lit("template_not_found"))))
    rendered = render_templates(resolved)
    rejects.append(
        _rejects(
            rendered.where(F.col("render_status") != "ok"),
            "render",
            F.concat(F.array(F.col("render_status")), F.col("missing")),
        )
    )
    templated = rendered.where(F.col("render_status") == "ok").select(
        "id",
        "timestamp",
        F.col("rendered").alias("prompt"),
        F.col("system_prompt").alias("system"),
        "model_name",
        "feedback_score",
        "variables_json",
        F.col("template_id").alias("prompt_template_id"),
        F.col("template_name").alias("prompt_template_name"),
        F.col("template_version_used").alias("prompt_template_version"),
    )
    untemplated = plain.select(
        "id",
        "timestamp",
        "prompt",
        "system",
        "model_name",
        "feedback_score",
        "variables_json",
        F.lit(None).cast("bigint").alias("prompt_template_id"),
        F.lit(None).cast("string").alias("prompt_template_name"),
        F.lit(None).cast("int").alias("prompt_template_version"),
    )
    prompts = templated.unionByName(untemplated)

    prompts = _with_hits(prompts, live, "prompt", "input", INPUT_POLICY_TAG)
    screened = keep(
        scan_input(prompts, "prompt", policy, "_hit").withColumn("stage", F.lit("input")).withColumnRenamed("id", "call_id")
    )
    input_violations = logged(screened)
    rejects.append(
        _rejects(screened.where(F.col("blocked")).withColumnRenamed("call_id", "id"), "input_blocked", F.array(F.col("block_reason")))
    )
    passing = screened.where(~F.col("blocked")).select(
        F.col("call_id").alias("id"),
        "timestamp",
        F.coalesce(F.col("redacted"), F.col("prompt")).alias("prompt"),
        "system",
        "model_name",
        "feedback_score",
        "variables_json",
        "prompt_template_id",
        "prompt_template_name",
        "prompt_template_version",
    )

    if live:
        questions = passing.select("id", "timestamp", "model_name", "prompt", "system", trace_id_for("id").alias("trace_id"))
        replies = live.model(questions)
    reply = replies.dropDuplicates(["call_id"]).select(
        F.col("call_id").alias("_rid"),
        F.col("response").alias("_response"),
        F.col("prompt_tokens").alias("_pt"),
        F.col("completion_tokens").alias("_ct"),
        F.col("elapsed_ms").alias("_elapsed"),
        F.col("error").alias("_error"),
    )
    answered = passing.join(reply, F.col("id") == F.col("_rid"), "left")
    has_reply = F.col("_rid").isNotNull()
    answered = answered.select(
        "*",
        F.when(has_reply, F.col("_error")).otherwise(F.lit(NO_REPLY_ERROR)).alias("error"),
        F.when(has_reply, F.col("_pt")).otherwise(F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.when(has_reply, F.col("_ct")).otherwise(F.lit(0)).cast("bigint").alias("completion_tokens"),
    ).withColumn("_scan_text", F.when(F.col("_response") != F.lit(""), F.col("_response")))

    answered = _with_hits(answered, live, "_scan_text", "output", OUTPUT_POLICY_TAG)
    replied = keep(scan_output(answered, "_scan_text", policy, "_hit").withColumn("stage", F.lit("output")))
    output_violations = logged(
        replied.where(F.col("_scan_text").isNotNull()).withColumnRenamed("id", "call_id")
    )
    failed = F.col("error").isNotNull()
    priced = with_cost(replied, prices, priced_col=None)
    requests = priced.select(
        "id",
        "timestamp",
        "prompt",
        F.coalesce(F.col("redacted"), F.col("_response")).alias("response"),
        "model_name",
        F.when(failed, F.lit(None).cast("double")).otherwise(F.col("_elapsed")).alias("latency_ms"),
        "prompt_tokens",
        "completion_tokens",
        (F.col("prompt_tokens") + F.col("completion_tokens")).cast("bigint").alias("total_tokens"),
        F.col("estimated_cost").cast(MONEY).alias("estimated_cost"),
        "error",
        failed.alias("is_error"),
        "feedback_score",
        char_length(F.coalesce(F.col("redacted"), F.col("_response"))).alias("response_length"),
        provider_of("model_name").alias("provider"),
        trace_id_for("id").alias("trace_id"),
        "prompt_template_id",
        "prompt_template_name",
        "prompt_template_version",
        variables_or_null("variables_json").alias("prompt_variables"),
        F.col("_elapsed").alias("_elapsed_ms"),
    )

    if live and live.judge:
        requests = _judged(requests, live.judge)
    if overrides is None:
        overrides = calls.sparkSession.createDataFrame([], THRESHOLD_OVERRIDES)
    alert_input = requests.select(
        "id", "timestamp", "model_name", F.col("_elapsed_ms").alias("latency_ms"), "estimated_cost"
    )
    # Folded per alert type without the size check, so building the plan runs no job; the
    # volume is bounded by the calls being observed. Log-wide alert jobs check type sizes.
    alerts = alert_cooldown(threshold_alerts(alert_input, overrides), cooldown_seconds, hot_type_breaches=None)

    reject_rows = rejects[0]
    for r in rejects[1:]:
        reject_rows = reject_rows.unionByName(r)
    return {
        "requests": requests.drop("_elapsed_ms"),
        "violations": input_violations.unionByName(output_violations),
        "rejects": reject_rows,
        "alerts": alerts,
    }


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage in the cluster's checkpoint folder (``spark.checkpoint.dir``).

    Used before writing several outputs of one computation so the screening and
    joins run once. The folder must be shared storage; it is read from the session.
    """
    spark: SparkSession = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing observed calls")
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def write_observation(result: dict[str, DataFrame], out_dir: str, batch_id: int | None = None) -> None:
    """Write the four outputs under ``out_dir``. With ``batch_id`` each output lands in its own
    ``batch_id=<n>`` partition, overwritten on a rerun of that batch, so a replay is idempotent."""
    for name, df in result.items():
        path = f"{out_dir}/{name}"
        if batch_id is None:
            df.write.mode("append").parquet(path)
        else:
            (
                df.withColumn("batch_id", F.lit(int(batch_id)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
