"""Jobs over a folder of tables: the observe write path, batch inference, A/B runs, dashboard refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import anomalies, experiments, metrics, series, violations
from callscope.operators.guardrails import DEFAULT_POLICY, ScreeningPolicy
from callscope.operators.window import AsOf, matching, once, within
from callscope.plans.ab_tests import run_ab_tests as _run_ab_tests
from callscope.plans.inference import recorded_completions, with_prompts
from callscope.plans.observe import checkpointed, observe, write_observation
from callscope.plans.request_metrics import WHOLE_LOG_HOURS
from callscope.sources.tables import read_table
from callscope.sources.versioned import new_folder, replace_tables


def observe_calls(
    spark: SparkSession,
    base_dir: str,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """The request rows of the observed calls.

    Requests, violations, rejects and alerts are written under ``out_dir``, by default a new folder; observing
    the same calls again rewrites them.
    """
    out_dir = out_dir or new_folder(spark, "observe_calls")
    result = observe(
        read_table(spark, base_dir, "call_inputs"),
        read_table(spark, base_dir, "prompt_templates"),
        read_table(spark, base_dir, "model_replies"),
        read_table(spark, base_dir, "model_prices"),
        read_table(spark, base_dir, "threshold_overrides"),
        policy=policy,
        # Writing four outputs: the screened texts are checkpointed once and shared.
        materialize=checkpointed,
    )
    write_observation(result, out_dir, batch_id=0)
    return spark.read.schema(result["requests"].schema).parquet(f"{out_dir}/requests").drop("batch_id")


def complete_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies for every call with a prompt of its own or from a template, from the recorded reply table (no live model here).

    With a live model use :func:`callscope.plans.inference.complete` with a client factory.
    """
    calls = with_prompts(read_table(spark, base_dir, "call_inputs"), read_table(spark, base_dir, "prompt_templates"))
    return recorded_completions(calls, read_table(spark, base_dir, "model_replies"))


def run_ab_tests(spark: SparkSession, base_dir: str, policy: ScreeningPolicy = DEFAULT_POLICY) -> DataFrame:
    """Both arms of every A/B request, with each version's outcome observed in the request log."""
    return _run_ab_tests(
        read_table(spark, base_dir, "ab_requests"),
        read_table(spark, base_dir, "prompt_templates"),
        read_table(spark, base_dir, "llm_requests"),
        policy,
    )


def dashboard_panels(
    requests: DataFrame,
    violation_log: DataFrame,
    overrides: DataFrame,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Every dashboard panel over one shared window.

    The window (time bound, model filter, one row per id, needed columns only) and
    the results several panels build on (key figures, the per-minute latency
    series, per-version metrics and their A/B comparison) are persisted; panels
    read them instead of the log. Returns the persisted frames, in the order to
    materialise them, and the panels by name. Unpersist the frames when done.
    """
    needed = [
        "id", "timestamp", "model_name", "provider", "latency_ms", "is_error", "estimated_cost", "total_tokens",
        "prompt_tokens", "completion_tokens", "feedback_score", "prompt_template_name", "prompt_template_version",
    ]
    level = StorageLevel.MEMORY_AND_DISK
    shared = once(matching(within(requests.select(*needed), as_of, hours), model_name=model_name), "id").persist(level)
    # The window is already bounded and deduplicated, so panels read all of it.
    w = dict(as_of=None, hours=None)
    kpi = metrics.kpis(shared, **w).persist(level)
    latency = series.latency_series(shared, **w).persist(level)
    version = experiments.version_metrics(shared, **w).persist(level)
    compared = experiments.ab_compare(version).persist(level)
    panels = {
        "kpis": kpi,
        "health": metrics.health_flags(kpi, overrides, model_name),
        "latency_series": latency,
        "cost_series": series.cost_series(shared, **w),
        "cumulative_cost": series.cumulative_cost(shared, **w),
        "cost_forecast": series.cost_forecast(shared, **w),
        "token_series": series.token_series(shared, **w),
        "request_rate": series.request_rate(shared, **w),
        "recent_trend": series.recent_trend(shared, **w),
        "latency_histogram": metrics.latency_histogram(shared, **w),
        "model_share": metrics.model_share(shared, **w),
        "provider_share": metrics.provider_share(shared, **w),
        "bucket_anomalies": anomalies.minute_anomalies(latency),
        "anomaly_summary": anomalies.anomaly_summary(shared, **w),
        "top_anomalies": anomalies.top_anomalies(shared, **w),
        "version_metrics": version,
        "version_delta": experiments.version_delta(version),
        "ab_compare": compared,
        "ab_verdict": experiments.ab_verdict(compared),
        "ab_scaled": experiments.ab_scaled(version),
        "guardrail_kpis": violations.guardrail_kpis(violation_log, as_of, hours),
        "action_share": violations.action_share(violation_log, as_of, hours),
        "stage_share": violations.stage_share(violation_log, as_of, hours),
        "violation_series": violations.violation_series(violation_log, as_of, hours),
        "latency_impact": metrics.latency_impact(shared, violation_log, as_of, hours),
    }
    return [shared, kpi, latency, version, compared], panels


def refresh_panels(panels: dict[str, DataFrame], store: str, persisted: list[DataFrame] = (), concurrency: int = 8) -> dict[str, DataFrame]:
    """Write every panel as a table under ``store``, several Spark jobs at a time, and return them as stored.

    The persisted frames are materialised first (the shared window, then the results
    built on it), so concurrent panels read them instead of computing them twice. All
    panels become current in one step, so a dashboard never shows two refreshes at once.
    """
    if persisted:
        persisted[0].count()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            list(pool.map(lambda df: df.count(), persisted[1:]))
    return replace_tables(panels, store, concurrency)


def dashboard_refresh(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """One refresh of every panel, written under ``store``; returns the content of all panels, each row as JSON."""
    persisted, panels = dashboard_panels(
        read_table(spark, base_dir, "llm_requests"),
        read_table(spark, base_dir, "guardrail_logs"),
        read_table(spark, base_dir, "threshold_overrides"),
        as_of,
        hours,
        model_name,
    )
    try:
        stored = refresh_panels(panels, store or new_folder(spark, "dashboard_refresh"), persisted)
    finally:
        for df in persisted:
            df.unpersist()
    content = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("content")
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("panel"), content) for name, df in stored.items()])
