"""Calls that go to a live model: the observe write path and A/B experiments.

Every answer of a service is written to a ledger before anything else uses it, and a
question that the ledger holds is not asked again. So a run that stopped can be
repeated without paying for its calls twice. A task that Spark repeats within a run
asks anew what it had not yet written; the trace id it passes lets the provider
recognise such a call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_of
from callscope.operators.guardrails import DEFAULT_POLICY, ScreeningPolicy
from callscope.plans.ab_tests import merged_variables
from callscope.plans.observe import LiveServices, checkpointed, observe, write_observation
from callscope.sources.tables import read_table
from callscope.sources.versioned import new_folder, parquet_or_none


def ask_once(questions: DataFrame, ask: Callable[[DataFrame], DataFrame], ledger: str, key: str = "id") -> DataFrame:
    """Answers to ``questions`` (by ``id``), asking only what the table at ``ledger`` doesn't answer yet."""
    spark = questions.sparkSession
    known = parquet_or_none(spark, ledger)
    if known is not None:
        questions = questions.join(known.select(F.col(key).alias("id")), "id", "left_anti")
    ask(questions).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def with_ledger(services: LiveServices, folder: str) -> LiveServices:
    """The same services with their answers kept under ``folder``."""
    check, judge = services.check, services.judge
    return LiveServices(
        model=lambda questions: ask_once(questions, services.model, f"{folder}/replies", "call_id"),
        check=check and (lambda texts, stage: ask_once(texts, lambda q: check(q, stage), f"{folder}/verdicts_{stage}")),
        judge=judge and (lambda pairs: ask_once(pairs, judge, f"{folder}/scores")),
    )


def observe_live(
    spark: SparkSession,
    base_dir: str,
    services: LiveServices,
    calls: DataFrame | None = None,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Send calls through screening, model, policy check and judge, and log what came of them.

    Requests, violations, rejected calls with reasons, and alerts are written under
    ``out_dir`` and returned as stored. Running it again with the same ``out_dir`` asks only
    for what is missing and writes the same tables. Rejected and blocked calls never reach the model.
    """
    out_dir = out_dir or new_folder(spark, "observe_live")
    result = observe(
        read_table(spark, base_dir, "call_inputs") if calls is None else calls,
        read_table(spark, base_dir, "prompt_templates"),
        with_ledger(services, f"{out_dir}/ledger"),
        read_table(spark, base_dir, "model_prices"),
        read_table(spark, base_dir, "threshold_overrides"),
        policy=policy,
        materialize=checkpointed,
    )
    write_observation(result, out_dir, batch_id=0)
    return {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}").drop("batch_id") for name, df in result.items()}


def _lowest_active(registry: DataFrame) -> DataFrame:
    """The two lowest active versions of every name that has two."""
    place = F.row_number().over(Window.partitionBy("name").orderBy("version"))
    ranked = registry.where("is_active").select("name", "version", place.alias("place")).where("place <= 2")
    pairs = ranked.groupBy("name").agg(F.min("version").alias("_low"), F.max("version").alias("_next"), F.count("*").alias("_n"))
    return pairs.where("_n = 2").drop("_n")


def experiment_arms(ab_requests: DataFrame, registry: DataFrame, model_name: str) -> DataFrame:
    """Two calls for every A/B request, one per template version, each with an id of its own.

    Requests without both versions take the name's two lowest active ones; those whose
    name lacks two are left out.
    """
    chosen = F.col("version_a").isNotNull() & F.col("version_b").isNotNull()

    def version(given: str, default: str) -> Column:
        return F.when(chosen, F.col(given)).otherwise(F.col(default)).cast("int")

    paired = ab_requests.join(_lowest_active(registry), "name", "left").withColumns(
        {"version_a": version("version_a", "_low"), "version_b": version("version_b", "_next")}
    )
    arms = F.array(*[F.struct(F.lit(i).alias("arm"), F.col(v).alias("template_version")) for i, v in enumerate(("version_a", "version_b"))])
    return paired.where("version_a IS NOT NULL AND version_b IS NOT NULL").select(
        F.col("id").alias("ab_id"), "timestamp", F.col("name").alias("template_name"), "version_a", "version_b", "system",
        merged_variables(F.col("variables_json"), F.when(F.col("prompt") != "", F.col("prompt"))).alias("variables_json"),
        F.lit(model_name).alias("model_name"), F.inline(arms),
    ).withColumns({"id": F.col("ab_id") * 2 + F.col("arm"), "prompt": F.lit(None).cast("string"), "feedback_score": F.lit(None).cast("double")})


def run_experiment(
    spark: SparkSession,
    base_dir: str,
    services: LiveServices,
    model_name: str = "claude-lyra-4-haiku",
    policy: ScreeningPolicy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run both arms of every A/B request through a live model and compare the versions by their judged replies.

    Under ``out_dir``, ``arms`` holds one row per request and arm with its own reply, latency, tokens, cost
    and error; a rejected or blocked arm has zeros and its reason. Arms that reached the model are
    also logged as requests. Returns, per template and pair of versions: runs, failed arms,
    wins (both succeeded, higher score) and mean cost of the arms that succeeded.
    """
    out_dir = out_dir or new_folder(spark, "run_experiment")
    arms = experiment_arms(read_table(spark, base_dir, "ab_requests"), read_table(spark, base_dir, "prompt_templates"), model_name)
    logged = observe_live(spark, base_dir, services, arms, policy, out_dir)
    reached = logged["requests"].select("id", "response", "latency_ms", "total_tokens", "estimated_cost", "error", "is_error", "feedback_score")
    reasons = logged["rejects"].groupBy("id").agg(F.first("reasons").alias("reasons"))
    outcome = arms.select("id", "ab_id", "arm", "template_name", "template_version", "version_a", "version_b").join(reached, "id", "left").join(reasons, "id", "left")
    error = F.coalesce("error", F.array_join("reasons", ", "))
    stored = outcome.withColumns({"error": error, "is_error": F.coalesce("is_error", F.lit(True))}).drop("reasons")
    stored = stored.fillna({"latency_ms": 0.0, "total_tokens": 0}).withColumn("estimated_cost", F.coalesce("estimated_cost", F.lit(0).cast("decimal(18,8)")))
    stored.write.mode("overwrite").parquet(f"{out_dir}/arms")

    keys = ["template_name", "version_a", "version_b"]
    sides = [
        F.max(F.when(F.col("arm") == arm, F.struct("is_error", "feedback_score", "estimated_cost"))).alias(side) for arm, side in enumerate("ab")
    ]
    pairs = spark.read.parquet(f"{out_dir}/arms").groupBy("ab_id", *keys).agg(*sides)
    both = ~F.col("a.is_error") & ~F.col("b.is_error")
    ahead = F.col("a.feedback_score") - F.col("b.feedback_score")
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        *[F.count_if(f"{side}.is_error").alias(f"failed_{side}") for side in "ab"],
        F.count_if(both & (ahead > 0)).alias("wins_a"),
        F.count_if(both & (ahead < 0)).alias("wins_b"),
        *[mean_of(F.when(~F.col(f"{side}.is_error"), F.col(f"{side}.estimated_cost")), 8).alias(f"avg_cost_{side}") for side in "ab"],
    )
