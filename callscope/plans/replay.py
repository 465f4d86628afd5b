"""Replay of the logged traffic on another model, to judge a change before it is made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.enrich import with_cost
from callscope.operators.feedback import has_reply
from callscope.operators.metrics import exact_sum
from callscope.operators.window import once
from callscope.plans.live_calls import ask_once
from callscope.plans.observe import LiveServices
from callscope.sources.tables import read_table
from callscope.sources.versioned import new_folder, replace_table


def replay_on_model(
    spark: SparkSession, base_dir: str, services: LiveServices, candidate: str = "claude-lyra-4-haiku", out_dir: str | None = None
) -> DataFrame:
    """Send every answered request to the model ``candidate`` and compare, per present model, replies and cost.

    ``services`` needs a model and a judge. Stored prompts go out as they are, with the system prompt of
    their template version. Under ``out_dir``, ``replays`` gets one row per request with the new reply, its tokens,
    latency, cost, score and error. Answers go to a ledger first, so a repeated run asks only for what is missing.
    """
    out_dir = out_dir or new_folder(spark, "replay_on_model")
    columns = ["id", "timestamp", "model_name", "prompt", "response", "estimated_cost", "trace_id", "prompt_template_name", "prompt_template_version"]
    logged = once(read_table(spark, base_dir, "llm_requests").where(~F.col("is_error") & has_reply()).select(*columns), "id")
    systems = read_table(spark, base_dir, "prompt_templates").select(
        F.col("name").alias("prompt_template_name"), F.col("version").alias("prompt_template_version"), F.col("system_prompt").alias("system")
    )
    questions = logged.join(systems, ["prompt_template_name", "prompt_template_version"], "left").select(
        "id", "timestamp", F.lit(candidate).alias("model_name"), "prompt", "system", "trace_id"
    )
    replies = ask_once(questions, services.model, f"{out_dir}/ledger/replies", "call_id").withColumnRenamed("call_id", "id")

    def scores(pairs: DataFrame, side: str) -> DataFrame:
        judged = ask_once(pairs.select("id", "prompt", "response"), services.judge, f"{out_dir}/ledger/scores_{side}")
        return judged.select("id", F.col("score").alias(f"{side}_score"))

    answered = replies.where("error IS NULL").select("id", "response").join(logged.select("id", "prompt"), "id")
    compared = (
        logged.select("id", "model_name", F.col("estimated_cost").alias("old_cost"))
        .join(replies, "id", "left")
        .join(scores(logged, "old"), "id", "left")
        .join(scores(answered, "new"), "id", "left")
        .withColumns({"candidate": F.lit(candidate), "error": F.when(F.col("elapsed_ms").isNull(), "no reply").otherwise(F.col("error"))})
    )
    priced = with_cost(compared, read_table(spark, base_dir, "model_prices"), "candidate", out_col="new_cost", priced_col=None)
    replays = replace_table(priced, f"{out_dir}/replays")

    succeeded = F.col("error").isNull()

    def cost(name: str) -> Column:
        return exact_sum(F.when(succeeded & F.col("old_cost").isNotNull(), F.col(name))).cast("double")

    return replays.groupBy("model_name").agg(
        F.count("*").alias("runs"),
        F.count_if(~succeeded).alias("failed"),
        F.count_if(succeeded & (F.col("new_score") > F.col("old_score"))).alias("wins_new"),
        F.count_if(succeeded & (F.col("old_score") > F.col("new_score"))).alias("wins_old"),
        cost("old_cost").alias("cost_old"),
        cost("new_cost").alias("cost_new"),
    )
