"""Feedback per template version while requests and feedback submissions both arrive as streams.

Either may come first, and by any amount. So what a micro-batch tells about a request is kept in a
table, in a partition of the batch: a replayed batch rewrites its rows. All that is known of
a request merges in any order, repeats included, and the scores follow from the merged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.numbers import ratio
from callscope.operators.feedback import score_problem
from callscope.operators.metrics import exact_sum
from callscope.sources.tables import read_stream
from callscope.sources.versioned import parquet_or_none, replace_table
from callscope.streaming.runtime import run_available, run_dir, write_batch

NEWS_SCHEMA = "request_id bigint, template_name string, version int, logged_score double, score double, seq bigint"


def merged_news(news: DataFrame) -> DataFrame:
    """One row per request from any number of rows about it; the latest submission gives ``score``."""
    latest = F.max(F.when(F.col("seq").isNotNull(), F.struct("seq", "score")))
    merged = news.groupBy("request_id").agg(
        *[F.max(c).alias(c) for c in ("template_name", "version", "logged_score")], latest.alias("latest")
    )
    return merged.select("request_id", "template_name", "version", "logged_score", "latest.score", "latest.seq")


def live_feedback_scores(
    spark: SparkSession, base_dir: str, run: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read both streams to their present end, bring the score table up to date and return it.

    ``run`` names the folder of an earlier run to continue from its checkpoint.
    """
    d = run_dir(spark, "live_feedback_scores", run)
    requests = read_stream(spark, base_dir, "llm_requests", max_files_per_trigger).select(
        F.col("id").alias("request_id"),
        F.col("prompt_template_name").alias("template_name"),
        F.col("prompt_template_version").alias("version"),
        F.col("feedback_score").alias("logged_score"),
    )
    submissions = read_stream(spark, base_dir, "feedback_updates", max_files_per_trigger)
    valid = submissions.where(score_problem("score").isNull()).select("request_id", "score", "seq")
    news = requests.where("template_name IS NOT NULL AND version IS NOT NULL").unionByName(valid, allowMissingColumns=True)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(merged_news(batch), f"{d}/news", batch_id)

    run_available(news.writeStream.foreachBatch(keep), f"{d}/checkpoint")
    return settle_scores(spark, d)


def settle_scores(spark: SparkSession, d: str) -> DataFrame:
    """Make the scores that follow from all news of run folder ``d`` its current score table."""
    found = parquet_or_none(spark, f"{d}/news", f"{NEWS_SCHEMA}, batch_id bigint")
    news = spark.createDataFrame([], NEWS_SCHEMA) if found is None else found
    rated = merged_news(news).where("template_name IS NOT NULL").withColumn("feedback", F.coalesce("score", "logged_score"))
    scores = rated.groupBy("template_name", "version").agg(
        F.count("*").alias("request_count"),
        F.count("feedback").alias("rated_count"),
        ratio(exact_sum("feedback"), F.count("feedback")).alias("avg_feedback"),
    )
    return replace_table(scores, f"{d}/scores")
