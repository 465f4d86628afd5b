"""What a cache of model replies would have saved on the logged traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.cooldown import fired_chain
from callscope.operators.feedback import has_reply
from callscope.operators.metrics import exact_sum
from callscope.sources.shared import checkpointed

DEFAULT_TTL_SECONDS = 86_400
QUESTION = ["model_name", "prompt", "prompt_template_name", "prompt_template_version"]


def cache_lookups(requests_once: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Every request with ``hit``: whether a cache would have answered it.

    The cache holds a successful, non-empty reply for ``ttl_seconds`` after its request. A hit neither
    stores nor renews anything, so the stored replies to a question are a chain: each is the first
    usable one after its predecessor has expired. They lie more than the lifetime apart, so in time slots of
    that length a request has at most two candidates, and a question that makes up much
    of the log is looked up slot by slot.
    """
    if ttl_seconds < 0:
        raise ValueError(f"ttl_seconds must not be negative, got {ttl_seconds!r}")
    width = ttl_seconds * 1_000_000 + 1
    # JSON leaves out NULLs, so a missing template differs from an empty name.
    question = F.sha2(F.to_json(F.struct(*QUESTION)), 256)
    asked = checkpointed(
        requests_once.select(
            "id", "model_name", "estimated_cost", "latency_ms",
            question.alias("question"), F.unix_micros("timestamp").alias("at"), (~F.col("is_error") & has_reply()).alias("usable"),
        )
    )
    repeated = asked.groupBy("question").count().where("count > 1").select("question")
    usable = asked.where("usable").join(repeated, "question", "left_semi")
    chain = fired_chain(usable.select(F.col("question").alias("alert_type"), F.col("id").alias("node"), F.col("at").alias("ts_us")), width)
    stored = usable.join(chain.select(F.col("alert_type").alias("question"), F.col("node").alias("id")), ["question", "id"], "left_semi")

    slot = F.floor(F.col("at") / width)
    reply = F.struct("at", "id").alias("reply")
    offers = stored.select("question", F.explode(F.array(slot, slot + 1)).alias("slot"), reply).groupBy("question", "slot").agg(
        F.collect_list("reply").alias("replies")
    )
    answers = F.exists("replies", lambda r: (r < F.struct("at", "id")) & (F.col("at") - r["at"] < width))
    lookups = asked.withColumn("slot", slot).join(offers, ["question", "slot"], "left")
    return lookups.select("id", "model_name", "estimated_cost", "latency_ms", F.coalesce(answers, F.lit(False)).alias("hit"))


def cache_savings(requests_once: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Per model: requests, those a reply cache would have answered, and their cost and waiting time."""

    def saved(name: str):
        return exact_sum(F.when(F.col("hit"), F.coalesce(name, F.lit(0.0))).otherwise(0.0)).cast("double")

    return cache_lookups(requests_once, ttl_seconds).groupBy("model_name").agg(
        F.count("*").alias("request_count"),
        F.count_if("hit").alias("hit_count"),
        saved("estimated_cost").alias("saved_cost"),
        saved("latency_ms").alias("saved_ms"),
    )
