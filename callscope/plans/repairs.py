"""Jobs that mend stored tables: late buckets, columns old rows lack, violations nobody logged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.rules import jailbreak_labels, pii_labels
from callscope.functions.text import char_length
from callscope.operators import incidents, late
from callscope.operators.enrich import provider_of, with_cost
from callscope.operators.guardrails import output_reasons
from callscope.operators.metrics import REQUEST_METRIC_COLUMNS, bucket_measures, bucket_start
from callscope.operators.window import once, spread
from callscope.schemas import GUARDRAIL_LOGS
from callscope.sources.tables import conform, read_table
from callscope.sources.versioned import current_table, new_folder, replace_table


def service_incidents(spark: SparkSession, base_dir: str, bucket_minutes: int = 5) -> DataFrame:
    """Per model, the stretches of time with too many failed or too slow calls."""
    columns = ["id", "timestamp", "model_name", "latency_ms", "is_error"]
    requests = once(read_table(spark, base_dir, "llm_requests").select(*columns), "id")
    return incidents.service_incidents(requests, read_table(spark, base_dir, "threshold_overrides"), bucket_minutes)


def correct_live_metrics(
    spark: SparkSession, base_dir: str, bucket_minutes: int = 5, allowed_minutes: int = 60, table: str | None = None
) -> DataFrame:
    """Recompute the time buckets hit by requests that came too late for the stream, and return them.

    They replace their rows in the stored bucket table ``table``; all others stay. If there is none
    yet, it starts with what the stream has counted: the requests that came in time.
    """
    requests = once(read_table(spark, base_dir, "llm_requests").select("id", *REQUEST_METRIC_COLUMNS), "id")
    judged = late.with_lateness(requests, allowed_minutes)
    corrected = late.late_buckets(judged, bucket_minutes)
    table = table or new_folder(spark, "correct_live_metrics")
    stored = current_table(spark, table)
    if stored is None:
        bucket = bucket_start("timestamp", bucket_minutes).alias("bucket_start")
        stored = replace_table(judged.where("NOT late").groupBy(bucket).agg(*bucket_measures()), table)
    replace_table(late.replace_rows(stored, corrected, ["bucket_start"]), table)
    return corrected


DERIVABLE = ["provider", "total_tokens", "response_length", "estimated_cost"]


def filled_requests(requests_once: DataFrame, prices: DataFrame) -> DataFrame:
    """Requests with the columns that can be derived filled where they are NULL; ``filled`` lists those."""
    priced = with_cost(requests_once, prices, out_col="_cost", priced_col=None)
    tokens = F.col("prompt_tokens") + F.col("completion_tokens")
    derived = {
        "provider": provider_of("model_name"),
        "total_tokens": tokens,
        "response_length": F.coalesce(char_length("response"), F.lit(0)),
        "estimated_cost": F.when(tokens.isNotNull(), F.col("_cost").cast("double")),
    }

    def filled(name: str) -> Column:
        return F.when(F.col(name).isNull() & derived[name].isNotNull(), F.lit(name))

    columns = [F.coalesce(F.col(c), derived[c]).alias(c) if c in derived else F.col(c) for c in requests_once.columns]
    return priced.select(*columns, F.array_compact(F.array(*map(filled, DERIVABLE))).alias("filled"))


def backfill_requests(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Fill what old request rows lack but other columns tell; returns the columns filled and how.

    The whole request table with the filled values becomes the current version of ``table``; a table that
    was filled before is filled from itself, else from the request log.
    """
    table = table or new_folder(spark, "backfill_requests")
    stored = current_table(spark, table)
    requests = once(read_table(spark, base_dir, "llm_requests") if stored is None else stored, "id")
    filled = filled_requests(requests, read_table(spark, base_dir, "model_prices"))
    replace_table(filled.drop("filled"), table)
    return filled.select("id", *DERIVABLE, "filled")


def unlogged_violations(requests: DataFrame, violation_log: DataFrame) -> DataFrame:
    """Personal data, jailbreak attempts and invalid replies in stored requests that the log doesn't record.

    Texts are screened where they lie, and only the labels found are moved.
    """
    response = F.when(F.col("response") != "", F.col("response"))
    kinds = [
        ("input", "jailbreak", jailbreak_labels("prompt")),
        ("input", "pii", pii_labels("prompt")),
        ("output", "pii", F.when(response.isNotNull(), pii_labels("response"))),
        ("output", "output_invalid", F.when(response.isNotNull(), output_reasons("response"))),
    ]
    found = F.array(
        *[
            F.struct(F.lit(stage).alias("stage"), F.lit(kind).alias("violation_type"), F.array_distinct(labels).alias("labels"))
            for stage, kind, labels in kinds
        ]
    )
    rows = requests.select(F.col("id").alias("request_id"), "timestamp", "model_name", F.inline(found)).where("size(labels) > 0")
    keys = ["request_id", "stage", "violation_type"]
    missing = rows.dropDuplicates(keys).join(violation_log.select(*keys), keys, "left_anti")
    return missing.select(*keys, "timestamp", "model_name", "labels")


def as_log_rows(missing: DataFrame) -> DataFrame:
    """Violations found by the audit as rows of the violation log, logged without any action.

    Ids follow from request, stage and kind, so that adding the rows again can be noticed.
    """
    own = F.xxhash64("request_id", "stage", "violation_type").bitwiseAND(F.lit(2**63 - 1))
    described = missing.withColumns(
        {
            "id": own,
            "severity": F.when(F.col("violation_type") == "output_invalid", "medium").otherwise("high"),
            "action_taken": F.lit("log"),
        }
    )
    return conform(described, GUARDRAIL_LOGS)


def audit_violation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations in the stored requests that the violation log does not record."""
    requests = read_table(spark, base_dir, "llm_requests").select("id", "timestamp", "model_name", "prompt", "response")
    return unlogged_violations(spread(requests, "id"), read_table(spark, base_dir, "guardrail_logs"))
