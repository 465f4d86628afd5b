"""Declared schemas of the monitoring tables.

Every read passes one of these schemas explicitly; nothing is inferred, so an
older file that lacks a newer column reads it as NULL instead of failing or
changing type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 8)
PRICE = DecimalType(10, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LLM_REQUESTS = _schema(
    ("id", LongType()),
    ("timestamp", TimestampType()),
    ("prompt", StringType()),
    ("response", StringType()),
    ("model_name", StringType()),
    ("latency_ms", DoubleType()),
    ("prompt_tokens", LongType()),
    ("completion_tokens", LongType()),
    ("total_tokens", LongType()),
    ("estimated_cost", DoubleType()),
    ("error", StringType()),
    ("is_error", BooleanType()),
    ("feedback_score", DoubleType()),
    ("response_length", LongType()),
    ("provider", StringType()),
    ("trace_id", StringType()),
    ("prompt_template_id", LongType()),
    ("prompt_template_name", StringType()),
    ("prompt_template_version", IntegerType()),
    ("prompt_variables", StringType()),
)

GUARDRAIL_LOGS = _schema(
    ("id", LongType()),
    ("request_id", LongType()),
    ("timestamp", TimestampType()),
    ("stage", StringType()),
    ("violation_type", StringType()),
    ("severity", StringType()),
    ("action_taken", StringType()),
    ("latency_ms", DoubleType()),
    ("snippet", StringType()),
    ("metadata_json", StringType()),
)

PROMPT_TEMPLATES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("version", IntegerType()),
    ("content", StringType()),
    ("system_prompt", StringType()),
    ("description", StringType()),
    ("created_at", TimestampType()),
    ("is_active", BooleanType()),
)

MODEL_PRICES = _schema(
    ("model_name", StringType()),
    ("input_price", PRICE),
    ("output_price", PRICE),
)

THRESHOLD_OVERRIDES = _schema(
    ("model_name", StringType()),
    ("latency_ms", DoubleType()),
    ("cost_usd", DoubleType()),
)

FEEDBACK_UPDATES = _schema(
    ("seq", LongType()),
    ("request_id", LongType()),
    ("score", DoubleType()),
    ("received_at", TimestampType()),
)

CALL_INPUTS = _schema(
    ("id", LongType()),
    ("timestamp", TimestampType()),
    ("prompt", StringType()),
    ("template_name", StringType()),
    ("template_version", IntegerType()),
    ("variables_json", StringType()),
    ("system", StringType()),
    ("model_name", StringType()),
    ("feedback_score", DoubleType()),
)

MODEL_REPLIES = _schema(
    ("call_id", LongType()),
    ("response", StringType()),
    ("prompt_tokens", LongType()),
    ("completion_tokens", LongType()),
    ("elapsed_ms", DoubleType()),
    ("error", StringType()),
)

JUDGE_REPLIES = _schema(
    ("request_id", LongType()),
    ("reply", StringType()),
)

POLICY_VERDICTS = _schema(
    ("call_id", LongType()),
    ("stage", StringType()),
    ("verdict", StringType()),
)

TEMPLATE_SUBMISSIONS = _schema(
    ("seq", LongType()),
    ("submitted_at", TimestampType()),
    ("name", StringType()),
    ("content", StringType()),
    ("system_prompt", StringType()),
    ("description", StringType()),
)

AB_REQUESTS = _schema(
    ("id", LongType()),
    ("timestamp", TimestampType()),
    ("name", StringType()),
    ("version_a", IntegerType()),
    ("version_b", IntegerType()),
    ("variables_json", StringType()),
    ("prompt", StringType()),
    ("system", StringType()),
)

DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

# Parsed form of guardrail_logs.metadata_json.
VIOLATION_METADATA = StructType(
    [
        StructField("pii_types", ArrayType(StringType()), True),
        StructField("jailbreak_patterns", ArrayType(StringType()), True),
        StructField("output_reasons", ArrayType(StringType()), True),
        StructField("block_reason", StringType(), True),
        StructField("nemo_blocked", BooleanType(), True),
    ]
)

TABLES: dict[str, StructType] = {
    "llm_requests": LLM_REQUESTS,
    "guardrail_logs": GUARDRAIL_LOGS,
    "prompt_templates": PROMPT_TEMPLATES,
    "model_prices": MODEL_PRICES,
    "threshold_overrides": THRESHOLD_OVERRIDES,
    "feedback_updates": FEEDBACK_UPDATES,
    "call_inputs": CALL_INPUTS,
    "model_replies": MODEL_REPLIES,
    "judge_replies": JUDGE_REPLIES,
    "policy_verdicts": POLICY_VERDICTS,
    "template_submissions": TEMPLATE_SUBMISSIONS,
    "ab_requests": AB_REQUESTS,
    "documents": DOCUMENTS,
}
