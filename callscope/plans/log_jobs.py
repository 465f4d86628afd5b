"""Jobs over a folder of tables: request views, pages, searches, exports, spans and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import anomalies, series, views
from callscope.operators.spans import DEFAULT_MAX_TOKENS, request_spans
from callscope.operators.window import AsOf, once
from callscope.plans.request_metrics import REQUESTS_WINDOW_SQL, WHOLE_LOG_HOURS, interpolated_sql, mean_sql, minute_sql
from callscope.schemas import TABLES
from callscope.sources import ingest
from callscope.sources.tables import read_table
from callscope.sources.versioned import new_folder

# Default search of the prompt previews: refund requests, in any case or script.
DEFAULT_SEARCH = r"\brefund\w*"


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "llm_requests")


def conform_old_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log with its older files, every stored row in the current columns.

    Columns are matched by name; those that older files lack are NULL. Nothing is
    derived, merged or dropped.
    """
    parts = [read_table(spark, base_dir, name, TABLES["llm_requests"]) for name in ("request_log_v1", "request_log_v2")]
    return parts[0].unionByName(parts[1]).unionByName(_requests(spark, base_dir))


CONFORM_OLD_LOGS_SQL = """
WITH logs AS (
    SELECT * FROM llm_requests
    UNION ALL BY NAME SELECT * FROM request_log_v1
    UNION ALL BY NAME SELECT * FROM request_log_v2
)
SELECT id, timestamp, prompt, response, model_name, latency_ms, prompt_tokens, completion_tokens, total_tokens,
       estimated_cost, error, is_error, feedback_score, response_length, provider, trace_id, prompt_template_id,
       prompt_template_name, prompt_template_version, prompt_variables
FROM logs
"""


def request_view(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, model_name: str | None = None
) -> DataFrame:
    """Requests of the window with 120/200-character previews and the default provider for NULL."""
    return views.request_view(_requests(spark, base_dir), as_of, hours, model_name)


def search_prompts(
    spark: SparkSession,
    base_dir: str,
    pattern: str = DEFAULT_SEARCH,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
) -> DataFrame:
    """Requests whose prompt preview matches a case-insensitive, Unicode-aware regular expression."""
    return views.search_prompts(_requests(spark, base_dir), pattern, as_of, hours, model_name)


def recent_requests(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
    errors_only: bool = False,
    search: str | None = None,
    n: int = 10,
) -> DataFrame:
    """The newest requests of the window, after the errors-only and search filters, ranked."""
    return views.recent_requests(_requests(spark, base_dir), as_of, hours, model_name, errors_only, search, n)


def request_page(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int | None = WHOLE_LOG_HOURS,
    model_name: str | None = None,
    offset: int = 0,
    limit: int = 50,
) -> DataFrame:
    """A page of stored request rows, newest first."""
    return views.request_page(_requests(spark, base_dir), as_of, hours, model_name, offset, limit)


def violation_page(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    violation_type: str | None = None,
    stage: str | None = None,
    offset: int = 0,
    limit: int = 100,
) -> DataFrame:
    """A page of the violation log, newest first, with optional type and stage filters."""
    return views.violation_page(
        read_table(spark, base_dir, "guardrail_logs"), as_of, hours, violation_type, stage, offset, limit
    )


def export_requests_full(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """The export rows, which are also written as CSV files: parts in row order, each with a header."""
    rows = views.export_rows(_requests(spark, base_dir), as_of, hours, model_name)
    views.write_csv(rows, out_path or new_folder(spark, "export_requests_full"), one_file=False)
    return rows


def export_requests_view(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    model_name: str | None = None,
    errors_only: bool = False,
    search: str | None = None,
    n: int = 100,
    out_path: str | None = None,
) -> DataFrame:
    """The recent-requests table as displayed (formatted, renamed); with ``out_path`` also one CSV."""
    recent = views.recent_requests(_requests(spark, base_dir), as_of, hours, model_name, errors_only, search, n)
    rows = views.requests_export_view(recent)
    if out_path:
        views.write_csv(rows, out_path)
    return rows


def export_violations(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    violation_type: str | None = None,
    n: int = 50,
    out_path: str | None = None,
) -> DataFrame:
    """The newest violation rows as displayed (formatted, renamed); with ``out_path`` also one CSV."""
    rows = views.violations_export_view(read_table(spark, base_dir, "guardrail_logs"), as_of, hours, violation_type, n)
    if out_path:
        views.write_csv(rows, out_path)
    return rows


def write_request_spans(
    spark: SparkSession, base_dir: str, max_tokens: int = DEFAULT_MAX_TOKENS, out_path: str | None = None
) -> DataFrame:
    """The span table at ``out_path`` (by default a new folder), rewritten with one span per request."""
    # Span columns are computed on every copy and copies dropped afterwards: lengths, not texts, move.
    spans = once(request_spans(_requests(spark, base_dir), max_tokens), "request_id")
    out_path = out_path or new_folder(spark, "request_spans")
    spans.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def _land(
    spark: SparkSession, job: str, landed: DataFrame, bad: DataFrame, table_path: str | None, quarantine_path: str | None
) -> DataFrame:
    folder = new_folder(spark, job)
    table_path = table_path or f"{folder}/table"
    ingest.write_partitioned(landed, table_path)
    ingest.write_quarantine(bad, quarantine_path or f"{folder}/quarantine")
    return spark.read.schema(landed.schema).parquet(table_path)


def ingest_requests(
    spark: SparkSession, base_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Land the request log in the table at ``table_path``, by event date, and return that table.

    Rows without a required column go to the quarantine. Both paths are new folders by default.
    """
    return _land(spark, "ingest_requests", *ingest.landed_requests(_requests(spark, base_dir)), table_path, quarantine_path)


def ingest_violations(
    spark: SparkSession, base_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Land the violation log, its metadata parsed field by field, as :func:`ingest_requests` does the request log."""
    landed, bad = ingest.landed_violations(read_table(spark, base_dir, "guardrail_logs"))
    return _land(spark, "ingest_violations", landed, bad, table_path, quarantine_path)


def _series_job(fn):
    def job(
        spark: SparkSession,
        base_dir: str,
        as_of: AsOf = None,
        hours: int = WHOLE_LOG_HOURS,
        model_name: str | None = None,
    ) -> DataFrame:
        return fn(_requests(spark, base_dir), as_of, hours, model_name)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


latency_series = _series_job(series.latency_series)
cost_series = _series_job(series.cost_series)
token_series = _series_job(series.token_series)
request_rate = _series_job(series.request_rate)
cumulative_cost = _series_job(series.cumulative_cost)
cost_forecast = _series_job(series.cost_forecast)
recent_trend = _series_job(series.recent_trend)
bucket_anomalies = _series_job(anomalies.bucket_anomalies)
request_anomalies = _series_job(anomalies.request_anomalies)
anomaly_summary = _series_job(anomalies.anomaly_summary)
top_anomalies = _series_job(anomalies.top_anomalies)


# Check SQL (DuckDB) stating the results of the jobs above with their default parameters.


VIOLATIONS_WINDOW_SQL = """v AS (SELECT * FROM guardrail_logs
       WHERE "timestamp" >= (SELECT max("timestamp") FROM guardrail_logs) - INTERVAL 720 HOUR)"""

REQUEST_VIEW_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT id, "timestamp", model_name, coalesce(provider, 'anthropic') AS provider, latency_ms, prompt_tokens,
       completion_tokens, total_tokens, estimated_cost, is_error, feedback_score, response_length,
       substring(prompt, 1, 120) AS prompt_preview, substring(response, 1, 200) AS response_preview
FROM w"""

RECENT_REQUESTS_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, id, "timestamp", model_name,
       coalesce(provider, 'anthropic') AS provider, latency_ms, total_tokens, estimated_cost, is_error, feedback_score,
       substring(prompt, 1, 120) AS prompt_preview, substring(response, 1, 200) AS response_preview
FROM w ORDER BY "timestamp" DESC, id DESC LIMIT 10"""

REQUEST_PAGE_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT id, "timestamp", model_name, latency_ms, prompt_tokens, completion_tokens, total_tokens, estimated_cost,
       is_error, feedback_score, response_length, trace_id, prompt, response, prompt_template_name,
       prompt_template_version
FROM w ORDER BY "timestamp" DESC, id DESC LIMIT 50"""

VIOLATION_PAGE_SQL = f"""WITH {VIOLATIONS_WINDOW_SQL}
SELECT * FROM v ORDER BY "timestamp" DESC, id DESC LIMIT 100"""

EXPORT_REQUESTS_FULL_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT id, strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS "timestamp", model_name,
       coalesce(provider, 'anthropic') AS provider, latency_ms, prompt_tokens, completion_tokens, total_tokens,
       estimated_cost, is_error, feedback_score, response_length
FROM w"""

SPAN_PROVIDER_SQL = """CASE WHEN lower(model_name) LIKE 'gpt-%' OR lower(model_name) LIKE 'o1%' OR lower(model_name) LIKE 'o3%'
            OR lower(model_name) LIKE 'o4-%' THEN 'openai'
          WHEN lower(model_name) LIKE 'gemini-%' THEN 'google'
          WHEN lower(model_name) LIKE 'mistral-%' OR lower(model_name) LIKE 'mixtral-%'
            OR lower(model_name) LIKE 'codestral-%' OR lower(model_name) LIKE 'pixtral-%' THEN 'mistral'
          ELSE 'anthropic' END"""

WRITE_REQUEST_SPANS_SQL = f"""WITH r AS (SELECT * FROM llm_requests QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id AS request_id, 'llm.generate' AS span_name, "timestamp" AS start_time, trace_id, model_name AS model,
       {SPAN_PROVIDER_SQL} AS provider, length(prompt)::BIGINT AS prompt_length, 1024::INTEGER AS max_tokens,
       CASE WHEN prompt_template_name IS NOT NULL
            THEN prompt_template_name || ':v' || CAST(prompt_template_version AS VARCHAR) END AS prompt_template,
       prompt_tokens, completion_tokens, (prompt_tokens + completion_tokens)::BIGINT AS total_tokens,
       coalesce(length(response), 0)::BIGINT AS response_length, latency_ms, estimated_cost AS estimated_cost_usd,
       is_error AS error, error AS error_message
FROM r"""

INGEST_REQUESTS_SQL = """SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM llm_requests
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND prompt IS NOT NULL AND model_name IS NOT NULL AND is_error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"""

OK_LATENCY_SQL = "WHERE NOT is_error AND latency_ms IS NOT NULL"

LATENCY_SERIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
o AS (SELECT {minute_sql()} AS minute, latency_ms FROM w {OK_LATENCY_SQL}),
p AS ({interpolated_sql("o", "minute", "latency_ms", {"p95": 0.95})})
SELECT o.minute, {mean_sql('latency_ms')} AS avg_latency_ms, any_value(p.p95) AS p95_latency_ms
FROM o JOIN p ON p.grp = o.minute GROUP BY 1 ORDER BY 1"""

_PER_MINUTE_SQL = f"""m AS (SELECT {minute_sql()} AS minute, sum(CAST(estimated_cost AS DECIMAL(38,12))) AS cost,
              sum(prompt_tokens) AS pt, sum(completion_tokens) AS ct, count(*) AS n FROM w GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(minute) FROM m), (SELECT max(minute) FROM m), INTERVAL 1 MINUTE)) AS minute),
d AS (SELECT g.minute, coalesce(m.cost, 0) AS cost, coalesce(m.pt, 0) AS pt, coalesce(m.ct, 0) AS ct,
             coalesce(m.n, 0) AS n FROM g LEFT JOIN m USING (minute))"""

COST_SERIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_PER_MINUTE_SQL}
SELECT minute, cost::DOUBLE AS cost FROM d ORDER BY 1"""

TOKEN_SERIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_PER_MINUTE_SQL}
SELECT minute, pt::BIGINT AS prompt_tokens, ct::BIGINT AS completion_tokens FROM d ORDER BY 1"""

REQUEST_RATE_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_PER_MINUTE_SQL}
SELECT minute, n::BIGINT AS request_count FROM d ORDER BY 1"""

CUMULATIVE_COST_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_PER_MINUTE_SQL}
SELECT minute, cost::DOUBLE AS cost,
       (sum(cost) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cumulative_cost
FROM d ORDER BY 1"""

COST_FORECAST_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_PER_MINUTE_SQL},
c AS (SELECT minute, CAST(sum(cost) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,12)) AS y,
             row_number() OVER (ORDER BY minute) - 1 AS x FROM d),
fe AS (SELECT count(*) AS n, sum(y) AS sy, max(minute) AS last FROM c HAVING count(*) >= 4),
fs AS (SELECT fe.n, fe.sy, fe.last, sum(CAST(2 * c.x - (fe.n - 1) AS DECIMAL(10,0)) * c.y) AS sxy FROM c, fe GROUP BY 1, 2, 3),
ff AS (SELECT n, last, 2.0 * CAST(sxy AS DOUBLE) / ((CAST(n AS DOUBLE) * CAST(n AS DOUBLE) * CAST(n AS DOUBLE) - CAST(n AS DOUBLE)) / 3.0) AS b,
             sy FROM fs),
fg AS (SELECT n, last, b, CAST(sy AS DOUBLE) / CAST(n AS DOUBLE) - b * ((CAST(n AS DOUBLE) - 1.0) / 2.0) AS a FROM ff)
SELECT t.step::INTEGER AS step, fg.last + t.step * INTERVAL 1 MINUTE AS minute, fg.a + fg.b * CAST(fg.n - 1 + t.step AS DOUBLE) AS forecast_cost
FROM fg, LATERAL (SELECT unnest(range(0, greatest(6, fg.n // 4) + 1)) AS step) t ORDER BY 1"""

BUCKET_ANOMALIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
l AS (SELECT {minute_sql()} AS minute, {mean_sql('latency_ms')} AS v FROM w {OK_LATENCY_SQL} GROUP BY 1),
m AS (SELECT {mean_sql('v', 10)} AS m, count(v) AS k FROM l),
s AS (SELECT m.m, CASE WHEN m.k > 1 THEN sqrt(CAST(sum(CAST(CAST((l.v - m.m) * (l.v - m.m) AS VARCHAR) AS DECIMAL(38,10))) AS DOUBLE)
                                       / CAST(m.k - 1 AS DOUBLE)) END AS sd
      FROM l, m GROUP BY m.m, m.k),
z AS (SELECT minute, v AS avg_latency_ms, (v - s.m) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS z FROM l, s)
SELECT * FROM z WHERE abs(z) > 2.5 ORDER BY minute"""

def _deviation_sql(expr: str, mean: str, scale: int) -> str:
    return f"sum(CAST(CAST(({expr} - {mean}) * ({expr} - {mean}) AS VARCHAR) AS DECIMAL(38,{scale})))"


_OK_LAT = "CASE WHEN NOT is_error THEN latency_ms END"

_SCORED_SQL = f"""m AS (SELECT count(*) FILTER (WHERE NOT is_error) AS ok_rows,
              {mean_sql(_OK_LAT)} AS lm, count({_OK_LAT}) AS ln,
              {mean_sql('estimated_cost', 10)} AS cm, count(estimated_cost) AS cn FROM w),
s AS (SELECT m.ok_rows, m.lm, m.cm,
             CASE WHEN m.ln > 1 THEN sqrt(CAST({_deviation_sql(_OK_LAT, 'm.lm', 10)} AS DOUBLE) / CAST(m.ln - 1 AS DOUBLE)) END AS ls,
             CASE WHEN m.cn > 1 THEN sqrt(CAST({_deviation_sql('estimated_cost', 'm.cm', 18)} AS DOUBLE) / CAST(m.cn - 1 AS DOUBLE)) END AS cs
      FROM w, m GROUP BY m.ok_rows, m.lm, m.ln, m.cm, m.cn),
z AS (SELECT w.*, CASE WHEN NOT is_error THEN (latency_ms - lm) / CASE WHEN ls = 0 THEN 1.0 ELSE ls END END AS lz,
             (estimated_cost - cm) / CASE WHEN cs = 0 THEN 1.0 ELSE cs END AS cz
      FROM w, s WHERE s.ok_rows >= 5),
f AS (SELECT *, coalesce(abs(lz) > 2.5, false) AS lf, coalesce(abs(cz) > 2.5, false) AS cf FROM z),
a AS (SELECT id, "timestamp", model_name, latency_ms, estimated_cost,
             CASE WHEN lf THEN 'Latency' ELSE 'Cost' END AS signal, CASE WHEN lf THEN lz ELSE cz END AS z_score
      FROM f WHERE lf OR cf)"""

REQUEST_ANOMALIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_SCORED_SQL}
SELECT * FROM a"""

ANOMALY_SUMMARY_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_SCORED_SQL}
SELECT (SELECT count(*) FROM a)::BIGINT AS n_anomalies,
       (SELECT count(*) FROM f WHERE lf)::BIGINT AS latency_spikes,
       (SELECT count(*) FROM f WHERE cf)::BIGINT AS cost_spikes,
       coalesce((SELECT max(abs(z_score)) FROM a), 0.0) AS worst_abs_z,
       coalesce((SELECT max(abs(z_score)) FROM a), 0.0) > 3.5 AS severe"""

TOP_ANOMALIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL}, {_SCORED_SQL}
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, id) AS INTEGER) AS rank, *
FROM a ORDER BY abs(z_score) DESC, id LIMIT 20"""
