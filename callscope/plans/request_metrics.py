"""Jobs over a folder of tables: the request-log metrics.

Each job takes ``(spark, base_dir)`` plus keyword parameters, reads the tables it
needs with their declared schemas and returns a lazy DataFrame. ``as_of`` None
means the newest timestamp in the log; ``hours`` 720 covers thirty days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import metrics
from callscope.operators.metrics import BUCKET_ORIGIN_US
from callscope.operators.window import AsOf
from callscope.sources.tables import read_table

WHOLE_LOG_HOURS = 720


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "llm_requests")


def metrics_summary(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, model_name: str | None = None
) -> DataFrame:
    """One-row summary of the window: volume, mean latency, nearest-rank p50/p95, cost, tokens and errors,
    rounded for an API.
    """
    return metrics.summary(_requests(spark, base_dir), as_of, hours, model_name)


def kpis(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, model_name: str | None = None
) -> DataFrame:
    """Dashboard key figures of the window, unrounded, with interpolated p50/p95/p99 of successful latency."""
    return metrics.kpis(_requests(spark, base_dir), as_of, hours, model_name)


def health_flags(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, model_name: str | None = None
) -> DataFrame:
    """High mean latency, high total cost and high error rate of the window against the applicable limits."""
    row = metrics.kpis(_requests(spark, base_dir), as_of, hours, model_name, percentiles=False)
    return metrics.health_flags(row, read_table(spark, base_dir, "threshold_overrides"), model_name)


def timeseries(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    bucket_minutes: int = 5,
    model_name: str | None = None,
) -> DataFrame:
    """Request metrics per fixed-width bucket (aligned to 2000-01-01 UTC), buckets with requests only."""
    return metrics.timeseries(_requests(spark, base_dir), as_of, hours, bucket_minutes, model_name)


def model_breakdown(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Per model as stored: volume, successful mean latency, cost, tokens and errors, busiest first."""
    return metrics.model_breakdown(_requests(spark, base_dir), as_of, hours)


def nearest_rank_percentiles(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS
) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 of successful latency per model."""
    return metrics.nearest_rank_by_model(_requests(spark, base_dir), as_of, hours)


def approx_latency_percentiles(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, accuracy: int = 10_000
) -> DataFrame:
    """Sketch p50/p95/p99 of successful latency per model, with exact counts, for very large logs."""
    return metrics.approx_by_model(_requests(spark, base_dir), as_of, hours, accuracy)


def latency_histogram(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, model_name: str | None = None
) -> DataFrame:
    """Forty equal-width bins of successful latency with the mean and p95 on every row."""
    return metrics.latency_histogram(_requests(spark, base_dir), as_of, hours, model_name)


def model_share(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Request count and share of all requests per model."""
    return metrics.model_share(_requests(spark, base_dir), as_of, hours)


def provider_share(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Request count and share of all requests per stored provider (NULL counted as the default)."""
    return metrics.provider_share(_requests(spark, base_dir), as_of, hours)


def latency_impact(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Per minute with both: mean screening latency beside mean successful model latency."""
    return metrics.latency_impact(_requests(spark, base_dir), read_table(spark, base_dir, "guardrail_logs"), as_of, hours)


def error_breakdown(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Per model and error message: failed calls, their share of the model's calls, first and last seen."""
    return metrics.error_breakdown(_requests(spark, base_dir), as_of, hours)


def models_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct model name in the log, sorted."""
    return metrics.models_seen(_requests(spark, base_dir))


def priced_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price list, sorted by model name."""
    return metrics.priced_models(read_table(spark, base_dir, "model_prices"))


# Check SQL (DuckDB) stating the results of the jobs above, over the tables registered as views
# under their own names, with the jobs' default parameters (the thirty days up to
# the newest request). Used by the tests to check the Spark plans.

REQUESTS_WINDOW_SQL = """r AS (SELECT * FROM llm_requests QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
w AS (SELECT * FROM r WHERE "timestamp" >= (SELECT max("timestamp") FROM llm_requests) - INTERVAL 720 HOUR)"""


def minute_sql(col: str = '"timestamp"', minutes: int = 1, origin_us: int = 0) -> str:
    """SQL of a UTC timestamp floored to ``minutes`` from ``origin_us``, as TIMESTAMPTZ."""
    width = minutes * 60_000_000
    return (
        f"timezone('UTC', make_timestamp(epoch_us({col}) - (((epoch_us({col}) - {origin_us}) % {width}) + {width}) % {width}))"
    )


def mean_sql(expr: str, scale: int = 6) -> str:
    """Mean of the non-NULL values of ``expr`` from an exact decimal sum, as the Spark side computes it."""
    return f"(CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,{scale}))) AS DOUBLE) / count({expr}))"


def round_sql(expr: str, places: int) -> str:
    """Half-up rounding of a double's written (shortest) form, as the Spark side rounds it."""
    return f"round(CAST(CAST(CAST({expr} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,12)), {places})::DOUBLE"


def interpolated_sql(source: str, group: str, value: str, qs: dict[str, float]) -> str:
    """A query over ``source`` giving ``grp`` and, per name in ``qs``, the linear interpolation at
    position (k - 1) x q of the group's sorted ``value`` (NumPy's form)."""
    picks = []
    outs = []
    for name, q in qs.items():
        pos = f"(k - 1)::DOUBLE * {q!r}::DOUBLE"
        picks.append(
            f"max(v) FILTER (WHERE rn = floor({pos}) + 1) AS {name}_lo, max(v) FILTER (WHERE rn = ceil({pos}) + 1) AS {name}_hi, "
            f"{pos} - floor({pos}) AS {name}_f"
        )
        outs.append(
            f"CASE WHEN {name}_f < 0.5 THEN {name}_lo + ({name}_hi - {name}_lo) * {name}_f "
            f"ELSE {name}_hi - ({name}_hi - {name}_lo) * (1.0 - {name}_f) END AS {name}"
        )
    ranked = (
        f"SELECT {group} AS grp, {value} AS v, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS rn, "
        f"count(*) OVER (PARTITION BY {group}) AS k FROM {source}"
    )
    return f"SELECT grp, {', '.join(outs)} FROM (SELECT grp, k, {', '.join(picks)} FROM ({ranked}) GROUP BY grp, k)"


METRICS_SUMMARY_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
ok AS (SELECT latency_ms AS v, row_number() OVER (ORDER BY latency_ms) AS rn, count(*) OVER () AS n
       FROM w WHERE NOT is_error AND latency_ms IS NOT NULL),
a AS (SELECT count(*) AS total, {mean_sql('latency_ms')} AS lat,
             sum(CAST(estimated_cost AS DECIMAL(38,12))) AS cost, sum(total_tokens) AS tokens,
             {mean_sql('total_tokens')} AS avg_tokens, count(*) FILTER (WHERE is_error) AS errors FROM w)
SELECT total::BIGINT AS total_requests,
       coalesce({round_sql('lat', 2)}, 0.0) AS avg_latency_ms,
       coalesce({round_sql('(SELECT v FROM ok WHERE rn = greatest(1, ceil(n * 50 / 100.0)))', 2)}, 0.0) AS p50_latency_ms,
       coalesce({round_sql('(SELECT v FROM ok WHERE rn = greatest(1, ceil(n * 95 / 100.0)))', 2)}, 0.0) AS p95_latency_ms,
       coalesce(round(cost, 6)::DOUBLE, 0.0) AS total_cost_usd,
       coalesce(tokens, 0)::BIGINT AS total_tokens,
       coalesce({round_sql('avg_tokens', 2)}, 0.0) AS avg_tokens,
       errors::BIGINT AS error_count,
       coalesce({round_sql('errors * 100.0 / nullif(total, 0)', 2)}, 0.0) AS error_rate_pct,
       720::INTEGER AS hours
FROM a"""

KPIS_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_error) AS ok_rows,
             {mean_sql('CASE WHEN NOT is_error THEN latency_ms END')} AS lat,
             sum(CAST(estimated_cost AS DECIMAL(38,12))) AS cost, count(*) FILTER (WHERE is_error) AS errors,
             {mean_sql('total_tokens')} AS avg_tokens,
             {mean_sql('feedback_score')} AS avg_feedback FROM w),
p AS ({interpolated_sql("(SELECT * FROM w WHERE NOT is_error AND latency_ms IS NOT NULL)", "1", "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99})})
SELECT n::BIGINT AS request_count, lat AS avg_latency_ms,
       CASE WHEN ok_rows = 0 THEN 0.0 ELSE p50 END AS p50_latency_ms,
       CASE WHEN ok_rows = 0 THEN 0.0 ELSE p95 END AS p95_latency_ms,
       CASE WHEN ok_rows = 0 THEN 0.0 ELSE p99 END AS p99_latency_ms,
       coalesce(cost::DOUBLE, 0.0) AS total_cost, errors::BIGINT AS error_count,
       coalesce(errors * 100.0 / nullif(n, 0), 0.0)::DOUBLE AS error_rate_pct, avg_tokens, avg_feedback
FROM a LEFT JOIN p ON true"""

HEALTH_FLAGS_SQL = f"""WITH k AS ({KPIS_SQL})
SELECT 5000.0::DOUBLE AS latency_limit_ms, 0.1::DOUBLE AS cost_limit_usd,
       coalesce(avg_latency_ms > 5000.0, false) AS latency_high,
       coalesce(total_cost > 0.1, false) AS cost_high,
       coalesce(error_rate_pct > 5.0, false) AS error_high
FROM k"""

TIMESERIES_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT {minute_sql('"timestamp"', 5, BUCKET_ORIGIN_US)} AS bucket_start,
       count(*)::BIGINT AS request_count,
       coalesce({round_sql(mean_sql('CASE WHEN NOT is_error THEN latency_ms END'), 2)}, 0.0) AS avg_latency_ms,
       coalesce(round(sum(CAST(estimated_cost AS DECIMAL(38,12))), 8)::DOUBLE, 0.0) AS total_cost,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       (count(*) FILTER (WHERE is_error))::BIGINT AS error_count
FROM w GROUP BY 1 ORDER BY 1"""

MODEL_BREAKDOWN_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT model_name, count(*)::BIGINT AS request_count,
       coalesce({round_sql(mean_sql('CASE WHEN NOT is_error THEN latency_ms END'), 2)}, 0.0) AS avg_latency_ms,
       coalesce(round(sum(CAST(estimated_cost AS DECIMAL(38,12))), 6)::DOUBLE, 0.0) AS total_cost,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       (count(*) FILTER (WHERE is_error))::BIGINT AS error_count
FROM w GROUP BY model_name ORDER BY request_count DESC, model_name"""

NEAREST_RANK_PERCENTILES_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
m AS (SELECT model_name, count(latency_ms) FILTER (WHERE NOT is_error) AS n FROM w GROUP BY model_name),
ok AS (SELECT model_name, latency_ms AS v, row_number() OVER (PARTITION BY model_name ORDER BY latency_ms) AS rn
       FROM w WHERE NOT is_error AND latency_ms IS NOT NULL)
SELECT m.model_name, m.n::BIGINT AS n,
       coalesce((SELECT v FROM ok WHERE ok.model_name = m.model_name AND rn = greatest(1, ceil(m.n * 50 / 100.0))), 0.0) AS p50_latency_ms,
       coalesce((SELECT v FROM ok WHERE ok.model_name = m.model_name AND rn = greatest(1, ceil(m.n * 95 / 100.0))), 0.0) AS p95_latency_ms,
       coalesce((SELECT v FROM ok WHERE ok.model_name = m.model_name AND rn = greatest(1, ceil(m.n * 99 / 100.0))), 0.0) AS p99_latency_ms
FROM m"""

LATENCY_HISTOGRAM_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
v AS (SELECT latency_ms AS x FROM w WHERE NOT is_error AND latency_ms IS NOT NULL),
p AS ({interpolated_sql("v", "1", "x", {"p95": 0.95})}),
s AS (SELECT min(x) AS lo, max(x) AS hi, {mean_sql('x')} AS mean, (SELECT p95 FROM p) AS p95,
             (max(x) - min(x)) / 40.0 AS wd FROM v HAVING count(x) > 0),
b AS (SELECT CASE WHEN s.wd = 0 THEN 1 ELSE least(CAST(floor((v.x - s.lo) / s.wd) AS INTEGER) + 1, 40) END AS bin,
             count(*) AS c FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, s.lo + (g.bin - 1) * s.wd AS bin_start, s.lo + g.bin * s.wd AS bin_end,
       coalesce(b.c, 0)::BIGINT AS count, s.mean AS mean_latency_ms, s.p95 AS p95_latency_ms
FROM s CROSS JOIN range(1, 41) g(bin) LEFT JOIN b ON b.bin = g.bin ORDER BY 1"""

MODEL_SHARE_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT model_name, count(*)::BIGINT AS request_count, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM w GROUP BY model_name"""

PROVIDER_SHARE_SQL = f"""WITH {REQUESTS_WINDOW_SQL}
SELECT coalesce(provider, 'anthropic') AS provider, count(*)::BIGINT AS request_count,
       count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM w GROUP BY 1"""

LATENCY_IMPACT_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
m AS (SELECT {minute_sql()} AS minute, {mean_sql('latency_ms')} AS model_latency_ms
      FROM w WHERE NOT is_error AND latency_ms IS NOT NULL GROUP BY 1),
g AS (SELECT {minute_sql()} AS minute, {mean_sql('latency_ms')} AS guard_latency_ms
      FROM guardrail_logs
      WHERE "timestamp" >= (SELECT max("timestamp") FROM llm_requests) - INTERVAL 720 HOUR AND latency_ms IS NOT NULL
      GROUP BY 1)
SELECT g.minute, g.guard_latency_ms, m.model_latency_ms FROM g JOIN m USING (minute) ORDER BY 1"""

MODELS_SEEN_SQL = "SELECT DISTINCT model_name FROM llm_requests WHERE model_name IS NOT NULL ORDER BY 1"

PRICED_MODELS_SQL = "SELECT model_name, input_price, output_price FROM model_prices ORDER BY model_name"

ERROR_BREAKDOWN_SQL = f"""WITH {REQUESTS_WINDOW_SQL},
p AS (SELECT model_name, error, (count(*) FILTER (WHERE is_error))::BIGINT AS error_count, count(*) AS n,
             min("timestamp") FILTER (WHERE is_error) AS first_seen, max("timestamp") FILTER (WHERE is_error) AS last_seen
      FROM w GROUP BY model_name, error)
SELECT model_name, error, error_count, error_count * 100.0 / sum(n) OVER (PARTITION BY model_name) AS share_pct,
       first_seen, last_seen
FROM p QUALIFY error_count > 0 ORDER BY error_count DESC, model_name, error"""
