"""Jobs over a folder of tables: the template registry, template use and version experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import experiments, templates
from callscope.operators.window import AsOf
from callscope.plans.request_metrics import REQUESTS_WINDOW_SQL, WHOLE_LOG_HOURS, mean_sql, round_sql
from callscope.sources.tables import read_table
from callscope.sources.versioned import current_table, new_folder, replace_table

# A version whose error rate in the log exceeds this share (percent) is retired by default.
RETIRE_ERROR_RATE_PCT = 10.0


def _registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prompt_templates")


def _stored_registry(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """The registry kept at ``path``, which starts as the one in ``base_dir``."""
    stored = current_table(spark, path)
    return replace_table(_registry(spark, base_dir), path) if stored is None else stored


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "llm_requests")


def validate_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reasons each template submission would be rejected; valid submissions have none."""
    return templates.validate_templates(read_table(spark, base_dir, "template_submissions"))


def register_templates(
    spark: SparkSession, base_dir: str, registry_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Add valid submissions to the registry kept at ``registry_path`` as new versions, and return these.

    Submissions with reasons against them replace the table at ``rejects_path``. Both are new folders by default.
    """
    folder = new_folder(spark, "register_templates")
    registry_path = registry_path or f"{folder}/registry"
    registry = _stored_registry(spark, base_dir, registry_path)
    accepted, rejected = templates.register_templates(registry, read_table(spark, base_dir, "template_submissions"))
    replace_table(registry.unionByName(accepted.drop("seq")), registry_path)
    replace_table(rejected, rejects_path or f"{folder}/rejected")
    return accepted


def import_templates(spark: SparkSession, base_dir: str, seed: DataFrame, registry_path: str | None = None) -> DataFrame:
    """Add the seed templates that the registry kept at ``registry_path`` lacks, and return them."""
    registry_path = registry_path or new_folder(spark, "import_templates")
    registry = _stored_registry(spark, base_dir, registry_path)
    added = templates.import_templates(registry, seed)
    replace_table(registry.unionByName(added), registry_path)
    return added


def failing_versions(requests: DataFrame, max_error_rate_pct: float = RETIRE_ERROR_RATE_PCT) -> DataFrame:
    """(name, version) keys of template versions whose logged error rate exceeds the limit."""
    metrics = experiments.version_metrics(requests, None, WHOLE_LOG_HOURS)
    return metrics.where(F.col("error_rate_pct") > F.lit(max_error_rate_pct)).select(
        F.col("template_name").alias("name"), "version"
    )


def deactivate_templates(
    spark: SparkSession,
    base_dir: str,
    keys: DataFrame | None = None,
    registry_path: str | None = None,
    unknown_path: str | None = None,
) -> DataFrame:
    """The registry kept at ``registry_path`` with the given versions deactivated; by default, versions failing in the log.

    Keys that name no template replace the table at ``unknown_path``. Both are new folders by default.
    """
    folder = new_folder(spark, "deactivate_templates")
    registry_path = registry_path or f"{folder}/registry"
    if keys is None:
        keys = failing_versions(_requests(spark, base_dir))
    updated, unknown = templates.deactivate_templates(_stored_registry(spark, base_dir, registry_path), keys)
    replace_table(unknown, unknown_path or f"{folder}/unknown")
    return replace_table(updated, registry_path)


def list_templates(
    spark: SparkSession, base_dir: str, name: str | None = None, active_only: bool = True
) -> DataFrame:
    """Registry rows ordered by name and version: active versions, or the full history of one name."""
    return templates.list_templates(_registry(spark, base_dir), name, active_only)


def template_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names with at least one active version, sorted."""
    return templates.template_names(_registry(spark, base_dir))


def resolve_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The template version each call uses (pinned active, else highest active), or not_found."""
    resolved = templates.resolve_templates(read_table(spark, base_dir, "call_inputs"), _registry(spark, base_dir))
    return resolved.select(
        "id",
        "template_name",
        "status",
        "template_id",
        F.col("template_version_used").alias("template_version"),
        "content",
        "system_prompt",
    )


def render_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each resolved call's template filled from its variables, with a status and the missing names."""
    resolved = templates.resolve_templates(read_table(spark, base_dir, "call_inputs"), _registry(spark, base_dir))
    rendered = templates.render_templates(resolved)
    return rendered.select("id", F.col("render_status").alias("status"), "rendered", "missing")


def version_comparison(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, name: str | None = None
) -> DataFrame:
    """Per template version: volume, latency with nearest-rank p95, cost, tokens, feedback and errors, rounded."""
    return experiments.version_comparison(_requests(spark, base_dir), as_of, hours, name)


def version_metrics(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, name: str | None = None
) -> DataFrame:
    """Per template version: successful mean latency, cost with NULL as zero, feedback, errors and tokens."""
    return experiments.version_metrics(_requests(spark, base_dir), as_of, hours, name)


def version_delta(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, name: str | None = None
) -> DataFrame:
    """Per template, its highest minus its lowest version in mean latency, cost and feedback."""
    return experiments.version_delta(experiments.version_metrics(_requests(spark, base_dir), as_of, hours, name))


def cost_by_template(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS, name: str | None = None
) -> DataFrame:
    """Per template version: calls, exact cost and token totals, and the share of the template's spend."""
    return experiments.cost_by_template(_requests(spark, base_dir), as_of, hours, name)


def template_traffic(spark: SparkSession, base_dir: str, as_of: AsOf = None, hours: int = WHOLE_LOG_HOURS) -> DataFrame:
    """Per template version in the log: calls, last use and registry status."""
    return experiments.template_traffic(_requests(spark, base_dir), _registry(spark, base_dir), as_of, hours)


def ab_compare(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    name: str | None = None,
    version_a: int | None = None,
    version_b: int | None = None,
) -> DataFrame:
    """For two versions of each template, the winner on latency, cost, error rate and feedback."""
    metrics = experiments.version_metrics(_requests(spark, base_dir), as_of, hours, name)
    return experiments.ab_compare(metrics, version_a, version_b)


def ab_verdict(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    name: str | None = None,
    version_a: int | None = None,
    version_b: int | None = None,
) -> DataFrame:
    """Per template, the version that wins more of latency, cost and feedback, or a tie."""
    return experiments.ab_verdict(ab_compare(spark, base_dir, as_of, hours, name, version_a, version_b))


def ab_scaled(
    spark: SparkSession,
    base_dir: str,
    as_of: AsOf = None,
    hours: int = WHOLE_LOG_HOURS,
    name: str | None = None,
    version_a: int | None = None,
    version_b: int | None = None,
) -> DataFrame:
    """Both A/B arms' latency, cost, feedback and error percent on one chart scale."""
    metrics = experiments.version_metrics(_requests(spark, base_dir), as_of, hours, name)
    return experiments.ab_scaled(metrics, version_a, version_b)


# Check SQL (DuckDB) stating the results of the jobs above with their default parameters.


VALIDATE_TEMPLATES_SQL = """WITH c AS (SELECT seq, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(name, '[a-z0-9_\\-]{1,100}'), false) THEN 'name_invalid' END,
        CASE WHEN content IS NULL OR content = '' THEN 'content_empty' END,
        CASE WHEN length(description) > 500 THEN 'description_too_long' END], lambda x: x IS NOT NULL) AS reasons
      FROM template_submissions)
SELECT seq, len(reasons) = 0 AS valid, reasons FROM c"""

LIST_TEMPLATES_SQL = "SELECT * FROM prompt_templates WHERE is_active ORDER BY name, version"

TEMPLATE_NAMES_SQL = "SELECT DISTINCT name FROM prompt_templates WHERE is_active ORDER BY name"

RESOLVE_TEMPLATES_SQL = """WITH n AS (SELECT * FROM call_inputs WHERE template_name IS NOT NULL AND template_name <> ''),
l AS (SELECT name, max(version) AS latest FROM prompt_templates WHERE is_active GROUP BY name),
w AS (SELECT n.*, coalesce(n.template_version, l.latest) AS want FROM n LEFT JOIN l ON l.name = n.template_name)
SELECT w.id, w.template_name, CASE WHEN t.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       t.id AS template_id, t.version AS template_version, t.content,
       CASE WHEN t.id IS NOT NULL THEN coalesce(w.system, t.system_prompt) END AS system_prompt
FROM w LEFT JOIN prompt_templates t ON t.is_active AND t.name = w.template_name AND t.version = w.want"""

_VERSIONS_SQL = f"""{REQUESTS_WINDOW_SQL},
t AS (SELECT *, prompt_template_name AS template_name, prompt_template_version AS version FROM w
      WHERE prompt_template_name IS NOT NULL AND prompt_template_version IS NOT NULL)"""

_VERSION_METRICS_BODY = f"""vm AS (SELECT template_name, version, count(*)::BIGINT AS request_count,
         {mean_sql("CASE WHEN NOT is_error THEN latency_ms END")} AS avg_latency_ms,
         sum(coalesce(CAST(estimated_cost AS DECIMAL(38,12)), 0))::DOUBLE AS total_cost,
         CAST(sum(coalesce(CAST(estimated_cost AS DECIMAL(38,12)), 0)) AS DOUBLE) / count(*) AS avg_cost,
         {mean_sql("feedback_score")} AS avg_feedback,
         (count(*) FILTER (WHERE is_error))::BIGINT AS errors,
         coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
         {round_sql("(count(*) FILTER (WHERE is_error)) * 100.0 / count(*)", 2)} AS error_rate_pct
      FROM t GROUP BY template_name, version)"""

VERSION_METRICS_SQL = f"""WITH {_VERSIONS_SQL}, {_VERSION_METRICS_BODY}
SELECT * FROM vm ORDER BY template_name, version"""

VERSION_COMPARISON_SQL = f"""WITH {_VERSIONS_SQL},
ok AS (SELECT template_name, version, latency_ms AS v,
              row_number() OVER (PARTITION BY template_name, version ORDER BY latency_ms) AS rn,
              count(*) OVER (PARTITION BY template_name, version) AS n
       FROM t WHERE NOT is_error AND latency_ms IS NOT NULL),
p AS (SELECT template_name, version, v AS p95 FROM ok WHERE rn = greatest(1, ceil(n * 95 / 100.0)))
SELECT t.template_name, t.version, count(*)::BIGINT AS request_count,
       coalesce({round_sql(mean_sql("latency_ms"), 2)}, 0.0) AS avg_latency_ms,
       coalesce({round_sql("any_value(p.p95)", 2)}, 0.0) AS p95_latency_ms,
       coalesce(round(sum(CAST(estimated_cost AS DECIMAL(38,12))), 6)::DOUBLE, 0.0) AS total_cost,
       coalesce(round(avg(CAST(estimated_cost AS DECIMAL(38,12))), 8)::DOUBLE, 0.0) AS avg_cost,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
       {round_sql(mean_sql("feedback_score"), 3)} AS avg_feedback,
       (count(*) FILTER (WHERE is_error))::BIGINT AS error_count,
       coalesce({round_sql("(count(*) FILTER (WHERE is_error)) * 100.0 / count(*)", 2)}, 0.0) AS error_rate_pct
FROM t LEFT JOIN p USING (template_name, version) GROUP BY t.template_name, t.version"""

VERSION_DELTA_SQL = f"""WITH {_VERSIONS_SQL}, {_VERSION_METRICS_BODY},
e AS (SELECT template_name, count(*) AS n, min(version) AS lo, max(version) AS hi FROM vm GROUP BY 1 HAVING count(*) >= 2)
SELECT e.template_name, e.lo::INTEGER AS low_version, e.hi::INTEGER AS high_version,
       h.avg_latency_ms - l.avg_latency_ms AS latency_delta, h.avg_cost - l.avg_cost AS cost_delta,
       h.avg_feedback - l.avg_feedback AS feedback_delta
FROM e JOIN vm l ON l.template_name = e.template_name AND l.version = e.lo
       JOIN vm h ON h.template_name = e.template_name AND h.version = e.hi"""

_AB_PAIRS_SQL = f"""{_VERSIONS_SQL}, {_VERSION_METRICS_BODY},
rk AS (SELECT template_name, version, row_number() OVER (PARTITION BY template_name ORDER BY version) AS r FROM vm),
pr AS (SELECT template_name, max(version) FILTER (WHERE r = 1) AS version_a, max(version) FILTER (WHERE r = 2) AS version_b
       FROM rk GROUP BY 1 HAVING count(*) >= 2),
arm AS (SELECT template_name, version, avg_latency_ms, avg_cost, avg_feedback,
               errors::DOUBLE / greatest(request_count, 1)::DOUBLE AS error_rate, errors, request_count FROM vm)"""

AB_COMPARE_SQL = f"""WITH {_AB_PAIRS_SQL},
m AS (SELECT pr.template_name, pr.version_a, pr.version_b,
             unnest([{{'metric': 'latency', 'a': a.avg_latency_ms, 'b': b.avg_latency_ms, 'low': true}},
                     {{'metric': 'cost', 'a': a.avg_cost, 'b': b.avg_cost, 'low': true}},
                     {{'metric': 'error_rate', 'a': a.error_rate, 'b': b.error_rate, 'low': true}},
                     {{'metric': 'feedback', 'a': a.avg_feedback, 'b': b.avg_feedback, 'low': false}}]) AS x
      FROM pr JOIN arm a ON a.template_name = pr.template_name AND a.version = pr.version_a
              JOIN arm b ON b.template_name = pr.template_name AND b.version = pr.version_b)
SELECT template_name, x.metric AS metric, version_a::INTEGER AS version_a, version_b::INTEGER AS version_b,
       x.a AS value_a, x.b AS value_b,
       CASE WHEN x.a IS NULL OR x.b IS NULL THEN NULL
            WHEN (x.low AND x.a <= x.b) OR (NOT x.low AND x.a >= x.b) THEN 'A' ELSE 'B' END AS winner
FROM m"""

AB_VERDICT_SQL = f"""WITH c AS ({AB_COMPARE_SQL}),
v AS (SELECT template_name, version_a, version_b,
             (count(*) FILTER (WHERE metric <> 'error_rate' AND winner = 'A'))::INTEGER AS wins_a,
             (count(*) FILTER (WHERE metric <> 'error_rate' AND winner = 'B'))::INTEGER AS wins_b
      FROM c GROUP BY 1, 2, 3)
SELECT *, CASE WHEN wins_a > wins_b THEN 'A' WHEN wins_b > wins_a THEN 'B' ELSE 'tie' END AS verdict FROM v"""

AB_SCALED_SQL = f"""WITH {_AB_PAIRS_SQL},
arms AS (SELECT template_name, 'A' AS arm, version_a AS version FROM pr
         UNION ALL SELECT template_name, 'B' AS arm, version_b AS version FROM pr),
j AS (SELECT arms.template_name, arms.arm, arms.version,
             unnest([{{'measure': 'latency', 'value': arm.avg_latency_ms}},
                     {{'measure': 'cost', 'value': arm.avg_cost * 1000000.0}},
                     {{'measure': 'feedback', 'value': arm.avg_feedback * 10.0}},
                     {{'measure': 'error_pct', 'value': arm.errors::DOUBLE / greatest(arm.request_count, 1)::DOUBLE * 100.0}}]) AS x
      FROM arms JOIN arm ON arm.template_name = arms.template_name AND arm.version = arms.version)
SELECT template_name, arm, version::INTEGER AS version, x.measure AS measure, x.value AS value FROM j"""

COST_BY_TEMPLATE_SQL = f"""WITH {_VERSIONS_SQL},
p AS (SELECT template_name, version, count(*)::BIGINT AS request_count,
             coalesce(sum(CAST(estimated_cost AS DECIMAL(38,12))), 0) AS cost,
             coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens
      FROM t GROUP BY 1, 2)
SELECT template_name, version, request_count, round(cost, 8)::DOUBLE AS total_cost, total_tokens,
       {round_sql("cost::DOUBLE * 100.0 / nullif(sum(cost) OVER (PARTITION BY template_name), 0)::DOUBLE", 2)} AS cost_share_pct
FROM p ORDER BY 1, 2"""

TEMPLATE_TRAFFIC_SQL = f"""WITH {_VERSIONS_SQL},
p AS (SELECT template_name, version, count(*)::BIGINT AS request_count, max("timestamp") AS last_used FROM t GROUP BY 1, 2)
SELECT p.template_name, p.version, p.request_count, p.last_used,
       CASE WHEN r.name IS NULL THEN 'unregistered' WHEN r.is_active THEN 'active' ELSE 'inactive' END AS status
FROM p LEFT JOIN prompt_templates r ON r.name = p.template_name AND r.version = p.version ORDER BY 1, 2"""
