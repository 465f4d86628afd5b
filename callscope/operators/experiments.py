"""Per-version template metrics and A/B comparisons of template versions.

One aggregate per (template name, version) covers every template at once. The
A/B steps then work on those few rows per template: pair two versions, compare
four metrics, count wins, and put both arms on one scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.numbers import mean_of, pct, round_half_up
from callscope.operators.metrics import exact_sum, ok_latency
from callscope.operators.percentiles import nearest_rank_percentiles
from callscope.operators.window import DEFAULT_HOURS, AsOf, requests_window

KEY = ["template_name", "version"]


def _versions(requests: DataFrame, columns: list[str], as_of: AsOf, hours: int, name: str | None) -> DataFrame:
    df = requests_window(
        requests, ["prompt_template_name", "prompt_template_version", *columns], as_of, hours
    )
    df = df.where(F.col("prompt_template_name").isNotNull() & F.col("prompt_template_version").isNotNull())
    if name is not None:
        df = df.where(F.col("prompt_template_name") == F.lit(name))
    return df.withColumnRenamed("prompt_template_name", "template_name").withColumn(
        "version", F.col("prompt_template_version").cast("int")
    )


def version_comparison(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, name: str | None = None
) -> DataFrame:
    """Per version, rounded as the API reports: volume, mean latency (all rows), nearest-rank p95
    (ok rows), cost total and mean, tokens, mean feedback, errors and error rate."""
    df = _versions(
        requests, ["latency_ms", "is_error", "estimated_cost", "total_tokens", "feedback_score"], as_of, hours, name
    )
    agg = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"),
        mean_of("latency_ms").alias("_lat"),
        exact_sum("estimated_cost").alias("_cost"),
        F.avg(F.col("estimated_cost").cast("decimal(38,12)")).alias("_avg_cost"),
        F.sum("total_tokens").alias("_tokens"),
        mean_of("feedback_score").alias("_fb"),
        F.count_if(F.col("is_error")).cast("bigint").alias("error_count"),
    )
    p95 = nearest_rank_percentiles(df.select(*KEY, ok_latency().alias("v")), KEY, "v", [95])
    return agg.join(p95, KEY, "left").select(
        *KEY,
        "request_count",
        F.coalesce(round_half_up("_lat", 2), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce(round_half_up("p95", 2), F.lit(0.0)).alias("p95_latency_ms"),
        F.coalesce(F.round("_cost", 6).cast("double"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.round("_avg_cost", 8).cast("double"), F.lit(0.0)).alias("avg_cost"),
        F.coalesce(F.col("_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        round_half_up("_fb", 3).alias("avg_feedback"),
        "error_count",
        F.coalesce(round_half_up(pct("error_count", "request_count"), 2), F.lit(0.0)).alias("error_rate_pct"),
    )


def version_metrics(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, name: str | None = None
) -> DataFrame:
    """Dashboard per-version metrics: ok mean latency, cost with NULL as 0, feedback, errors, tokens."""
    df = _versions(
        requests, ["latency_ms", "is_error", "estimated_cost", "total_tokens", "feedback_score"], as_of, hours, name
    )
    cost = F.coalesce(F.col("estimated_cost").cast("decimal(38,12)"), F.lit(0).cast("decimal(38,12)"))
    agg = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"),
        mean_of(ok_latency()).alias("avg_latency_ms"),
        F.sum(cost).alias("_cost"),
        mean_of("feedback_score").alias("avg_feedback"),
        F.count_if(F.col("is_error")).cast("bigint").alias("errors"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )
    return agg.select(
        *KEY,
        "request_count",
        "avg_latency_ms",
        F.col("_cost").cast("double").alias("total_cost"),
        (F.col("_cost").cast("double") / F.col("request_count").cast("double")).alias("avg_cost"),
        "avg_feedback",
        "errors",
        "total_tokens",
        round_half_up(pct("errors", "request_count"), 2).alias("error_rate_pct"),
    ).orderBy("template_name", "version")


def version_delta(metrics: DataFrame) -> DataFrame:
    """Per template with two or more versions: highest minus lowest version's means."""
    arm = F.struct("version", "avg_latency_ms", "avg_cost", "avg_feedback")
    per = metrics.groupBy("template_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(arm, F.col("version")).alias("lo"), F.max_by(arm, F.col("version")).alias("hi")
    )
    return per.where(F.col("_n") >= 2).select(
        "template_name",
        F.col("lo.version").alias("low_version"),
        F.col("hi.version").alias("high_version"),
        (F.col("hi.avg_latency_ms") - F.col("lo.avg_latency_ms")).alias("latency_delta"),
        (F.col("hi.avg_cost") - F.col("lo.avg_cost")).alias("cost_delta"),
        (F.col("hi.avg_feedback") - F.col("lo.avg_feedback")).alias("feedback_delta"),
    )


def ab_pairs(metrics: DataFrame, version_a: int | None = None, version_b: int | None = None) -> DataFrame:
    """Per template with two or more versions: versions A and B (default: lowest and second lowest)."""
    ordered = Window.partitionBy("template_name").orderBy("version")
    ranked = metrics.select("template_name", "version", F.row_number().over(ordered).alias("_r"))
    per = ranked.groupBy("template_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_r") == 1, F.col("version"))).alias("_v1"),
        F.max(F.when(F.col("_r") == 2, F.col("version"))).alias("_v2"),
    )
    a = F.lit(version_a).cast("int") if version_a is not None else F.col("_v1")
    b = F.lit(version_b).cast("int") if version_b is not None else F.col("_v2")
    pairs = per.where(F.col("_n") >= 2).select("template_name", a.alias("version_a"), b.alias("version_b"))
    return pairs.where(F.col("version_a") != F.col("version_b"))


def _arm_values(metrics: DataFrame) -> DataFrame:
    error_rate = F.col("errors").cast("double") / F.greatest(F.col("request_count"), F.lit(1)).cast("double")
    return metrics.select(
        "template_name",
        "version",
        "avg_latency_ms",
        "avg_cost",
        "avg_feedback",
        error_rate.alias("error_rate"),
    )


def _winner(a: Column, b: Column, lower_is_better: bool) -> Column:
    a_wins = (a <= b) if lower_is_better else (a >= b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("string")).when(a_wins, F.lit("A")).otherwise(F.lit("B"))


METRICS = [("latency", "avg_latency_ms", True), ("cost", "avg_cost", True), ("error_rate", "error_rate", True), ("feedback", "avg_feedback", False)]


def ab_compare(metrics: DataFrame, version_a: int | None = None, version_b: int | None = None) -> DataFrame:
    """Four rows per template: latency, cost, error rate (lower wins), feedback (higher wins); ties go to A."""
    pairs = ab_pairs(metrics, version_a, version_b)
    arms = _arm_values(metrics)
    values = [c for c in arms.columns if c not in ("template_name", "version")]

    def side(tag: str) -> DataFrame:
        return arms.select(
            F.col("template_name").alias(f"_{tag}_name"),
            F.col("version").alias(f"_{tag}_version"),
            *[F.col(c).alias(f"{tag}_{c}") for c in values],
        )

    a, b = side("a"), side("b")
    joined = pairs.join(
        a, (F.col("template_name") == F.col("_a_name")) & (F.col("version_a") == F.col("_a_version"))
    ).join(b, (F.col("template_name") == F.col("_b_name")) & (F.col("version_b") == F.col("_b_version")))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(f"a_{col}").cast("double").alias("value_a"),
                F.col(f"b_{col}").cast("double").alias("value_b"),
                _winner(F.col(f"a_{col}"), F.col(f"b_{col}"), lower).alias("winner"),
            )
            for name, col, lower in METRICS
        ]
    )
    return joined.select("template_name", "version_a", "version_b", F.inline(rows)).select(
        "template_name", "metric", "version_a", "version_b", "value_a", "value_b", "winner"
    )


def ab_verdict(compared: DataFrame) -> DataFrame:
    """Wins on latency, cost and feedback (not error rate); more wins takes it, else a tie."""
    counted = compared.where(F.col("metric") != "error_rate")
    per = counted.groupBy("template_name", "version_a", "version_b").agg(
        F.count_if(F.col("winner") == "A").cast("int").alias("wins_a"),
        F.count_if(F.col("winner") == "B").cast("int").alias("wins_b"),
    )
    verdict = (
        F.when(F.col("wins_a") > F.col("wins_b"), F.lit("A"))
        .when(F.col("wins_b") > F.col("wins_a"), F.lit("B"))
        .otherwise(F.lit("tie"))
    )
    return per.withColumn("verdict", verdict)


def ab_scaled(metrics: DataFrame, version_a: int | None = None, version_b: int | None = None) -> DataFrame:
    """Eight rows per template: each arm's latency, cost x 1e6, feedback x 10 and error percent.

    Templates that lack one of the two versions have no rows.
    """
    pairs = ab_pairs(metrics, version_a, version_b)
    arms = pairs.select(
        "template_name",
        F.inline(
            F.array(
                F.struct(F.lit("A").alias("arm"), F.col("version_a").alias("version")),
                F.struct(F.lit("B").alias("arm"), F.col("version_b").alias("version")),
            )
        ),
    )
    found = F.count("*").over(Window.partitionBy("template_name"))
    vals = arms.join(metrics, ["template_name", "version"]).withColumn("_arms", found).where("_arms = 2")
    error_pct = F.col("errors").cast("double") / F.greatest(F.col("request_count"), F.lit(1)).cast("double") * 100.0
    measures = F.array(
        F.struct(F.lit("latency").alias("measure"), F.col("avg_latency_ms").cast("double").alias("value")),
        F.struct(F.lit("cost").alias("measure"), (F.col("avg_cost") * 1_000_000.0).alias("value")),
        F.struct(F.lit("feedback").alias("measure"), (F.col("avg_feedback") * 10.0).alias("value")),
        F.struct(F.lit("error_pct").alias("measure"), error_pct.alias("value")),
    )
    return vals.select("template_name", "arm", F.col("version").cast("int"), F.inline(measures))


def cost_by_template(
    requests: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS, name: str | None = None
) -> DataFrame:
    """Per template version: requests, exact cost and token totals, and the version's share
    (percent) of its template's spend, so a costly version stands out within its template."""
    df = _versions(requests, ["estimated_cost", "total_tokens"], as_of, hours, name)
    per = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"),
        F.coalesce(exact_sum("estimated_cost"), F.lit(0).cast("decimal(38,12)")).alias("_cost"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )
    # The window runs over one row per version of a template, not over the log.
    template_cost = F.sum("_cost").over(Window.partitionBy("template_name"))
    return per.select(
        *KEY,
        "request_count",
        F.round("_cost", 8).cast("double").alias("total_cost"),
        "total_tokens",
        round_half_up(pct(F.col("_cost").cast("double"), template_cost.cast("double")), 2).alias("cost_share_pct"),
    ).orderBy("template_name", "version")


def template_traffic(
    requests: DataFrame, registry: DataFrame, as_of: AsOf = None, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per template version seen in the log: calls, last use, and the version's registry status
    ('active', 'inactive' or 'unregistered'), so traffic to retired versions stands out."""
    df = _versions(requests, ["timestamp"], as_of, hours, None)
    per = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("request_count"), F.max("timestamp").alias("last_used")
    )
    status = registry.select(
        F.col("name").alias("_rname"), F.col("version").alias("_rversion"), F.col("is_active").alias("_active")
    )
    joined = per.join(
        status, (F.col("template_name") == F.col("_rname")) & (F.col("version") == F.col("_rversion")), "left"
    )
    label = (
        F.when(F.col("_rname").isNull(), F.lit("unregistered"))
        .when(F.col("_active"), F.lit("active"))
        .otherwise(F.lit("inactive"))
    )
    return joined.select(*KEY, "request_count", "last_used", label.alias("status")).orderBy("template_name", "version")
