"""Prompt-template registry operations and template rendering.

The registry is a small dimension (one row per name and version). Joins to it
carry no broadcast hint; Spark broadcasts it by measured size. Registry
changes are new rows or new files, never in-place updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import col_of, is_empty_or_null
from callscope.operators.window import running_number

NAME_RULE = r"^[a-z0-9_\-]{1,100}\z"
MAX_DESCRIPTION = 500
# Left-to-right tokens of a template: escapes, named placeholders, literal runs, stray braces.
TEMPLATE_TOKENS = r"\{\{|\}\}|\{[A-Za-z0-9_]+\}|[^{}]+|[{}]"
PLACEHOLDER = r"^\{[A-Za-z0-9_]+\}$"

REGISTRY_COLUMNS = ["id", "name", "version", "content", "system_prompt", "description", "created_at", "is_active"]


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in pairs])).cast("array<string>")


def template_reasons(name: str = "name", content: str = "content", description: str = "description") -> Column:
    """Reasons a template submission is rejected, in rule order."""
    return _reasons(
        (~F.coalesce(F.col(name).rlike(NAME_RULE), F.lit(False)), "name_invalid"),
        (is_empty_or_null(content), "content_empty"),
        (F.coalesce(F.length(description) > MAX_DESCRIPTION, F.lit(False)), "description_too_long"),
    )


def validate_templates(submissions: DataFrame) -> DataFrame:
    """Reasons per submission, and whether it is valid."""
    df = submissions.select("seq", template_reasons().alias("reasons"))
    return df.select("seq", (F.size("reasons") == 0).alias("valid"), "reasons")


def register_templates(registry: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid submissions become the next versions of their names; invalid ones are returned with reasons.

    Versions continue from the highest version of the name in the registry (inactive
    included), in ``seq`` order. Ids continue above the registry's highest id, offset by
    ``seq``, which is unique. Returns ``(accepted, rejected)``.
    """
    checked = submissions.withColumn("reasons", template_reasons())
    rejected = checked.where(F.size("reasons") > 0).select("seq", "submitted_at", "name", "reasons")
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    top = registry.groupBy("name").agg(F.max("version").alias("_top"))
    max_id = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id")).withColumn("_one", F.lit(1))
    min_seq = submissions.agg(F.min("seq").alias("_min_seq")).withColumn("_one", F.lit(1))
    # Submissions of one name are numbered in seq order, in seq buckets, not one task per name.
    nth = F.col("position")
    accepted = (
        running_number(valid, ["name"], "seq")
        .join(top, "name", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(max_id), "_one")
        .join(F.broadcast(min_seq), "_one")
        .select(
            "seq",
            (F.col("_max_id") + F.col("seq") - F.col("_min_seq") + 1).cast("bigint").alias("id"),
            "name",
            (F.coalesce(F.col("_top"), F.lit(0)) + nth).cast("int").alias("version"),
            "content",
            "system_prompt",
            "description",
            F.col("submitted_at").alias("created_at"),
            F.lit(True).alias("is_active"),
        )
    )
    return accepted, rejected


def import_templates(registry: DataFrame, seed: DataFrame) -> DataFrame:
    """Seed rows whose (name, version) is not in the registry, with fresh ids; existing pairs are untouched.

    ``seed`` has name, version, content, system_prompt, description and optionally
    created_at and is_active (default active). Repeated seed pairs are imported once.
    """
    cols = set(seed.columns)
    seed = seed.select(
        "name",
        F.col("version").cast("int").alias("version"),
        "content",
        "system_prompt",
        "description",
        (F.col("created_at") if "created_at" in cols else F.current_timestamp()).alias("created_at"),
        (F.col("is_active") if "is_active" in cols else F.lit(True)).alias("is_active"),
    ).dropDuplicates(["name", "version"])
    new = seed.join(registry.select("name", "version"), ["name", "version"], "left_anti")
    # Ids follow (name, version) order above the registry's highest id: versions are numbered within
    # their name, and only one row per name is ordered as a whole.
    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = new.groupBy("name").count().select(F.col("name").alias("_name"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    top = registry.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    place = F.row_number().over(Window.partitionBy("name").orderBy("version"))
    return new.join(offsets, F.col("name").eqNullSafe(F.col("_name"))).select(
        (top + F.col("_before") + place).cast("bigint").alias("id"), *REGISTRY_COLUMNS[1:]
    )


def deactivate_templates(registry: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registry with ``is_active`` false for the given (name, version) keys, and the keys that match nothing.

    Matching is exact; repeated keys count once; running it again changes nothing.
    """
    keys = keys.select("name", F.col("version").cast("int").alias("version")).distinct()
    marked = registry.join(keys.withColumn("_hit", F.lit(True)), ["name", "version"], "left")
    updated = marked.select(
        *[
            (F.col("is_active") & ~F.coalesce(F.col("_hit"), F.lit(False))).alias("is_active")
            if c == "is_active"
            else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )
    unknown = keys.join(registry.select("name", "version"), ["name", "version"], "left_anti")
    return updated, unknown


def list_templates(registry: DataFrame, name: str | None = None, active_only: bool = True) -> DataFrame:
    """Registry rows, optionally of one name and only active ones, by name and version."""
    df = registry
    if name is not None:
        df = df.where(F.col("name") == F.lit(name))
    if active_only:
        df = df.where(F.col("is_active"))
    return df.select(*REGISTRY_COLUMNS).orderBy("name", "version")


def template_names(registry: DataFrame) -> DataFrame:
    """Distinct names with an active version, sorted."""
    return registry.where(F.col("is_active")).select("name").distinct().orderBy("name")


def variables_valid(variables_json: Column | str) -> Column:
    """NULL (no variables) or a JSON object whose values are all strings."""
    v = col_of(variables_json)
    as_map = F.try_variant_get(F.try_parse_json(v), "$", "map<string,variant>")
    all_strings = F.forall(F.map_values(as_map), lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    return v.isNull() | F.coalesce(all_strings, F.lit(False))


def variables_map(variables_json: Column | str) -> Column:
    """The variables as map<string,string>; empty for NULL."""
    v = col_of(variables_json)
    parsed = F.try_variant_get(F.try_parse_json(v), "$", "map<string,string>")
    return F.coalesce(parsed, F.create_map().cast("map<string,string>"))


def resolve_templates(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """For calls naming a template: the pinned active version, else the highest active one.

    Returns the call columns plus ``status`` ('ok' or 'not_found'), ``template_id``,
    ``template_version``, ``content`` and ``system_prompt`` (the call's system wins).
    """
    named = calls.where(~is_empty_or_null("template_name"))
    active = registry.where(F.col("is_active"))
    latest = active.groupBy(F.col("name").alias("_lname")).agg(F.max("version").alias("_latest"))
    want = named.join(latest, F.col("template_name") == F.col("_lname"), "left").withColumn(
        "_want", F.coalesce(F.col("template_version"), F.col("_latest"))
    )
    rows = active.select(
        F.col("name").alias("_tname"),
        F.col("version").alias("_tversion"),
        F.col("id").alias("_tid"),
        F.col("content").alias("_tcontent"),
        F.col("system_prompt").alias("_tsystem"),
    )
    found = want.join(
        rows, (F.col("template_name") == F.col("_tname")) & (F.col("_want") == F.col("_tversion")), "left"
    )
    ok = F.col("_tid").isNotNull()
    return found.select(
        *[F.col(c) for c in calls.columns],
        F.when(ok, F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.col("_tid").alias("template_id"),
        F.col("_tversion").cast("int").alias("template_version_used"),
        F.col("_tcontent").alias("content"),
        F.when(ok, F.coalesce(F.col("system"), F.col("_tsystem"))).alias("system_prompt"),
    )


def render(content: Column | str, variables: Column) -> dict[str, Column]:
    """One left-to-right pass over ``content`` with ``variables`` (map<string,string>).

    Returns ``rendered`` (NULL unless every placeholder has a value and no other brace use
    remains), ``missing`` (absent names, first appearance order) and ``unsupported``.
    """
    tokens = F.regexp_extract_all(col_of(content), F.lit(TEMPLATE_TOKENS), 0)
    unsupported = F.exists(tokens, lambda t: (t == F.lit("{")) | (t == F.lit("}")))
    names = F.transform(
        F.filter(tokens, lambda t: t.rlike(PLACEHOLDER)), lambda t: F.substring(t, 2, F.length(t) - 2)
    )
    missing = F.array_distinct(F.filter(names, lambda n: ~F.map_contains_key(variables, n)))

    def piece(t: Column) -> Column:
        return (
            F.when(t == F.lit("{{"), F.lit("{"))
            .when(t == F.lit("}}"), F.lit("}"))
            .when(t.rlike(PLACEHOLDER), F.element_at(variables, F.substring(t, 2, F.length(t) - 2)))
            .otherwise(t)
        )

    text = F.array_join(F.transform(tokens, piece), "")
    return {"rendered": text, "missing": missing, "unsupported": unsupported}


def render_templates(resolved: DataFrame) -> DataFrame:
    """Render resolved ('ok') calls: status ok, variables_invalid, unsupported_placeholder or missing_variable."""
    ok = resolved.where(F.col("status") == "ok")
    valid = variables_valid("variables_json")
    parts = render("content", variables_map("variables_json"))
    status = (
        F.when(~valid, F.lit("variables_invalid"))
        .when(parts["unsupported"], F.lit("unsupported_placeholder"))
        .when(F.size(parts["missing"]) > 0, F.lit("missing_variable"))
        .otherwise(F.lit("ok"))
    )
    out = ok.withColumn("render_status", status)
    return out.select(
        "*",
        F.when(F.col("render_status") == "ok", parts["rendered"]).alias("rendered"),
        F.when(valid, parts["missing"]).otherwise(F.array().cast("array<string>")).alias("missing"),
    )
