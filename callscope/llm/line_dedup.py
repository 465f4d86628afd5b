"""Removing repeated runs of lines, found by sorting line sequences with prefix doubling.

Every position of a document's line sequence is a suffix. Suffixes that share
their first line form a group; joining each suffix with the one a few lines on
gives the groups that share twice as many lines, and so on up to the shortest run
that counts. Such a group is an interval of the suffix array whose common prefix is
at least that long. Going deeper cannot change what is removed: a longer repeated
run is the union of the windows of this length inside it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callscope.sources.shared import checkpointed

SUFFIX = ["doc", "seq", "place"]


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Suffixes whose ``keys`` occur more than once, with ``rank``: the place of the group's first member."""
    groups = suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min("place").alias("rank")).where("n > 1").drop("n")
    return suffixes.join(groups, keys).drop(*keys)


def _longer(ranked: DataFrame, step: int) -> DataFrame:
    """Suffixes ranked by a prefix that is ``step`` lines longer."""
    ahead = ranked.select("doc", (F.col("seq") - step).alias("seq"), F.col("rank").alias("next"))
    return checkpointed(_ranked(ranked.withColumnRenamed("rank", "prefix").join(ahead, ["doc", "seq"]), ["prefix", "next"]))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text, numbers):
        if text is None or numbers is None:
            return text
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, r) for t, r in zip(texts, removed)], dtype=object)


def removed_lines(keyed: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """``doc`` and ``removed``, its line numbers to remove, for rows with ``doc``, ``id`` and ``text``.

    Rows with the same ``doc`` are merged before their lines are joined with each other:
    once only repeated lines are left, which are fewer and shorter than the texts.
    """
    numbered = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), F.trim(line).alias("words"))
    )
    lines = keyed.select("doc", "id", F.posexplode(F.filter(numbered, lambda x: x["words"] != "")).alias("seq", "at"))
    words: Column = F.col("at.words")
    first = _ranked(
        lines.select(
            "doc",
            "seq",
            F.struct(F.col("id").isNull().alias("no_id"), "id", "doc", "seq").alias("place"),
            F.col("at.line").alias("line"),
            (F.length(words) >= min_chars).alias("long"),
            F.xxhash64(words).alias("hash"),
            F.xxhash64(F.lit(1), words).alias("hash2"),
        ),
        ["hash", "hash2"],
    )
    first = checkpointed(first.distinct())
    ranked, depth = first.select(*SUFFIX, "rank"), 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        ranked, depth = _longer(ranked, step), depth + step
    run = ranked.where("place > rank").select(
        "doc", F.explode(F.sequence("seq", F.col("seq") + min_lines - 1)).alias("seq")
    )
    in_runs = first.join(run.distinct(), ["doc", "seq"]).select("doc", "line")
    alone = first.where("long AND place > rank").select("doc", "line")
    return in_runs.union(alone).groupBy("doc").agg(F.collect_set("line").alias("removed"))


def dedup_lines(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``documents`` without the later copies of repeated line runs, and ``n_removed``, the lines each has lost.

    A line is removed if it lies in a run of at least ``min_lines`` lines that also
    starts at an earlier place, or has at least ``min_chars`` characters and occurs at
    an earlier place itself. Places are ordered by id, then line; runs may overlap.
    Lines are compared without outer spaces; blank lines are skipped and always kept.

    NULL and empty texts stay as they are. Rows with a NULL id come last in the
    order. Rows alike in id and text are one document and are treated alike. An
    empty table gives an empty result. Other columns are passed on; a column named
    ``n_removed`` is replaced.
    """
    columns = [c for c in documents.columns if c != "n_removed"]
    rows = documents.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    )
    keyed = rows.select("doc", F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text"))
    joined = rows.join(removed_lines(keyed.where("text IS NOT NULL"), min_lines, min_chars), "doc", "left")
    old = F.col("row")[text_col]
    has = F.col("removed").isNotNull()
    # A deterministic function would run again, in further Python processes, for a filter on the new text.
    new = F.when(has, _without.asNondeterministic()(F.when(has, old), F.col("removed"))).otherwise(old)
    return joined.select(
        *[(new if c == text_col else F.col("row")[c]).alias(c) for c in columns],
        F.when(has, F.size("removed")).otherwise(0).cast("bigint").alias("n_removed"),
    )
