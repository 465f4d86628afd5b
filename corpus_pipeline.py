"""Prepares a document corpus for training: five stages, each written before the next reads it.

A stage takes the session, the documents its predecessor kept, and the folder of the
tables. All but the last return documents in the columns they came in. The first
adds ``row_key``, a number of its own for every row, by which later stages tell rows
apart that share an id or have none; it replaces an input column of that name. All
other columns are passed on, whatever their names. NULL and empty texts are neutral,
have nothing to remove, and are near duplicates of each other. An empty table stays
empty through all stages.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import line_dedup, packing, queries, repeats, simhash, toxicity
from callscope.sources.shared import checkpointed, shared_root
from callscope.sources.tables import table_path

ROW = "row_key"


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of documents, the character count brought up to date with the text."""
    length = F.length("text").cast("bigint")
    return docs.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the rejection limit, each row with its key."""
    score = _free(docs, "toxicity_score")
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir), score_col=score)
    kept = scored.where(F.col(score) < queries.TOXIC_FROM)
    return kept.select(*[f"`{c}`" for c in docs.columns if c.lower() != ROW], F.monotonically_increasing_id().alias(ROW))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without words by it go."""
    own = _free(docs, "own_n_removed")  # an input column named like the operator's count
    cut = line_dedup.dedup_lines(docs.withColumnRenamed("n_removed", own))
    kept = cut.where("n_removed = 0 OR trim(text) != ''").drop("n_removed")
    return _with_length(kept.withColumnRenamed(own, "n_removed"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of every group of near duplicates: smallest id, then smallest key; NULL ids come last.

    The rows kept get new keys in this order.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW).alias("place")
    groups = simhash.near_duplicates(docs.select(place, "text"), width=4, max_bits=4, id_col="place")
    firsts = groups.where(F.col("place")[ROW] == F.col("component_id")[ROW]).orderBy("place")
    new_key = _free(docs, "new_key")
    keys = checkpointed(firsts.select(F.col("place")[ROW].alias(ROW), F.monotonically_increasing_id().alias(new_key)))
    return docs.join(keys.hint("merge"), ROW).select(*[F.col(new_key).alias(c) if c == ROW else F.col(f"`{c}`") for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold too; those left without words by it go.

    What is left of a character that was cut in the middle goes too.
    """
    left = _free(docs, "left_text")
    cut = repeats.remove_repeats(docs, size=50, id_col=ROW).where("n_removed > 0").select(
        ROW, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")).alias(left)
    )
    joined = docs.join(cut, ROW, "left").where(F.col(left).isNull() | (F.trim(left) != ""))
    return _with_length(joined.withColumn("text", F.coalesce(left, "text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results between stages go to the shared folder."""
    root = os.path.join(shared_root(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
