"""Jobs that apply the operators of this package to the tables of one folder.

Each takes ``(spark, base_dir)``, reads its whole table and returns a result per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import (
    backoff_scores,
    bpe_codec,
    fingerprints,
    licenses,
    line_dedup,
    packing,
    repeats,
    simhash,
    token_counts,
    toxicity,
    vectors,
)
from callscope.sources.tables import table_path

TOXIC_FROM = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint (4-word shingles) and near-duplicate group (4 bits) of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), width=4, max_bits=4)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that each document loses to 50-byte strings of earlier ones, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, base_dir, "documents"), size=50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return line_dedup.dedup_lines(_table(spark, base_dir, "documents")).select("doc_id", "text", "n_removed")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.token_counts(_table(spark, base_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links at cosine 0.95 and duplicate group of every embedding; the smallest id of a group is kept."""
    found = vectors.near_vectors(_table(spark, base_dir, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), capacity=1024, with_ids=False)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document states or contains."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder, trained on its labels outside the held-out quarter of ids."""
    labels = _table(spark, base_dir, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(_table(spark, base_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out quarter of ids are never learned from."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, base_dir))
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    decoded = bpe_codec.decode_documents(bpe_codec.encode_documents(_table(spark, base_dir, "documents")))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def fingerprinted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_edits(_table(spark, base_dir, "documents"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model learnt from six sevenths of them."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = backoff_scores.backoff_scores(documents, learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
