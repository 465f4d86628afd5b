"""Document fingerprints by consistent weighted sampling over word counts.

For each of a fixed number of slots, every word of a document draws two gamma
variates and a uniform one, seeded by the word and the slot alone. They turn the
word's count into a sample value, and the smallest value of the document is the
slot's entry. Two documents agree in a slot with a probability equal to the
generalised Jaccard similarity of their word counts (the sum of the smaller counts
over the sum of the larger ones). Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGITS = 4


def _uniform(bits: Column, shift: int) -> Column:
    """One of three uniform variates in (0, 1) of 21 bits each from a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / float(1 << 21)


def sample_value(term: Column, log_count: Column, slot: int) -> Column:
    """The logarithm of a word's sample in one slot, from the word's hash and the logarithm of its count.

    Words agree in it if and only if they are the same and their counts fall on the
    same step of the word's quantisation, so the value itself identifies the sample.
    The hashes give a rate and a scale, both gamma variates, and an offset.
    """
    one = F.xxhash64(term, F.lit(slot))
    two = F.xxhash64(one)
    rate = -F.ln(_uniform(one, 0) * _uniform(one, 21))
    scale = -F.ln(_uniform(two, 0) * _uniform(two, 21))
    offset = _uniform(one, 42)
    return F.ln(scale) - rate * (F.floor(log_count / rate + offset) - offset + 1)


def fingerprints(texts: DataFrame, keys: list[str], slots: int = 32) -> DataFrame:
    """``keys`` and ``fingerprint`` for rows with a ``text``; texts without words have no row.

    Words are lower-cased and end at spaces, tabs and line ends. A fingerprint has
    four hexadecimal digits for each slot. If ``texts`` is already partitioned by
    some of ``keys``, nothing is shuffled.
    """
    spaced = F.lower("text")
    for space in "\n\t\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = texts.select(*keys, F.explode(F.split(spaced, " ")).alias("word")).where("word != ''")
    counts = words.select(*keys, F.xxhash64("word").alias("term")).groupBy(*keys, "term").count()
    weighted = counts.select(*keys, "term", F.ln("count").alias("log_count"))
    columns = F.col("term"), F.col("log_count")
    lowest = weighted.groupBy(*keys).agg(*[F.min(sample_value(*columns, k)).alias(f"slot_{k}") for k in range(slots)])
    entries = [
        F.lower(F.lpad(F.hex(F.xxhash64(f"slot_{k}").bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0")) for k in range(slots)
    ]
    return lowest.select(*keys, F.concat(*entries).alias("fingerprint"))


def likeness(a: str, b: str, slots: int) -> Column:
    """The share of slots in which two fingerprint columns agree."""
    at = range(1, slots * DIGITS, DIGITS)
    return sum((F.substring(a, i, DIGITS) == F.substring(b, i, DIGITS)).cast("int") for i in at) / float(slots)


def _neighbours(documents: DataFrame, id_col: str, text_col: str, bucket_rows: int) -> DataFrame:
    """Documents in id order within buckets, each with the text of the next one over all buckets.

    Buckets are id ranges. The first document of every bucket stands once more, as a
    ``guest``, at the end of the bucket before, and the very first at the end of the last.
    """
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("double"), F.lit(-math.inf)).alias("at"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    buckets = min(10_000, max(2, math.ceil(documents.count() / bucket_rows)))
    shares = [i / buckets for i in range(1, buckets)]
    found, least = rows.agg(F.percentile_approx("at", shares, 10 * buckets), F.min("at")).first()
    cuts = [c for c in sorted(set(found or [])) if c > least]
    if cuts:  # every cut is the id of a document, so no bucket is empty
        placed = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="at", outputCol="bucket").transform(rows)
    else:
        placed = rows.withColumn("bucket", F.lit(0))
    # Spark reuses a partitioning by whole numbers only, and would filter NULL buckets for one reader of the texts, who then got a shuffle of their own.
    placed = placed.withColumn("bucket", F.coalesce(F.col("bucket").cast("int"), F.lit(0)))
    last, firsts = len(cuts), [least, *cuts]
    before = F.when(F.col("bucket") > 0, F.col("bucket") - 1).otherwise(F.lit(last))
    own, guest = F.struct("bucket", F.lit(False).alias("guest")), F.struct(before.alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("at").isin(firsts), F.array(own, guest)).otherwise(F.array(own))
    in_order = Window.partitionBy("bucket").orderBy("guest", "id", F.xxhash64("text"))
    return (
        placed.withColumn("place", F.explode(places))
        .select("place.*", "id", "text")
        .repartition(buckets, "bucket")  # so that few buckets, and the word counts of few, share a task's memory
        .withColumn("row", F.row_number().over(in_order))
        .withColumn("next", F.lead("text").over(in_order))
    )


def fingerprint_edits(
    documents: DataFrame, slots: int = 32, bucket_rows: int = 1000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are.

    The edited copy of a document ends in the beginning of the next document by id
    (after the last: the first) instead of its own second half. Columns: ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness (0 to 1) of the document's
    fingerprint to its edited copy's and to the next document's.

    Ids are numbers. NULL ids come first in the order; rows with the same id are
    ordered by a hash of their text. NULL texts are empty; texts without words have a
    fingerprint of zeros. A single document is its own next one. An empty table gives
    an empty result. Other columns are ignored.
    """
    rows = _neighbours(documents, id_col, text_col, bucket_rows)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half)
    )
    texts = rows.select("bucket", "guest", "row", "id", "text", edited.alias("edited"))
    both = F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))
    )
    prints = fingerprints(
        texts.select("bucket", "row", F.explode(both).alias("version")).select("bucket", "row", "version.*"),
        ["bucket", "row", "is_edited"],
        slots,
    )
    facts = texts.select(
        "bucket", "guest", "row", "id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    names = {False: "fingerprint", True: "edited_fingerprint"}
    own = prints.groupBy("bucket", "row").agg(
        *[F.max(F.when(F.col("is_edited") == version, F.col("fingerprint"))).alias(name) for version, name in names.items()]
    )
    facts = facts.join(own, ["bucket", "row"], "left").fillna("0" * (DIGITS * slots), list(names.values()))
    after = F.lead("fingerprint").over(Window.partitionBy("bucket").orderBy("row"))
    return (
        facts.withColumn("next_fingerprint", after)
        .where("NOT guest")
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint", slots).alias("near_edited"),
            likeness("fingerprint", "next_fingerprint", slots).alias("near_next"),
        )
    )
