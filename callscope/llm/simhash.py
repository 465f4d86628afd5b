"""Near-duplicate documents by SimHash fingerprints and an index over fingerprint bytes.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``d`` bits
share at least ``8 - d`` bytes at the same positions, so an inverted index over
byte positions finds every pair: postings are keyed by three positions at a time,
with few enough triples that any ``8 - d`` shared positions hold one of them. Of
the pairs that meet in a posting list, the shared positional bytes are tallied,
pairs below the guaranteed number are dropped, and the bit distance decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.components import connected_components
from callscope.sources.shared import checkpointed

SEED = 42
BYTES = 8
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(data: bytes, width: int, block: int = 1 << 20) -> Iterator[list[bytes]]:
    """Word shingles of a text, in lists of bounded size; a text with too few words is one shingle."""
    start, tail, any_shingle = 0, [], False
    while start < len(data):
        cut = SPACE.search(data, start + block)
        end = cut.end() if cut else len(data)
        words = tail + data[start:end].split()
        if len(words) >= width:
            any_shingle = True
            yield list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
        tail = words[-(width - 1) :] if width > 1 else []
        start = end
    if tail and not any_shingle:
        yield [b" ".join(tail)]


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint as a signed integer: each bit set in over half of the shingles' hashes."""
    ones, n = np.zeros(64, np.int64), 0
    for shingles in _shingles((text or "").encode("utf-8", "replace").lower(), width):
        digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, BYTES), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(shingles)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True) if n else 0


def covering_triples(shared: int) -> list[tuple[int, ...]]:
    """Position triples of which any ``shared`` of the eight positions hold at least one.

    Three groups of positions stand in a ring; a triple is taken if it lies in one
    group, or has two positions in a group and one in the next. That is 20 of the
    56 triples and enough for four shared positions; three need all triples.
    """
    if shared < 3:
        raise ValueError("at most five differing bits can be searched through byte triples")
    if shared == 3:
        return list(combinations(range(BYTES), 3))

    def taken(triple: tuple[int, ...]) -> bool:
        groups = sorted(p % 3 for p in triple)
        return len(set(groups)) == 1 or groups in ([0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in combinations(range(BYTES), 3) if taken(t)]


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _posting_keys(value: Column, triples: list[tuple[int, ...]]) -> Column:
    return F.array(
        *[
            _byte(value, a) + _byte(value, b) * (1 << 8) + _byte(value, c) * (1 << 16) + F.lit(i << 24)
            for i, (a, b, c) in enumerate(triples)
        ]
    )


def _masks(max_bits: int) -> list[int]:
    """All 64-bit masks with at most ``max_bits`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for k in range(max_bits + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, crowd: int = 200) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that join all pairs within ``max_bits``.

    Posting lists of up to ``crowd`` fingerprints give their pairs. Fingerprints in
    a longer list (one text edited thousands of times) would give a number of pairs
    that is quadratic in the group. They are instead hung onto meeting points: each
    emits every value within half the distance, and all that reach the same value
    are linked to the smallest of them. Two fingerprints within the distance always
    share such a value if the distance is even, and those that share one are never
    further apart, so this is exact and linear in the group.
    """
    shared = BYTES - max_bits
    entries = prints.select("print", F.explode(_posting_keys(F.col("print"), covering_triples(shared))).alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = checkpointed(entries.join(sizes.hint("merge"), "key"))

    listed = met.where(F.col("size") <= crowd)
    a, b = listed.select("key", F.col("print").alias("a")), listed.select("key", F.col("print").alias("b"))
    tally = reduce(
        lambda x, y: x + y, [(_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in range(BYTES)]
    )
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = a.join(b.hint("merge"), "key").where((F.col("a") < F.col("b")) & (tally >= shared) & close).select("a", "b").distinct()

    crowded = met.where(F.col("size") > crowd).select("print").distinct()
    reach = F.array(*[F.lit(m) for m in _masks((max_bits + 1) // 2)])
    points = crowded.select("print", F.explode(reach).alias("mask")).select(
        F.col("print").alias("a"), F.col("print").bitwiseXOR(F.col("mask")).alias("point")
    )
    lowest = points.groupBy("point").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    hung = points.join(lowest.hint("merge"), "point").where("a != b").select("a", "b").distinct()
    if max_bits % 2:
        hung = hung.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return pairs.union(hung)


def near_duplicates(
    documents: DataFrame, width: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased (A-Z), cut into words at ASCII white space and hashed by
    shingles of ``width`` words. Fingerprints that differ in at most ``max_bits``
    bits are linked; ``component_id`` is the smallest id reachable over links.
    NULL, empty and blank texts have fingerprint zero and are linked like others.
    Rows with a NULL id keep a row and take part; a group of only such rows has a
    NULL ``component_id``. An empty table gives an empty result. Other columns of
    ``documents`` are ignored. Tables are joined by merging, as broadcasts pass through the driver.
    """
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    rows = checkpointed(
        documents.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col).cast("string")).alias("print"))
    )
    firsts = rows.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("print"), max_bits))
    grouped = firsts.join(groups.withColumnRenamed("node", "print").hint("merge"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest.hint("merge"), "component").select("print", "component_id")
    return rows.join(named.hint("merge"), "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
