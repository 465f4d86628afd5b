"""Packing documents into training sequences of fixed length.

Documents are tokenised, cut into full sequences, and what is left of each is
packed by first-fit decreasing within randomised groups of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.bpe_codec import encoding_of_json
from callscope.llm.segments import RecentCache, parts, slices

END = np.array([0], "<u4").tobytes()
PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class TextIds:
    """Token ids of texts as little-endian 32-bit integers, for one file of the ``tokenizers`` library.

    Special tokens' strings in a text become their ids, as that library does by default.
    """

    def __init__(self, path: str):
        self.encoding = encoding_of_json(path)
        self.by_part = RecentCache(lambda part: self._encode(" " + part))

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def of(self, text: str | None) -> bytes:
        """The ids of a text and the closing id 0."""
        first, *rest = parts(text or "")
        return b"".join([self._encode(first), *map(self.by_part.__getitem__, rest), END])


@lru_cache(maxsize=4)
def text_ids(path: str) -> TextIds:
    return TextIds(path)


class Bins:
    """Sequences being filled: finds the first with enough room through a tournament tree of free capacities."""

    def __init__(self, capacity: int, most: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> int:
        """Place ``length`` tokens in the first bin that has room and return its number."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.free[node] < length:
                node += 1
        self.free[node] -= length
        placed = node - self.leaves
        while node > 1:
            node //= 2
            self.free[node] = max(self.free[2 * node], self.free[2 * node + 1])
        return placed


Piece = tuple[int, int, int]  # document, start, length


def _take(pieces: list[Piece], length: int) -> list[Piece]:
    """Remove ``length`` tokens from the end of ``pieces`` and return them, cutting one piece if need be."""
    taken = []
    while length:
        doc, start, n = pieces.pop()
        if n > length:
            pieces.append((doc, start, n - length))
            start, n = start + n - length, length
        taken.append((doc, start, n))
        length -= n
    return taken


def pack(remainders: list[Piece], capacity: int, least_gap: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` tokens holding every piece.

    First-fit decreasing places whole pieces. The emptiest sequences are then
    dissolved, their tokens cut to fill gaps of at least ``least_gap`` tokens in the
    fullest. The last one left is cut into lengths that are powers of two, which
    need no padding.
    """
    bins, sequences = Bins(capacity, len(remainders)), []
    for piece in sorted(remainders, key=lambda p: (-p[2], p[0])):
        if (at := bins.put(piece[2])) == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
    used = {i: sum(p[2] for p in s) for i, s in enumerate(sequences)}
    gaps = sorted((i for i in used if capacity - used[i] >= least_gap), key=lambda i: -used[i])
    fill, drain = 0, len(gaps) - 1
    while fill < drain:
        into, out = gaps[fill], gaps[drain]
        moved = min(capacity - used[into], used[out])
        sequences[into] += _take(sequences[out], moved)
        used[into] += moved
        used[out] -= moved
        fill += used[into] == capacity
        drain -= not used[out]
    if gaps and fill == drain and used[gaps[fill]] < capacity:
        last, left = sequences[gaps[fill]], used[gaps[fill]]
        sequences += [_take(last, 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    return [s for s in sequences if s]


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 1024,
    group_size: int = 2048,
    least_gap: int = 16,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in packed sequences.

    Each document is its token ids followed by id 0. Every id lies in exactly one
    piece. Columns: ``id_col``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and, unless ``with_ids`` is off, ``ids`` (32-bit little-endian, in bytes).
    A sequence shorter than ``capacity`` is to be padded to it, unless its length
    is a power of two.

    ``tokenizer`` is the path of the tokenizer file on every machine, by default
    ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``. Documents are dealt
    at random, but reproducibly, into groups of about ``group_size``, each packed on
    its own. NULL and empty texts are documents of one id. Rows with NULL or repeated
    ids are packed as documents of their own; an empty table gives no pieces; other
    columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = max(1, -(-documents.count() // group_size))
    id_type = documents.schema[id_col].dataType.simpleString()
    whole = 4 * capacity

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_ids(path)
        for docs in (few for batch in batches for few in slices(batch)):
            rows = []
            for text in docs["text"]:
                ids = encoder.of(text)
                full = len(ids) - len(ids) % whole
                checks = [crc32(ids[i : i + whole]) for i in range(0, full, whole)]
                rows.append((len(ids) // 4, checks, ids if with_ids else ids[full:]))
            yield docs.drop(columns="text").assign(**dict(zip(("tokens", "checks", "ids"), map(list, zip(*rows)))))

    def packed(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["tokens", "id"], kind="stable").reset_index(drop=True)
        tokens, checks, ids = docs["tokens"].tolist(), docs["checks"].tolist(), docs["ids"].tolist()
        sequences = [[(d, i * capacity, capacity)] for d, c in enumerate(checks) for i in range(len(c))]
        remainders = [(d, n - n % capacity, n % capacity) for d, n in enumerate(tokens) if n % capacity]
        sequences += pack(remainders, capacity, least_gap)
        rows = []
        for number, pieces in enumerate(sequences):
            offset = 0
            for d, start, length in pieces:
                skipped = 0 if with_ids else tokens[d] - tokens[d] % capacity
                own = ids[d][4 * (start - skipped) : 4 * (start - skipped + length)] if start >= skipped else None
                check = checks[d][start // capacity] if length == capacity else crc32(own)
                rows.append((d, start, length, check, tokens[d], key[0] << 32 | number, offset, own))
                offset += length
        out = pd.DataFrame(
            rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        )
        out["id"] = docs["id"].take(out["id"]).array
        return out if with_ids else out.drop(columns="ids")

    dealt = documents.select(
        F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(groups)).alias("dealt"),
        F.col(text_col).cast("string").alias("text"),
    )
    ready = dealt.mapInPandas(tokenised, f"id {id_type}, dealt bigint, tokens bigint, checks array<bigint>, ids binary")
    pieces = ready.groupBy("dealt").applyInPandas(
        packed, f"id {id_type}, {PIECES}" + ", ids binary" * with_ids
    )
    return pieces.withColumnRenamed("id", id_col)
