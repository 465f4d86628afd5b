"""Removing repeated passages: every byte of a window that also starts in an earlier document.

Windows (suffixes read only to a threshold length) are sorted by radix passes, the
most selective digit first. Each pass drops those that are alone in their group, so
only few are read further, and groups that are equal after the last pass are exactly
the repeated windows:

1. The first digit is one gram inside the window, chosen by its content, which
   neighbouring windows share. Grams that occur in one document only are done.
2. The second digit is the whole stretch of windows around such a gram. A stretch
   that an earlier document has too is removed at once.
3. The last digit is the window itself, for the stretches seen for the first time.

Documents are dealt into blocks of a few megabytes. In every pass a block sends its
distinct digits, packed, to buckets by value, and gets a bit back for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 24
CHUNK = 1 << 16  # small enough for the arrays of one chunk to stay in the processor cache
MIX = np.uint64(0x9E3779B97F4A7C15)
MESSAGE = "block bigint, pass int, bucket bigint, keys binary, owners binary"


def _joined(hashes: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of strings that are ``shift`` bytes longer, from the hashes at both ends."""
    left = hashes[:-shift] * (MIX + np.uint64(2 * shift))
    left ^= left >> np.uint64(29)
    return left + hashes[shift:]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(32))


def _packed(base: np.integer, steps: np.ndarray) -> bytes:
    """A number and unsigned ones that follow from it, the latter in as few bytes each as the largest needs."""
    steps = steps.astype("<u8")
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return base.tobytes() + bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, kind: type) -> tuple[np.integer, np.ndarray]:
    """What ``_packed`` was given."""
    steps = np.zeros(((len(data) - 9) // data[8], 8), np.uint8)
    steps[:, : data[8]] = np.frombuffer(data, np.uint8, offset=9).reshape(-1, data[8])
    return np.frombuffer(data, kind, 1)[0], steps.view("<u8").ravel()


def _packed_digits(keys: np.ndarray, owners: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending keys as differences, and owners as distances from the smallest."""
    least = owners.min()
    return _packed(keys[0], np.diff(keys, prepend=keys[:1])), _packed(least, owners.view(np.uint64) - least.view(np.uint64))


def _unpacked_keys(data: bytes) -> np.ndarray:
    first, steps = _unpacked(data, np.uint64)
    return first + np.cumsum(steps, dtype=np.uint64)


def _unpacked_owners(data: bytes) -> np.ndarray:
    least, above = _unpacked(data, np.int64)
    return (above + least.view(np.uint64)).view(np.int64)


class Block:
    """Documents in id order as one run of bytes."""

    def __init__(self, docs: pd.DataFrame, size: int):
        self.docs = docs.sort_values("id", kind="stable", na_position="last").reset_index(drop=True)
        texts = [(t or "").encode() for t in self.docs["text"]]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        ids = self.docs["id"]
        self.missing = np.int64(np.iinfo(np.int64).max)
        self.ids = ids.fillna(self.missing).to_numpy(np.int64) if ids.hasnans else ids.to_numpy(np.int64)
        self.size = size

        self.passes: dict[int, tuple[Digits, list[np.ndarray]]] = {}

    @cached_property
    def stretches(self) -> list[tuple[np.ndarray, ...]]:
        return list(self._stretches())

    def _stretches(self) -> Iterator[tuple[np.ndarray, ...]]:
        """By chunk: hashes of all windows, the chunk's first byte, and per stretch its first and last window, document and gram."""
        size, span = self.size, self.size - GRAM + 1
        for low in range(0, len(self.data) - size + 1, CHUNK):
            hashes = self.data[low : low + CHUNK + size - 1].astype(np.uint64) + np.uint64(1)
            for shift in (1, 2, 4, 8):
                hashes = _joined(hashes, shift)
            grams = _mixed(_joined(hashes, GRAM - 16))
            windows, width = hashes, 16
            while width < size:
                step = min(width, size - width)
                windows, width = _joined(windows, step), width + step
            windows = _mixed(windows)
            # The smallest gram of each window, leftmost first: the position stands in the low bits.
            best = (grams & ~np.uint64(2 * CHUNK - 1)) | np.arange(len(grams), dtype=np.uint64)
            width = 1
            while width < span:
                step = min(width, span - width)
                best, width = np.minimum(best[:-step], best[step:]), width + step
            at = (best & np.uint64(2 * CHUNK - 1)).astype(np.int64)
            # Windows that run over a document's end make stretches of their own, which are dropped.
            new = np.concatenate(([True], at[1:] != at[:-1]))
            ends = self.ends[(self.ends > low) & (self.ends < low + len(at) + size)] - low
            for edge in (ends, ends - size + 1):
                new[edge[(edge > 0) & (edge < len(at))]] = True
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            doc = np.searchsorted(self.ends, first + low, side="right")
            whole = last + low + size <= self.ends[doc]
            first, last, doc = first[whole], last[whole], doc[whole]
            yield windows, low, first, last, doc, grams[at[first]]


class Digits:
    """A block's distinct digits of one pass, in the order in which they are sent and answered."""

    def __init__(self, keys: np.ndarray, owners: np.ndarray):
        self.keys, first, self.entry = np.unique(keys, return_index=True, return_inverse=True)
        self.owner, self.owners = owners[first], owners  # entries come in id order, so the first is the smallest

    def messages(self, block: int, number: int, buckets: int, bare: bool) -> list[tuple]:
        """Rows for the buckets; ``bare`` ones hold half the key and no owner."""
        bucket = ((self.keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        return [
            (block, number, i)
            + ((self.keys[a:b].astype(np.uint32).tobytes(), None) if bare else _packed_digits(self.keys[a:b], self.owner[a:b]))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
            if a < b
        ]

    def earlier(self, answer: np.ndarray) -> np.ndarray:
        """Per entry, whether an earlier document has the digit, in this block or another."""
        return answer[: len(self.keys)][self.entry] | (self.owners > self.owner[self.entry])

    def shared(self, answer: np.ndarray) -> np.ndarray:
        """Per entry, whether another document has the digit."""
        several = np.zeros(len(self.keys), bool)
        several[self.entry[self.owners != self.owner[self.entry]]] = True
        return (answer[: len(self.keys)] | several)[self.entry]


def _answers(messages: pd.DataFrame, number: int) -> np.ndarray:
    """The bits that came back for one pass, in the order of the digits sent."""
    rows = messages[messages["pass"] == number].sort_values("bucket")
    parts = [np.unpackbits(np.frombuffer(k, np.uint8))[: int.from_bytes(n, "little")] for k, n in zip(rows["keys"], rows["owners"])]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def _compared(messages: pd.DataFrame) -> pd.DataFrame:
    """For each digit sent to one bucket, whether another block (first pass) or an earlier document has it."""
    if messages["bucket"].iloc[0] < 0:  # answers of earlier passes on their way back to their block
        return messages.assign(bucket=-1 - messages["bucket"])
    bare = messages["owners"].iloc[0] is None
    keys = [np.frombuffer(k, np.uint32) if bare else _unpacked_keys(k) for k in messages["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    together = np.concatenate(keys)
    del keys
    if bare:
        _, entry, count = np.unique(together, return_inverse=True, return_counts=True)
        bits = count[entry] > 1
    else:
        owners = np.concatenate([_unpacked_owners(o) for o in messages["owners"]])
        order = np.lexsort((owners, together))
        ordered = together[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        least = owners[order][new][np.cumsum(new) - 1]
        bits = np.empty(len(owners), bool)
        bits[order] = owners[order] > least
    parts = np.split(bits, cuts)
    return messages.assign(
        keys=[np.packbits(p).tobytes() for p in parts], owners=[len(p).to_bytes(8, "little") for p in parts]
    )


def _pass(block: Block, answers: pd.DataFrame, number: int) -> tuple[Digits, list[np.ndarray]]:
    """The digits of a pass, and the byte ranges that they stand for."""
    if number not in block.passes:
        block.passes[number] = _digits(block, answers, number)
    return block.passes[number]


def _digits(block: Block, answers: pd.DataFrame, number: int) -> tuple[Digits, list[np.ndarray]]:
    shared = _pass(block, answers, 1)[0].shared(_answers(answers, 1)) if number > 1 else None
    again = _pass(block, answers, 2)[0].earlier(_answers(answers, 2)) if number > 2 else None
    keys, owners, starts, ends, seen, kept = [], [], [], [], 0, 0
    for windows, low, first, last, doc, gram in block.stretches:
        if number > 1:
            some = shared[seen : seen + len(first)]
            seen += len(first)
            first, last, doc = first[some], last[some], doc[some]
        if number > 2:
            new = ~again[kept : kept + len(first)]
            kept += len(first)
            first, last, doc = first[new], last[new], doc[new]
            count = last - first + 1
            first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            last, doc = first, np.repeat(doc, count)
        if number == 1:
            keys.append(_mixed(gram))  # the smallest grams were chosen, which would crowd the low buckets
        elif number == 2:
            keys.append(_mixed(windows[first] * np.uint64(3) + windows[last] + (last - first).astype(np.uint64)))
        else:
            keys.append(windows[first])
        owners.append(block.ids[doc])
        starts.append(first + low)
        ends.append(last + low + block.size)
    empty = [np.zeros(0, np.int64)]
    digits = Digits(np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(owners or empty))
    return digits, [np.concatenate(starts or empty), np.concatenate(ends or empty)]


def removed_bytes(block: Block, answers: pd.DataFrame) -> np.ndarray:
    """For each byte of the block, whether a window that an earlier document has too covers it."""
    change = np.zeros(len(block.data) + 1, np.int32)
    for number in (2, 3):
        digits, (start, end) = _pass(block, answers, number)
        gone = digits.earlier(_answers(answers, number))
        np.add.at(change, start[gone], 1)
        np.add.at(change, end[gone], -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(
    documents: DataFrame, size: int = 50, block_bytes: int = 4 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    A byte of the UTF-8 text is removed if it lies in a string of ``size`` bytes (32 to
    64) that also starts in a document with a smaller id. Strings never cross documents
    and are judged on the input. ``n_spans`` counts the maximal removed runs.

    Ids are integers. NULL and empty texts have no bytes. NULL ids come after all
    others; documents with the same id do not remove each other's bytes. An empty
    table gives an empty result. Other columns are ignored.
    """
    if not 32 <= size <= 64:
        raise ValueError("size must be from 32 to 64 bytes")
    total = documents.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    blocks, buckets = math.ceil(total / block_bytes) + 1, math.ceil(total / (16 << 20)) + 1
    texts = documents.select(
        F.pmod(F.xxhash64(F.col(id_col), F.substring(text_col, 1, 50)), F.lit(blocks)).alias("block"),
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )

    def send(number: int):
        def digits(key, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            rows = []
            if len(docs):
                rows = _pass(Block(docs, size), answers, number)[0].messages(key[0], number, buckets, number == 1)
                back = answers.assign(bucket=-1 - answers["bucket"])
                rows += list(back[["block", "pass", "bucket", "keys", "owners"]].itertuples(index=False, name=None))
            return pd.DataFrame(rows, columns=["block", "pass", "bucket", "keys", "owners"])

        return digits

    def cut(key, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(docs, size)
        gone = removed_bytes(block, answers)
        rows, start = [], 0
        for end in block.ends:
            own = gone[start:end]
            spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
            rows.append((end - start, int(own.sum()), spans, block.data[start:end][~own].tobytes()))
            start = end
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        out.insert(0, "id", block.docs["id"])
        return out

    grouped = texts.groupBy("block")
    # No answers yet; an empty Python list would have every executor start Python processes for it.
    answers = documents.sparkSession.range(0).select(F.from_json(F.lit("{}"), MESSAGE).alias("message")).select("message.*")
    for number in (1, 2, 3):
        sent = grouped.cogroup(answers.groupBy("block")).applyInPandas(send(number), MESSAGE)
        dealt = F.when(F.col("bucket") < 0, F.col("block")).otherwise(F.lit(-1))
        answers = sent.groupBy("bucket", dealt.alias("own")).applyInPandas(_compared, MESSAGE)
    result = grouped.cogroup(answers.groupBy("block")).applyInPandas(
        cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    return result.withColumnRenamed("id", id_col)
