"""Grouping spelling variants: words that differ by one letter, led by the far more frequent form.

Two words within one edit agree in their first letters or in their last ones, so the
vocabulary is dealt by both, and each share is searched by itself. Within a share, a
position index holds for every position and letter the set of words that have the
letter there, one bit a word. Reading a query letter by letter, a few word-parallel
steps keep the sets of words that match so far without an error and with one; a
letter added or missing shifts the positions after it by one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.shared import checkpointed

RUNS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, padded with zeros, and their lengths."""
    codes = np.array(words, dtype=str)
    return codes.view("uint32").reshape(len(words), -1), np.char.str_len(codes)


class PositionIndex:
    """For every position and letter, the set of words with that letter there, as bits of 64-bit numbers."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, letters: np.ndarray):
        self.letters = letters
        numbers = np.searchsorted(letters, codes)
        numbers[codes == 0] = len(letters)
        one_hot = np.arange(len(letters))[:, None]
        self.sets = [self._packed(column == one_hot) for column in numbers.T]
        self.none = np.zeros_like(self.sets[0])
        self.of_length = {n: self._packed((lengths == n)[None])[0] for n in np.unique(lengths)}

    @staticmethod
    def _packed(flags: np.ndarray) -> np.ndarray:
        padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
        return np.packbits(padded, axis=1, bitorder="little").view("uint64")

    def _at(self, position: int) -> np.ndarray:
        return self.sets[position] if 0 <= position < len(self.sets) else self.none

    def one_edit_away(self, queries: np.ndarray) -> np.ndarray:
        """For queries of one length (rows of code points), the indexed words exactly one edit away."""
        length, numbers = queries.shape[1], np.searchsorted(self.letters, queries)
        same = np.full((len(queries), self.none.shape[1]), ~np.uint64(0))
        longer, shorter, changed = np.zeros_like(same), np.zeros_like(same), np.zeros_like(same)
        for i in range(length):
            letter = numbers[:, i]
            here = self._at(i)[letter]
            longer = (longer | same) & self._at(i + 1)[letter]
            shorter = shorter & self._at(i - 1)[letter] | same
            changed = changed & here | same
            same &= here
        none = self.none[0]
        return (
            shorter & self.of_length.get(length - 1, none)
            | changed & ~same & self.of_length.get(length, none)
            | (longer | same) & self.of_length.get(length + 1, none)
        )


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) numbers of all bits set."""
    query, part = np.nonzero(sets)
    bits = np.unpackbits(sets[query, part].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
    hit, bit = np.nonzero(bits)
    return query[hit], part[hit] * 64 + bit


def near_in_share(words: pd.DataFrame) -> pd.DataFrame:
    """Near words among the rows of a share: ``word``, their number and the best of them.

    A row that ``asks`` is compared with those that do not and stand in the same ``spot``. Words
    whose beginnings agree are left to the shares by beginning.
    """
    asking, known = words[words["asks"]], words[~words["asks"]].sort_values(["n", "word"], ascending=[False, True])
    found = [(np.zeros(0, object), np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, object))]
    names = asking["word"].to_numpy(object)
    lengths = asking["word"].str.len().to_numpy()
    sizes = known["word"].str.len().to_numpy()
    # Words of like length share an index, so that a few very long ones do not widen it for all.
    for scale in np.unique(np.log2(lengths).astype(int)) if len(known) else []:
        alike = np.log2(lengths).astype(int) == scale
        band, own_names = asking[alike], names[alike]
        within = known[(sizes >= 2**scale - 1) & (sizes <= 2 ** (scale + 1))]
        if within.empty:
            continue
        codes, known_lengths = letter_codes(within["word"].tolist())
        queries, query_lengths = letter_codes(band["word"].tolist())
        letters = np.setdiff1d(np.union1d(codes, queries), [0])
        index = PositionIndex(codes, known_lengths, letters)
        spots, known_spots = band["spot"].to_numpy(), within["spot"].to_numpy()
        for length in np.unique(query_lengths):
            own = np.flatnonzero(query_lengths == length)
            step = max(1, (1 << 20) // index.none.shape[1])
            for start in range(0, len(own), step):
                part = own[start : start + step]
                q, w = _members(index.one_edit_away(queries[part, :length]))
                q = part[q]
                keep = spots[q] == known_spots[w]
                by_end = ~band["by_start"].to_numpy()[q]
                keep &= ~(by_end & (queries[q, :3] == codes[w, :3]).all(1))
                q, w = q[keep], w[keep]
                who, first, count = np.unique(q, return_index=True, return_counts=True)
                best = within.iloc[w[first]]  # the most frequent comes first
                found.append((own_names[who], count, best["n"].to_numpy(), best["word"].to_numpy(object)))
    columns = map(np.concatenate, zip(*found))
    return pd.DataFrame({name: pd.Series(values, dtype=values.dtype) for name, values in zip(("word", "n_near", "n", "form"), columns)})


def vocabulary(documents: DataFrame, least_length: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """Words (runs of Latin letters, A-Z lower-cased) of at least these sizes and how often they occur: ``word``, ``n``."""
    runs = documents.select(F.explode(F.split(F.col(text_col).cast("string"), RUNS)).alias("run"))
    counts = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    words = counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def near_words(words: DataFrame, share_words: int = 4096, affix: int = 3) -> DataFrame:
    """Per word with near words: their number ``n_near`` and the most frequent, ``form``, with its count ``form_n``.

    ``words`` has distinct ``word`` values of at least ``2 * affix + 1`` letters and their counts ``n``.
    Beginnings or endings that very many words have in common are searched in blocks.
    """
    affixes = F.array(
        F.struct(F.lit(True).alias("by_start"), F.substring("word", 1, affix).alias("affix")),
        F.struct(F.lit(False).alias("by_start"), F.expr(f"right(word, {affix})").alias("affix")),
    )
    dealt = words.select("word", "n", F.inline(affixes))
    letters = dealt.groupBy("by_start", "affix").agg(F.sum(F.length("word")).alias("letters"))
    parts = letters.select("by_start", "affix", F.ceil(F.col("letters") / (16 * share_words)).cast("int").alias("parts"))
    shares = max(1, math.ceil((words.count() or 0) * 2 / share_words))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    split = dealt.join(parts, ["by_start", "affix"]).withColumn("own", own)
    roles = F.array(
        *[
            F.struct(F.lit(asks).alias("asks"), *[F.col(c).alias(name) for c, name in zip(order, ("asking", "known"))])
            for asks, order in ((True, ("own", "other")), (False, ("other", "own")))
        ]
    )
    placed = (
        split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("word", "n", "by_start", "affix", F.inline(roles))
        .withColumn("spot", F.xxhash64("by_start", "affix", "asking", "known"))
        .select("word", "n", "by_start", "asks", "spot", F.pmod("spot", F.lit(shares)).alias("share"))
    )
    found = placed.groupBy("share").applyInPandas(near_in_share, "word string, n_near bigint, n bigint, form string")
    best = F.min(F.struct((-F.col("n")).alias("minus"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.minus")).alias("form_n")
    )


def spelling_variants(
    documents: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text_col: str = "text"
) -> DataFrame:
    """Words of all documents with the form they are variants of.

    Words are runs of Latin letters with A-Z in lower case; those of at least
    ``least_length`` letters (7 or more) that occur ``least_count`` times count. Two words are
    near if one letter is added, missing or replaced. The ``form`` of a word is its
    most frequent near word (ties: the first in code-point order) if that occurs at
    least ``times`` as often, else NULL. ``root`` follows the forms to the last. Columns:
    ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words), ``form_n``.

    NULL texts have no words. Repeated rows count each time. An empty table gives an
    empty result. Other columns are ignored.
    """
    if least_length < 7:
        raise ValueError("words of fewer than 7 letters are not told apart by three letters at either end")
    words = checkpointed(vocabulary(documents, least_length, least_count, text_col))
    near = near_words(words).withColumnRenamed("word", "near_to")
    joined = words.join(near, F.col("word") == F.col("near_to"), "left")
    leads = F.col("form_n") >= times * F.col("n")
    formed = checkpointed(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")
        )
    )
    # Counts grow by ``times`` at every form, so a chain is short; each round doubles the steps taken.
    largest = formed.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(largest, times))) if times > 1 else None
    ahead = formed.where("form IS NOT NULL").select(F.col("word").alias("from"), F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps and steps > 1 else 0):
        further = ahead.select(F.col("from").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("from", F.coalesce("next", "root").alias("root"))
    return formed.join(ahead, F.col("word") == F.col("from"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
