"""Scoring texts with a Katz backoff model of word pairs learnt from the corpus itself.

The probability of a word after another is its discounted count after that word; a
word not seen there gets its probability without context, times a backoff weight that
makes all probabilities of the context sum to one. Words without context back off
in the same way to one unknown word. Good-Turing estimates say how much to discount.

The pairs of a corpus are far too many for one machine or a broadcast, and one row per
pair would multiply the corpus on disk. So tasks pack the pairs of some hundred
documents, dealt by first word, into arrays. Such a share of all pairs asks the
tables of word counts for its words and then scores its part of every document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = b" start", b" end"  # no word holds a space
DISCOUNTED = 5  # counts up to this one are discounted
TEXT_AT_ONCE = 4_000_000  # bytes whose pairs are packed together
SPACES = "[\\x20\\x09-\\x0D]+"
NUMBERS = {"first": "uint64", "seconds": "uint32", "second": "uint64", "learnt": "uint32", "times": "uint32", "docs": "uint16", "sizes": "uint32"}


def numbers(parts: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def statistics(counts: np.ndarray) -> np.ndarray:
    """Their sum, how many are not zero, and how many are 1, 2, ... ``DISCOUNTED`` + 1."""
    return np.array([counts.sum(), (counts > 0).sum(), *[(counts == r).sum() for r in range(1, DISCOUNTED + 2)]], "int64")


NO_STATISTICS = statistics(np.zeros(0, "int64")).tolist()


def discounted(counts: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Counts less what Good and Turing's estimate, in Katz's form, leaves to the unseen.

    Where a corpus is too small or odd for the estimate, half an occurrence is taken off.
    """
    r, of = np.arange(1, DISCOUNTED + 1), stats[1:].astype(float)  # of[r]: how many counts are r
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / of[1]
        ratio = ((r + 1) * of[r + 1] / of[r] / r - rest) / (1 - rest)
    kept = np.r_[0, r * np.where((ratio > 0) & (ratio < 1), ratio, 1 - 0.5 / r)]
    return np.where(counts <= DISCOUNTED, kept[np.minimum(counts, DISCOUNTED)], counts)


def remaining(counts: np.ndarray, stats: np.ndarray) -> float:
    """The sum of counts with the statistics ``counts``, once discounted as ``stats`` say."""
    r = np.arange(1, DISCOUNTED + 1)
    return counts[0] - (counts[2 : DISCOUNTED + 2] * (r - discounted(r, stats))).sum()


def all_words(stats: np.ndarray) -> float:
    """What counts of words are divided by; leaves room for the unknown word even if nothing was discounted."""
    return stats[0] + (remaining(stats, stats) >= stats[0])


def word_probabilities(counts: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Probabilities of words without context from their counts; all words with count 0 are one unknown word."""
    whole = all_words(stats)
    return np.where(counts > 0, discounted(counts, stats) / whole, 1 - remaining(stats, stats) / whole)


def placed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and the place of each value among them."""
    at, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    places = np.empty(len(order), "int32")
    places[order] = np.arange(len(order))
    return distinct[order], places[at]


def _runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for every length in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _cut(values: np.ndarray, name: str, bounds: np.ndarray) -> list[bytes]:
    values = values.astype(NUMBERS[name])
    return [values[lo:hi].tobytes() for lo, hi in pairwise(bounds.tolist())]


def pack_pairs(docs: pd.DataFrame, shares: int, split: dict[int, int]) -> pd.DataFrame:
    """The word pairs of some documents with consecutive ``row`` numbers: one output row per share of all pairs.

    A pair stands once with its occurrences (``times``), those to learn from (``learnt``) and the
    documents of all occurrences. Pairs are in order, so a first word stands once with the number
    of its pairs (``seconds``). The first output row also describes the documents.
    """
    places = defaultdict(count().__next__)  # words are numbered as they appear
    start, end = places[START], places[END]
    lists = [np.fromiter(chain([start], map(places.__getitem__, text.lower().split()), [end]), "int32") for text in docs["text"]]
    sizes, words = np.array([len(words) for words in lists]), np.concatenate(lists)
    names = np.fromiter(map(xxhash.xxh64_intdigest, places), "uint64", len(places))
    del lists, places
    inner = np.flatnonzero(words[1:] != start)
    order = np.argsort(names)
    words, names = np.argsort(order)[words], names[order]
    pair = words[inner] * len(names) + words[inner + 1]
    del words
    # Sorted by pair, then document, in one number: both are small enough, as the texts are.
    pair *= len(docs)
    pair += np.repeat(np.arange(len(docs), dtype="int32"), sizes)[inner]
    del inner
    pair.sort()
    doc = (pair % len(docs)).astype("uint16")
    pair //= len(docs)
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    times = np.diff(np.r_[starts, len(pair)])
    learnt = np.add.reduceat(docs["learn"].to_numpy(bool)[doc].astype("int64"), starts)
    one, two = np.divmod(pair[starts], len(names))
    del pair
    first, second = names[one], names[two]
    share = (first >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    if split:
        parts = np.array([split.get(word, 1) for word in names.tolist()], "uint64")
        share = (share + second % parts[one]) % np.uint64(shares)
        own = np.argsort(share, kind="stable")
        share, first, second, learnt, times, starts = (values[own] for values in (share, first, second, learnt, times, starts))
        doc = doc[np.repeat(starts, times) + _runs(times)]
    new_share = np.r_[True, share[1:] != share[:-1]]
    heads = np.flatnonzero(new_share | np.r_[True, first[1:] != first[:-1]])
    bounds = np.r_[np.flatnonzero(new_share), len(share)]
    of_heads = np.searchsorted(heads, bounds)
    rows = pd.DataFrame(
        {
            "share": share[bounds[:-1]].astype("int32"),
            "base": docs["row"].iloc[0],
            "first": _cut(first[heads], "first", of_heads),
            "seconds": _cut(np.diff(np.r_[heads, len(first)]), "seconds", of_heads),
            "second": _cut(second, "second", bounds),
            "learnt": _cut(learnt, "learnt", bounds),
            "times": _cut(times, "times", bounds),
            "docs": _cut(doc, "docs", np.r_[0, np.cumsum(times)][bounds]),
        }
    )
    no_more = [None] * (len(rows) - 1)
    return rows.assign(sizes=[(sizes - 1).astype(NUMBERS["sizes"]).tobytes(), *no_more], ids=[docs["id"].tolist(), *no_more])


class Share:
    """The distinct pairs of one share with their counts, and which of them each packed pair is."""

    def __init__(self, rows: pd.DataFrame):
        self.contexts, first = placed(numbers(rows.pop("first"), "uint64"))
        self.words, second = placed(numbers(rows.pop("second"), "uint64"))
        pair = np.repeat(first, numbers(rows.pop("seconds"), "uint32")) * np.int64(len(self.words)) + second
        del first, second
        order = np.argsort(pair)
        pair = pair[order]
        new = np.r_[True, pair[1:] != pair[:-1]]
        self.which = np.empty(len(pair), "int32")  # by packed pair
        self.which[order] = np.cumsum(new, dtype="int32") - 1
        del order
        self.context, self.word = (part.astype("int32") for part in np.divmod(pair[new], len(self.words)))
        del pair, new
        self.counts = np.bincount(self.which, numbers(rows.pop("learnt"), "uint32"), len(self.word)).astype("int64")

    def sums(self, word_counts: np.ndarray, pair_stats: np.ndarray, word_stats: np.ndarray) -> np.ndarray:
        """Per context: occurrences, what remains of them, and the probability without context of the words seen after it."""
        seen = self.counts > 0
        values = self.counts, discounted(self.counts, pair_stats), seen * word_probabilities(word_counts, word_stats)[self.word]
        return np.stack([np.bincount(self.context, v, len(self.contexts)) for v in values])


def ask_for_words(shares: int, split: dict[int, int]):
    """A share's words and their counts in it, dealt to the tables that add them up.

    ``after``, ``context`` and ``times`` hold the learnt pairs whose first word is dealt to several
    shares: the place of the second word in ``words``, that of the first in ``split``, and the count.
    """
    common = np.array(sorted(split), "uint64")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        own = Share(rows)
        counts = np.bincount(own.word, own.counts, len(own.words)).astype("int64")
        table = (own.words >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
        bounds = np.flatnonzero(np.r_[True, np.diff(table) > 0, True])
        pairs = np.flatnonzero(np.isin(own.contexts, common)[own.context] & (own.counts > 0))
        pairs = pairs[np.argsort(own.word[pairs])]
        after, context, times = own.word[pairs], np.searchsorted(common, own.contexts)[own.context[pairs]], own.counts[pairs]
        asked = []
        for (lo, hi), (start, end) in zip(pairwise(bounds), pairwise(np.searchsorted(after, bounds))):
            seen = after[start:end] - lo, context[start:end], times[start:end]
            packed = own.words[lo:hi], counts[lo:hi], *(values.astype("uint32") for values in seen)
            asked.append((int(table[lo]), int(rows["share"].iloc[0]), *(values.tobytes() for values in packed), NO_STATISTICS))
        asked[0] = (*asked[0][:-1], statistics(own.counts).tolist())
        return pd.DataFrame(asked, columns=["words_of", "share", "words", "counts", "after", "context", "times", "pair_stats"])

    return ask


def answer_words(split: dict[int, int]):
    """Counts over all shares for the words that each share asked for.

    ``common`` holds a first word that is dealt to several shares, then the statistics of its
    pairs with the words of this table, then those of these words' own counts.
    """
    common = np.array(sorted(split), "uint64").astype("int64")

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        words, at = placed(numbers(rows["words"], "uint64"))
        counts = np.bincount(at, numbers(rows["counts"], "int64"), len(words)).astype("int64")
        asked, ends = counts[at], np.cumsum(rows["words"].str.len() // 8).to_numpy()
        answers = [part.astype("uint64").tobytes() for part in np.split(asked, ends[:-1])]
        after, context, times = (numbers(rows[c], "uint32").astype("int64") for c in ("after", "context", "times"))
        after += np.repeat(np.r_[0, ends[:-1]], rows["after"].str.len() // 4)
        order = np.argsort(context, kind="stable")
        seen = np.split(order, np.flatnonzero(np.diff(context[order])) + 1) if len(order) else []
        found = [[common[context[own[0]]], *statistics(times[own]), *statistics(asked[after[own]])] for own in seen]
        no_more = len(rows) - 1
        return rows[["share", "words_of", "pair_stats"]].assign(
            counts=answers, word_stats=[statistics(counts).tolist()] + [NO_STATISTICS] * no_more, common=[found] + [[]] * no_more
        )

    return answer


def _facts(answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of a share's words in their order, and the statistics of all pairs and words."""
    ordered = answers.sort_values("words_of")
    return numbers(ordered["counts"], "uint64").astype("int64"), *(np.array(answers[c].iloc[0]) for c in ("all_pairs", "all_words"))


def score_share(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A share's part of the scores of all documents that hold its pairs."""
    own, (word_counts, pair_stats, word_stats) = Share(rows), _facts(answers)
    sums = own.sums(word_counts, pair_stats, word_stats)
    for shared in answers["split"].iloc[0]:
        at = np.searchsorted(own.contexts, np.int64(shared["context"]).astype("uint64"))
        if at < len(own.contexts) and own.contexts[at].astype("int64") == shared["context"]:
            pairs, words = np.array(shared["pairs"]), np.array(shared["words"])
            sums[:, at] = pairs[0], remaining(pairs, pair_stats), remaining(words, word_stats) / all_words(word_stats)
    total, left, seen = sums
    whole = total + (left >= total)  # leaves room for unseen words even if nothing was discounted
    weight = np.where(total > 0, (1 - left / whole) / (1 - seen), 1.0)
    alone = word_probabilities(word_counts, word_stats)[own.word]
    after = discounted(own.counts, pair_stats) / whole[own.context]
    score = np.log10(np.where(own.counts > 0, after, weight[own.context] * alone))
    known = (word_counts > 0)[own.word]
    base = np.log10((word_counts + 1) / (word_stats[0] + word_stats[1] + 1))[own.word]

    scored, first = [], 0
    for times, docs in zip(rows["times"], rows["docs"]):
        times, doc = np.frombuffer(times, NUMBERS["times"]), np.frombuffer(docs, NUMBERS["docs"])
        pairs = np.repeat(own.which[first : first + len(times)], times)
        first += len(times)
        present = np.flatnonzero(np.bincount(doc))
        sums = [np.bincount(doc, values[pairs])[present].tobytes() for values in (known, base, score)]
        scored.append((present.astype(NUMBERS["docs"]).tobytes(), *sums))
    parts = pd.DataFrame(scored, columns=["docs", "known", "base_scores", "scores"])
    return rows[["base", "sizes", "ids"]].reset_index(drop=True).join(parts).assign(train_tokens=word_stats[0])


def total_scores(parts: pd.DataFrame) -> pd.DataFrame:
    """The scores of the documents that were packed together, added up over all shares."""
    described = parts[parts["ids"].notna()].iloc[0]
    doc, ids = numbers(parts["docs"], NUMBERS["docs"]), described["ids"]
    known, base, score = (np.bincount(doc, numbers(parts[c], "float64"), len(ids)) for c in ("known", "base_scores", "scores"))
    return pd.DataFrame(
        {
            "id": pd.Series(list(ids), dtype=object),
            "n_tokens": np.frombuffer(described["sizes"], NUMBERS["sizes"]).astype("int64"),
            "n_known": known.astype("int64"),
            "train_tokens": described["train_tokens"],
            "base_score": base,
            "score": score,
        }
    )


def _split_contexts(documents: DataFrame, n_rows: int, shares: int, sample_rows: int) -> dict[int, int]:
    """Words that begin too many pairs for one share, with the number of shares to deal them to.

    Judged on a sample of documents, as it only decides where the work is done.
    """
    words = F.concat(F.array(F.lit(START.decode())), F.split("text", SPACES))
    words = documents.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=7).select(F.explode(words).alias("word"))
    often = words.groupBy("word").count()
    total = often.agg(F.sum("count")).first()[0] or 1
    # Fewer words than shares can hold more than a share's worth of pairs.
    common = often.where(F.col("count") * shares > total).collect()
    return {xxhash.xxh64_intdigest(r["word"].encode().lower()): -(-r["count"] * shares // total) for r in common}


def backoff_scores(
    documents: DataFrame, learn: Column, share_bytes: int = 16_000_000, sample_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every text under a model learnt from the documents that satisfy ``learn``.

    A text's tokens are its words, A-Z in lower case, set apart by white space, and an end. Columns:
    ``id_col``, ``n_tokens``, ``n_known`` (tokens that occur in the learnt texts),
    ``train_tokens`` (tokens learnt from), ``base_score`` (words by themselves, with one
    added to every count) and ``score`` (the backoff model).

    NULL and empty texts hold the end alone. Every row is scored by itself, so ids may
    repeat or be NULL, and copies count each time. Rows for which ``learn`` is NULL are not
    learnt from; with nothing to learn from, every token is the unknown word. An empty
    table gives an empty result. Other columns are ignored. Words are told apart by
    64-bit hashes. ``share_bytes`` is the text whose pairs one task holds.
    """
    given = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("string").alias("id"),  # pandas has no whole numbers beside NULL
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    n_rows, size = given.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    shares = max(1, -(-(size or 0) // share_bytes))
    split = _split_contexts(given, n_rows, shares, sample_rows) if shares > 1 else {}

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            piece = np.cumsum(docs["text"].map(len)) // TEXT_AT_ONCE
            for _, some in docs.groupby(piece + np.arange(len(docs)) // 65_536):
                yield pack_pairs(some, shares, split)

    binaries = ", ".join(f"{name} binary" for name in NUMBERS)
    pairs = given.withColumn("text", F.col("text").cast("binary")).mapInPandas(
        packed, f"share int, base bigint, {binaries}, ids array<string>"
    )
    stats = "pair_stats array<bigint>"
    asked = pairs.groupBy("share").applyInPandas(
        ask_for_words(shares, split),
        f"words_of int, share int, words binary, counts binary, after binary, context binary, times binary, {stats}",
    )
    answers = asked.groupBy("words_of").applyInPandas(
        answer_words(split),
        f"share int, words_of int, {stats}, counts binary, word_stats array<bigint>, common array<array<bigint>>",
    )

    def summed(column: str, start: int = 0) -> Column:
        return F.array(*[F.sum(F.col(column)[start + i]) for i in range(len(NO_STATISTICS))])

    totals = answers.agg(summed("pair_stats").alias("all_pairs"), summed("word_stats").alias("all_words"))
    common = answers.select(F.explode("common").alias("of")).groupBy(F.col("of")[0].alias("context"))
    common = common.agg(summed("of", 1).alias("pairs"), summed("of", 1 + len(NO_STATISTICS)).alias("words"))
    common = common.agg(F.collect_list(F.struct("context", "pairs", "words")).alias("split"))
    informed = answers.select("share", "words_of", "counts").crossJoin(F.broadcast(totals.crossJoin(common)))
    parts = "base bigint, sizes binary, ids array<string>, docs binary, known binary, base_scores binary, scores binary, train_tokens bigint"
    scored = pairs.groupBy("share").cogroup(informed.groupBy("share")).applyInPandas(score_share, parts)
    totals = scored.groupBy("base").applyInPandas(
        total_scores, "id string, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    return totals.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), *totals.columns[1:])
