"""Toxicity scores from subword embeddings, trained with their linear classifier.

A word is the average of the vectors of its character n-grams, a window of words the
average of its words, and a linear softmax turns that into a probability. A
misspelt word shares most n-grams with the word meant. A document is as toxic as its
worst window, so an insult counts as much in a long text as in a short one; vectors
and classifier are trained together on each labelled document's worst window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
MIX = np.uint64(0x9E3779B97F4A7C15)
KNOWN_WORDS = 500_000
WINDOW = 16
PIECE, OVERLAP = 40, 5  # every 6-gram of a longer run lies whole in one of its pieces


def words_of(text: str) -> list[str]:
    """Lower-cased words of a text; a longer run of letters, as in scripts without spaces, gives overlapping pieces."""
    found = WORD.findall(text.lower())
    if max(map(len, found), default=0) <= PIECE:
        return found
    return [w[i : i + PIECE] for w in found for i in range(0, max(len(w) - OVERLAP, 1), PIECE - OVERLAP)]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of their character 3- to 6-grams, with marks at both ends, and each bucket's word number."""
    marked = [f"<{w}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(marked)), [len(m) for m in marked])
    found = [np.array([crc32(m.encode("utf-8", "surrogatepass")) for m in marked], np.uint64)]
    owners, hashes = [np.arange(len(marked))], letters
    for n in range(2, 7):
        hashes = hashes[:-1] * MIX + letters[n - 1 :]
        if n > 2:
            inside = word[: len(hashes)] == word[n - 1 :]
            found.append(hashes[inside])
            owners.append(word[: len(hashes)][inside])
    return (np.concatenate(found) * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def worst_window(scores: np.ndarray) -> tuple[int, float]:
    """Number and mean score of the window with the highest mean; the last may be shorter."""
    starts = np.arange(0, len(scores), WINDOW)
    means = np.add.reduceat(scores, starts) / np.minimum(WINDOW, len(scores) - starts).clip(WINDOW // 2)
    at = int(means.argmax())
    return at, float(means[at])


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's contribution to the logit, and the bias."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        buckets, owners = subwords(words)
        return np.bincount(owners, self.weights[buckets], len(words)) / np.bincount(owners, minlength=len(words))

    def probability(self, logit: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(logit + self.bias, -30, 30))))


def train(
    texts: list[str], labels: list[int], dims: int = 4, epochs: int = 100, rate: float = 1.0, common: float = 0.3, seed: int = 7
) -> ToxicityModel:
    """Train embeddings and classifier by gradient steps over all documents (Adagrad).

    ``common`` slows down n-grams that few documents have, which could otherwise learn
    those documents by heart. In the first steps a document counts as a whole, until
    toxic words stand out; then its worst window stands for it.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int32) for t in texts]
    used = [(d, t) for d, t in zip(docs, labels) if len(d)]
    if not used:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -2.0)
    words = np.concatenate([d for d, _ in used])
    target, lengths = np.array([t for _, t in used], float), np.array([len(d) for d, _ in used])
    ends = np.cumsum(lengths)
    windows = np.concatenate([np.arange(e - n, e, WINDOW) for e, n in zip(ends, lengths)])
    sizes = np.diff(np.append(windows, ends[-1]))
    per_doc = -(-lengths // WINDOW)
    first = np.cumsum(per_doc) - per_doc
    flat, owners = subwords(list(vocabulary))
    counts = np.bincount(owners)

    vectors = rng.normal(0, 0.1, (BUCKETS, dims))
    softmax = rng.normal(0, 0.5, (dims, 2))
    bias, squares, softmax_squares = -2.0, np.full(BUCKETS, float(common)), 1.0
    for epoch in range(epochs):
        direction = softmax[:, 1] - softmax[:, 0]
        scores = (np.bincount(owners, (vectors @ direction)[flat]) / counts)[words]
        if epoch < epochs // 10:
            at, size, share = ends - lengths, lengths, lengths
        else:
            means = np.add.reduceat(scores, windows) / sizes.clip(WINDOW // 2)
            order = np.lexsort((-means, np.repeat(np.arange(len(lengths)), per_doc)))
            at, size = windows[order[first]], sizes[order[first]]
            share = size.clip(WINDOW // 2)
        own = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
        doc = np.repeat(np.arange(len(size)), size)
        logits = np.bincount(doc, scores[own]) / share + bias
        errors = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target
        pull = np.bincount(words[own], (errors / share)[doc], len(counts)) / counts
        by_bucket = np.bincount(flat, pull[owners], BUCKETS)
        along = by_bucket @ vectors
        squares += by_bucket**2
        vectors -= rate * (by_bucket / np.sqrt(squares))[:, None] * direction
        softmax_squares += float(along @ along)
        step = rate * along / np.sqrt(softmax_squares) / 2
        softmax += np.stack([step, -step], axis=1)
        bias -= errors.mean()
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), bias)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 100_000
) -> ToxicityModel:
    """A model from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1).

    Training takes place on the driver, on at most ``max_rows`` rows with texts of at
    most ``max_chars`` characters, picked by a hash of id and text. Rows are picked
    without their texts, which are then fetched for these rows alone. Repeated rows count
    once; rows with a NULL id, text or label are left out. Without usable rows every text scores the same low value.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("pick"))
    usable = keyed.where(F.length("text") <= max_chars).select("doc_id", "pick")
    known = usable.join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id").distinct()
    picked = known.orderBy("pick", "toxic").limit(max_rows)
    fetched = keyed.join(F.broadcast(picked), ["doc_id", "pick"]).select("text", "toxic", "pick")
    rows = fetched.dropDuplicates(["pick", "toxic"]).collect()
    rows.sort(key=lambda r: (r["pick"], r["toxic"]))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``documents`` with ``score_col``, the probability (0 to 1) that a text is toxic.

    Whole texts are read. NULL texts and texts without words score as neutral. Rows are
    scored one by one, so repeated rows, NULL ids and empty tables need no care; an
    existing column named ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        known: dict[str, float] = {}

        def score(text: str | None) -> float:
            words = words_of(text or "")
            if not words:
                return own.probability(0.0)
            if len(known) > KNOWN_WORDS:
                known.clear()
            if new := [w for w in set(words) if w not in known]:
                known.update(zip(new, own.word_scores(new).tolist()))
            return own.probability(worst_window(np.fromiter(map(known.__getitem__, words), float, len(words)))[1])

        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return documents.withColumn(score_col, scores(F.col(text_col).cast("string")))
