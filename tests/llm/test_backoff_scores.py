"""Backoff scores against a model in plain dictionaries. The texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm.backoff_scores import START, _split_contexts, backoff_scores

SCHEMA = "doc_id bigint, text string, row string, score string"


class PlainModel:
    """Katz backoff over word pairs, word by word."""

    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for tokens in texts:
            self.pairs.update(zip(["<s>", *tokens], tokens))
            self.words.update(tokens)
        self.pair_left, self.word_left = self.remaining(self.pairs), self.remaining(self.words)
        total, left = sum(self.words.values()), sum(map(self.word_left, self.words.values()))
        self.whole = total + (left >= total)
        self.unknown = 1 - left / self.whole

    @staticmethod
    def remaining(counts):
        of = Counter(counts.values())

        def left(r):
            if r > 5:
                return r
            if of[1] and of[r] and 6 * of[6] != of[1]:
                share = ((r + 1) * of[r + 1] / of[r] / r - 6 * of[6] / of[1]) / (1 - 6 * of[6] / of[1])
                if 0 < share < 1:
                    return r * share
            return r - 0.5

        return left

    def alone(self, word):
        return self.word_left(self.words[word]) / self.whole if word in self.words else self.unknown

    def after(self, context, word):
        seen = {w: n for (c, w), n in self.pairs.items() if c == context}
        if not seen:
            return self.alone(word)
        total, left = sum(seen.values()), sum(map(self.pair_left, seen.values()))
        whole = total + (left >= total)
        if word in seen:
            return self.pair_left(seen[word]) / whole
        return (1 - left / whole) / (1 - sum(map(self.alone, seen))) * self.alone(word)


def tokens(text):
    return [*(text or "").encode().lower().split(), "</s>"]


def corpus(seed=4):
    rng = random.Random(seed)
    words = [f"W{i}é" for i in range(60)]
    texts = [" ".join(rng.choice(words[: rng.choice([4, 20, 60])]) for _ in range(rng.randint(0, 40))) for _ in range(120)]
    odd = [None, "", " \n\t ", "never seen\xa0before", "w1é " * 3000, texts[3], texts[3]]
    return [(i, t) for i, t in enumerate(texts + odd)] + [(None, "W1é w2é"), (5, "w3é W1é"), (5, "w3é W1é")]


@pytest.mark.parametrize("share_bytes", [24_000_000, 1500])
def test_equals_plain_model(spark, share_bytes):
    rows = corpus()
    table = spark.createDataFrame([(i, t, "x", "x") for i, t in rows], SCHEMA).repartition(3)
    learnt = [tokens(t) for i, t in rows if i is not None and i % 7 != 2]
    model = PlainModel(learnt)
    expected = []
    total, distinct = sum(model.words.values()), len(model.words)
    for i, text in rows:
        own = tokens(text)
        score = sum(math.log10(model.after(c, w)) for c, w in zip(["<s>", *own], own))
        base = sum(math.log10((model.words[w] + 1) / (total + distinct + 1)) for w in own)
        expected.append((-1 if i is None else i, len(own), sum(w in model.words for w in own), total, base, score))
    scored = backoff_scores(table, F.col("doc_id") % 7 != 2, share_bytes=share_bytes).fillna(-1, ["doc_id"])
    got = sorted(tuple(r[c] for c in ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")) for r in scored.collect())
    assert len(got) == len(expected)
    for mine, plain in zip(got, sorted(expected)):
        assert mine == pytest.approx(plain, rel=1e-9)
    for context in ["<s>", b"w1\xc3\xa9", b"w59\xc3\xa9"]:
        assert sum(model.after(context, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    assert backoff_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    row = backoff_scores(spark.createDataFrame([(1, "a b", "", "")], SCHEMA), F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0.0, 0.0)


def test_words_dealt_to_several_shares_cost_no_further_pass(spark):
    table = spark.createDataFrame([(i, t, "", "") for i, t in corpus()], SCHEMA)
    plan = backoff_scores(table, F.lit(True), share_bytes=1500)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInPandas") == 1


def test_first_words_of_many_short_texts_are_dealt_to_several_shares(spark):
    table = spark.createDataFrame([(i, f"w{i}", "", "") for i in range(200)], SCHEMA)
    assert _split_contexts(table, 200, 10, 200)[xxhash.xxh64_intdigest(START)] > 1
