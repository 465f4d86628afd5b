"""Spelling variants against a search that compares every pair of words. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from callscope.llm.spelling import near_words, spelling_variants, vocabulary

SCHEMA = "doc_id bigint, text string, word string, n string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_brute_force(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(run.translate(lower) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    first = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: f for w, f in first.items() if words[f] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def misspelt_texts(seed=2):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abÉéx") for _ in range(rng.randint(7, 12))) for _ in range(30)]
    texts = []
    for stem in stems:
        for _ in range(12):
            at = rng.randrange(len(stem))
            other = stem[:at] + rng.choice(["", "a", "b", "ba"]) + stem[at + rng.randint(0, 1) :]
            texts += [f"{other} {other}, {stem.upper() if stem.isascii() else stem}!{stem}\n{stem}" + f" {stem}" * rng.choice([0, 0, 40])]
    chain = " ".join(["chainedword"] * 300 + ["chainedwort"] * 30 + ["chainedwurt"] * 3)
    long = "z" * 5000
    return [*texts, chain, f"{long} {long} {long}y {long}y", f"{long} ", None, "", "short words only", " \t "]


def test_equals_brute_force(spark):
    texts = misspelt_texts()
    table = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts + texts[:5])], SCHEMA)
    got = [tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(texts + texts[:5])
    assert ("chainedwurt", "chainedwort", "chainedword", 3, 1, 30) in got


def test_crowded_beginnings_are_searched_in_blocks(spark):
    words = vocabulary(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(misspelt_texts())], SCHEMA))
    in_blocks = {tuple(r) for r in near_words(words, share_words=5).collect()}
    assert in_blocks == {tuple(r) for r in near_words(words).collect()} and in_blocks


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], SCHEMA), least_length=5)
