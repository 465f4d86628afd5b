"""Operators for training data against brute-force versions, exact round trips and held-out rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from threading import Timer
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from callscope.llm import (
    bpe_codec,
    components,
    fingerprints,
    licenses,
    line_dedup,
    packing,
    repeats,
    segments,
    simhash,
    token_counts,
    toxicity,
    vectors,
)

SCHEMA = "doc_id bigint, text string, row string, block string"
ODD = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "a  b\n\n c <|endoftext|> d"), (6, "don't stop now é ß 日本語 1234"),
    (7, "x" * 3000 + " " + "!?" * 500), (8, "word " * 4000), (None, "no id"), (9, "word " * 4000), (9, "word " * 4000),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def random_texts(n: int, seed: int = 3) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    passages = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(10)]
    piece = lambda: rng.choice([rng.choice(passages), rng.choice(passages)[rng.randint(0, 60) :], " ".join(rng.choice(words) for _ in range(9))])
    return [(i * 7 % 1009, "\n".join(piece() for _ in range(rng.randint(0, 6)))) for i in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)


@pytest.mark.parametrize(
    "job",
    [
        simhash.near_duplicates, repeats.remove_repeats, line_dedup.dedup_lines, token_counts.token_counts,
        packing.pack_documents, licenses.scan_licenses, bpe_codec.encode_documents, fingerprints.fingerprint_edits,
        lambda d: toxicity.score_toxicity(d, toxicity.train(["you fool", "good day"], [1, 0], epochs=5)),
    ],
)
def test_odd_and_empty_tables(odd, empty, job):
    rows = job(odd).collect()
    assert {r["doc_id"] for r in rows} == {i for i, _ in ODD}
    assert job(empty).collect() == []


def test_simhash_equals_brute_force(spark):
    rows = random_texts(80) + [(2000 + i, t + " tail" * (i % 3)) for i, (_, t) in enumerate(random_texts(40))] + [(3000, None)]

    def brute(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: brute(t) for i, t in rows}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == group:
            break
        group = new
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_crowded_posting_lists_lose_no_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(62)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(60), rng.randint(0, 3))) for _ in range(120)} | {rng.getrandbits(62) for _ in range(50)})
    frame = spark.createDataFrame([(p,) for p in prints], "print bigint")
    found = [
        {tuple(r) for r in components.connected_components(simhash.fingerprint_links(frame, 4, crowd)).collect()} for crowd in (10, 10_000)
    ]
    assert found[0] == found[1] and len(found[0]) >= 50


def test_near_duplicates_are_joined_without_broadcasts(spark):
    found = simhash.near_duplicates(table(spark, random_texts(60)))
    found.collect()  # small tables are turned into broadcasts only as the query runs
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in final and "Broadcast" not in final


def test_repeated_passages_equal_brute_force(spark):
    rows = random_texts(150) + [(5001, None), (5002, "a" * 300), (5003, "a" * 200 + "b")]
    numbers = " ".join(map(str, range(15_000)))  # longer than the stretch hashed at once
    rows += [(5004, numbers), (5005, "x" + numbers[30_000:80_000])]
    first, want = {}, {}
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        strings = [data[q : q + 50] for q in range(len(data) - 49)]
        for q, s in enumerate(strings):
            if first.get(s, i) < i:
                gone[q : q + 50] = b"\1" * 50
        for s in strings:
            first.setdefault(s, i)
        spans = sum(g and not b for g, b in zip(gone, b"\0" + gone))
        want[i] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    for block in (4000, 1 << 20):
        got = repeats.remove_repeats(table(spark, rows), block_bytes=block).collect()
        assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in got} == want


def test_line_runs(spark):
    run = "first line\nsecond\n\nthird"
    long = "a single line of well over forty characters in all"
    rows = [(1, f"x\n{run}\ny"), (2, f"{run}\nz"), (3, "second\nz"), (4, f"{long}\nend"), (5, f"q\n{long}"), (6, f"{long}\n{long}")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.dedup_lines(table(spark, rows)).collect()}
    assert got[1] == (rows[0][1], 0) and got[2] == ("\nz", 3) and got[3] == ("second\nz", 0)
    assert got[4] == (rows[3][1], 0) and got[5] == ("q", 1) and got[6] == ("", 2)


def test_tokens_equal_the_libraries(spark, odd):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = [t or "" for _, t in ODD] + ["".join(rng.choice(" \n\tab'sé1!\x1c") for _ in range(50)) for _ in range(300)]
    frame = table(spark, enumerate(texts))
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(frame).collect()} == {i: len(x) for i, x in enumerate(ids)}

    codec = bpe_codec.encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for r in bpe_codec.decode_documents(bpe_codec.encode_documents(frame)).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == codec.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]) == texts[r["doc_id"]].encode()
    assert isinstance(codec, tiktoken.Encoding)
    text = "some words, " * 50
    assert [i for s in bpe_codec.stretches(text, 20) for i in codec.encode_ordinary(s)] == codec.encode_ordinary(text)

    pieces = packing.pack_documents(frame, capacity=64, group_size=100).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        joined = b"".join(own["ids"])
        assert np.frombuffer(joined, "<u4").tolist() == ids[doc] + [0]
        assert (own["doc_tokens"] == len(ids[doc]) + 1).all() and [crc32(b) for b in own["ids"]] == own["ids_crc32"].tolist()
    bare = packing.pack_documents(frame, capacity=64, group_size=100, with_ids=False).toPandas()
    key = ["sequence_id", "offset"]
    assert bare.sort_values(key).reset_index(drop=True).equals(pieces.drop(columns="ids").sort_values(key).reset_index(drop=True))
    padding = 0
    for _, own in pieces.sort_values(key).groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        total = int(own["length"].sum())
        assert total <= 64
        padding += 0 if total & (total - 1) == 0 else 64 - total
    assert padding <= 0.05 * pieces["length"].sum()


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 16))
    rows = np.concatenate([centres, centres[:40] + rng.normal(0, 0.05, (40, 16)), centres[0] + rng.normal(0, 0.03, (60, 16))]).astype("float32")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (None, [1.0] * 16)]
    got = {r[0]: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<float>"), block_rows=32).collect()}
    counts = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert counts.sum() >= 0.99 * links.sum() and (counts <= links.sum(1)).all()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (900, 901, 902, 903))
    assert got[350]["component_id"] == 0


def test_licences(spark):
    mit = f"Copyright (c) X\n\n{licenses.TEXT_SENTENCES['mit-grant']}\n\n{licenses.TEXT_SENTENCES['mit-notice']}\n".replace(" of ", "\nof ")
    rows = [(1, mit), (2, "x\nSPDX-License-Identifier: MIT\ny"), (3, "This is licensed under the terms of a friend."), (4, "a. Licensed under CC BY-NC 4.0. b")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: ["CC-BY-NC-4.0"]}


def test_fingerprints_estimate_similarity(spark):
    rows = sorted(dict(random_texts(60)).items())
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(spark, rows), bucket_rows=7).collect()}
    errors = []
    for n, (i, text) in enumerate(rows):
        after, half = rows[(n + 1) % len(rows)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        words = [[t.lower().split().count(w) for w in sorted({*text.lower().split(), *edited.lower().split()})] for t in (text, edited)]
        if words[0]:
            errors.append(got[i]["near_edited"] - np.minimum(*words).sum() / np.maximum(*words).sum())
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12


def test_fingerprints_shuffle_texts_once(spark):
    found = fingerprints.fingerprint_edits(table(spark, sorted(dict(random_texts(60)).items())), bucket_rows=7)
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("REPARTITION_BY_NUM") == 1 + sum("ReusedExchange" in line and "REPARTITION_BY_NUM" in line for line in final.splitlines()) == 2


def test_toxicity_finds_misspelt_insults():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(300)]
    insults = ["blockhead", "numbskull", "nitwitted"]

    def text(toxic):
        own = [rng.choice(words) for _ in range(60)]
        if toxic:
            own[rng.randrange(60)] = rng.choice(insults)
        return " ".join(own)

    labels = [i % 3 == 0 for i in range(1500)]
    model = toxicity.train([text(t) for t in labels], list(map(int, labels)))

    def score(held_out: str) -> float:
        weights = model.word_scores(held_out.split())
        return model.probability(toxicity.worst_window(weights)[1])

    assert np.mean([(score(text(t)) >= 0.3) == t for t in [True, False] * 50]) >= 0.95
    misspelt = [" ".join([*text(False).split()[:-1], w]) for w in ("blokhead", "numbskul", "nitwited")]
    assert all(score(t) >= 0.3 for t in misspelt)


def test_toxicity_training_takes_odd_and_empty_tables(spark, odd, empty):
    labels = spark.createDataFrame([(i, n % 2) for n, (i, _) in enumerate(ODD)] + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    for documents in (odd.union(odd), empty):
        model = toxicity.fit_toxicity(documents, labels)
        assert 0 <= model.probability(0.0) <= 1
    once, twice = (toxicity.fit_toxicity(d, labels) for d in (odd, odd.union(odd)))
    assert (once.weights == twice.weights).all()


HEADERS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """
        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this
           list of conditions and the following disclaimer.

        2. Redistributions in binary form must reproduce the above copyright notice,
           this list of conditions and the following disclaimer in the documentation
           and/or other materials provided with the distribution.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at""",
    "GPL-3.0": """
        This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "GPL-2.0": """
        This program is free software; you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation; either version 2 of the License, or
        (at your option) any later version.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
HEADERS["LGPL-3.0"] = HEADERS["GPL-3.0"].replace("General Public", "Lesser General Public")
HEADERS["LGPL-2.1"] = HEADERS["GPL-2.0"].replace("General Public", "Lesser General Public").replace("version 2", "version 2.1")
HEADERS["AGPL-3.0"] = HEADERS["GPL-3.0"].replace("General Public", "Affero General Public")
HEADERS["BSD-3-Clause"] = HEADERS["BSD-2-Clause"] + """

        3. Neither the name of the copyright holder nor the names of its
           contributors may be used to endorse or promote products derived from
           this software without specific prior written permission."""


def test_licence_headers_as_they_are_wrapped(spark):
    assert all(len(re.split(licenses.SENTENCE_END, s)) == 1 for s in licenses.TEXT_SENTENCES.values())
    assert {licence for licence, ids in licenses.RULES if not ids[0].startswith("notice-")} == set(HEADERS)
    names, rows = list(HEADERS), []
    for n, header in enumerate(HEADERS.values()):
        plain = f"Copyright (C) 2020 X\n{textwrap.dedent(header)}\n\nint x;"
        rows += [(3 * n, plain), (3 * n + 1, textwrap.indent(plain, "# ", lambda line: True)), (3 * n + 2, textwrap.indent(plain, " * ", lambda line: True))]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert got == {i: [names[i // 3]] for i, _ in rows}


def test_line_runs_of_a_row_delivered_a_thousand_times(spark):
    text = "one\ntwo\nthree\nfour\nfive"
    rows = [(1, "zero\n" + text)] + [(2, text + "\nsix")] * 1000 + [(None, text)] * 1000
    stop = Timer(120, spark.sparkContext.cancelAllJobs)
    stop.start()
    try:
        got = Counter(map(tuple, line_dedup.dedup_lines(table(spark, rows)).select("doc_id", "text", "n_removed").collect()))
    finally:
        stop.cancel()
    assert got == {(1, rows[0][1], 0): 1, (2, "six", 5): 1000, (None, "", 5): 1000}


def test_vectors_of_other_lengths_do_not_disturb(spark):
    rng = np.random.default_rng(8)
    data = []
    for length in (16, 9, 1):
        rows = rng.normal(size=(60, length))
        data += [(len(data) + i, r.tolist()) for i, r in enumerate([*rows, *rows])]
    stray = [(900, [float("nan")] * 17), (901, [1.0] * 18)]
    frame = spark.createDataFrame(data + stray, "vec_id bigint, embedding array<float>")
    for block_rows in (32, 1024):
        got = {r[0]: r for r in vectors.near_vectors(frame, block_rows=block_rows).collect()}
        assert all(got[i]["component_id"] == got[i + 60]["component_id"] <= i for start in (0, 120, 240) for i in range(start, start + 60))
        assert all(got[i]["component_id"] >= start for start in (0, 120, 240) for i in range(start, start + 120))
        assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (900, 901))


def test_toxicity_reads_runs_without_spaces_to_their_end(spark):
    run = "".join(random.Random(9).choice("abcdefghijklm") for _ in range(100))
    pieces = toxicity.words_of(f"{run} short {run[:40]}")
    assert pieces[-2:] == ["short", run[:40]] and max(map(len, pieces)) <= 40
    assert {run[i : i + 6] for i in range(95)} <= {p[i : i + 6] for p in pieces[:-2] for i in range(len(p) - 5)}

    rng = random.Random(10)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(100)]

    def text(toxic):
        return "".join([rng.choice(words) for _ in range(12)] + ["numbskull" if toxic else rng.choice(words)])

    labels = [i % 3 == 0 for i in range(900)]
    model = toxicity.train([text(t) for t in labels], list(map(int, labels)))
    held_out = table(spark, [(i, text(i % 2 == 0)) for i in range(60)])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(held_out, model).collect()}
    assert np.mean([(s >= 0.3) == (i % 2 == 0) for i, s in scores.items()]) >= 0.95


def test_cache_keeps_fewer_of_the_long_keys():
    short, long = segments.RecentCache(len, 1000), segments.RecentCache(len, 1000)
    for i in range(5000):
        assert short[f"{i}"] == len(f"{i}") and long[f"{i:06400}"] == 6400
    assert 1000 <= len(short) + len(short.older) <= 2000
    assert len(long) + len(long.older) <= 20
