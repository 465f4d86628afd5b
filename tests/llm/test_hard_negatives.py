"""Hard negatives against a search that looks at every pair. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, length string, anchor_id string"


def by_brute_force(rows, positives=3, negatives=4, low=30, high=90):
    usable = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows if i is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    found = set()
    for a, anchor, label in usable:
        if a % 5:
            continue
        scored = sorted((-int(v @ anchor), i, other) for i, v, other in usable if len(v) == len(anchor) and i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            suited = [(n, i) for n, i, other in scored if other != label and low * -p <= 100 * -n <= high * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(suited[:negatives], 1)}
    return found


def vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(3, 6))
    made = [(i, np.round(centres[i % 3] + rng.normal(scale=0.8, size=6), 1).tolist(), int(rng.integers(3))) for i in range(count)]
    ties = [(1000 + i, made[7][1], made[i][2]) for i in range(20)]
    odd = [(2000, None, 1), (2005, [], 1), (2010, [float("nan")] * 6, 1), (2015, [None] * 6, 1), (2020, [1.0] * 6, None), (None, [1.0] * 6, 1),
           (2025, [1.0, 2.0], 0), (2030, [1.0, 1.0], 0), (2031, [1.0, 1.2], 1), (2035, [0.0] * 6, 1)]
    return made + ties + odd


@pytest.mark.parametrize("block_rows", [16_384, 40])
def test_equals_brute_force(spark, block_rows):
    rows = vectors(150)
    table = spark.createDataFrame([(*r, "x", "x") for r in rows + rows[:30]], SCHEMA)  # some rows come twice
    mined = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4, block_rows=block_rows)
    got = [tuple(r) for r in mined.collect()]
    assert len(got) == len(set(got)) and set(got) == by_brute_force(rows)


def test_nothing_to_mine(spark):
    is_anchor = F.col("vec_id") % 5 == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), is_anchor).collect() == []
    alone = spark.createDataFrame([(5, [1.0, 2.0], 1, "", "")], SCHEMA)
    assert mine_hard_negatives(alone, is_anchor).collect() == []
