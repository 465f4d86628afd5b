"""Hard negatives for contrastive training: close vectors of another class, but not too close.

Every anchor has a few positives, its closest rows of the same label. A negative
suits a positive if its score lies within a band of that positive's score, so the
bands of one anchor overlap. Their upper limits cut the scores into disjoint slots.
Each block of rows keeps its best few per slot, blocks are combined by keeping the
best few again, and merging the slots from the lowest up gives, at every limit, the
best rows below it: the answer of every band from one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.shared import checkpointed

ANCHORS_AT_ONCE = 128


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: each component times ``scale``, rounded down."""
    return np.floor(np.stack(vectors.to_numpy()).astype(float) * scale)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles while all partial sums fit them, else in 64-bit integers."""
    largest = np.abs(anchors).max() * np.abs(rows).max() * rows.shape[1]
    if largest < 2**53:
        return (anchors @ rows.T).astype("int64")
    return anchors.astype("int64") @ rows.astype("int64").T


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (anchor, row) of each anchor's ``count`` highest allowed scores; rows come in the order that breaks ties."""
    least = np.iinfo("int64").min
    masked = np.where(allowed, scores, least)
    if masked.shape[1] > count:
        bar = np.partition(masked, -count, axis=1)[:, -count]
        allowed = allowed & (masked >= bar[:, None])
    anchor, row = np.nonzero(allowed)
    order = np.lexsort((row, -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < count], row[place < count]


def _one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows in id order. Of rows that share an id, the one with the smallest label and vector counts."""
    if not rows["id"].is_unique:
        rows = rows.assign(text=[tuple(v) for v in rows["vector"]]).sort_values(["id", "label", "text"])
        rows = rows.drop_duplicates("id")
    return rows.sort_values("id")


def _frame(found: list[tuple[np.ndarray, ...]], *names: str) -> pd.DataFrame:
    """One table of the columns found part by part."""
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * len(names)
    return pd.DataFrame({name: pd.Series(values, dtype=values.dtype) for name, values in zip(names, columns)})


def _in_blocks(
    anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """``work`` on every block of anchors with every block of rows; all copies of an id are in one block."""

    def placed(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        # New names for the columns, as both sides may come from one table.
        return table.toDF(*table.columns).withColumns(
            {names[0]: F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), names[1]: F.explode(F.sequence(F.lit(0), F.lit(other - 1)))}
        )

    left = placed(anchors, *sizes, ("anchor_block", "row_block"))
    right = placed(rows, *sizes[::-1], ("row_block", "anchor_block"))
    keys = ["length", "anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, r: work(_one_per_id(a), _one_per_id(r)), schema
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The best ``negatives`` rows for each anchor and each of its ``positives`` closest rows of the same label.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    of two such vectors. Higher scores come first, ties by smaller id. A row of another
    label suits a positive if its score is within ``band`` percent of the positive's.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, or with NULL or non-finite components, take no
    part. Vectors are compared with those of the same length. Rows that share an id count
    once (smallest label, then smallest vector). An anchor without positives, and a
    positive without suitable rows, give no rows; neither does an empty table. Other
    columns are ignored. Scores must fit 64-bit integers.
    """
    given = embeddings.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    rows = rows.withColumn("length", F.size("vector"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    counted = given.agg(F.count_if("is_anchor"), F.count("*")).first()
    sizes = tuple(max(1, -(-n // block_rows)) for n in counted)
    id_type = embeddings.schema[id_col].dataType.simpleString()

    def closest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best rows of the same label in this block."""
        found = []
        if len(anchors) and len(rows):
            ids, labels, matrix = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], scale)
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = anchors.iloc[start : start + ANCHORS_AT_ONCE]
                own = part["id"].to_numpy()
                scores = _scores(_matrix(part["vector"], scale), matrix)
                alike = (part["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids)
                a, r = _best(scores, alike, positives)
                found.append((own[a], ids[r], scores[a, r]))
        return _frame(found, "anchor_id", "other_id", "score")

    def ranked(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id"))

    near = _in_blocks(anchors, rows, sizes, closest, f"anchor_id {id_type}, other_id {id_type}, score bigint")
    near = checkpointed(near.withColumn("place", ranked("anchor_id")).where(F.col("place") <= positives))
    # A negative positive score has an empty band.
    banded = near.where("score >= 0").select(
        "anchor_id",
        F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.expr(f"(score * {band[0]} + 99) div 100").alias("least"),
        F.expr(f"score * {band[1]} div 100").alias("most"),
    )
    limits = banded.groupBy("anchor_id").agg(
        F.sort_array(F.collect_set("most"), asc=False).alias("limits"), F.min("least").alias("least")
    )

    def best_per_slot(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best rows of another label in this block, per slot between two upper limits."""
        found = []
        if len(anchors) and len(rows):
            ids, labels, matrix = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], scale)
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = anchors.iloc[start : start + ANCHORS_AT_ONCE]
                own, least = part["id"].to_numpy(), part["least"].to_numpy()[:, None]
                scores = _scores(_matrix(part["vector"], scale), matrix)
                free = (part["label"].to_numpy()[:, None] != labels) & (scores >= least)
                # Slot s lies between limit s and the next lower one; slots that an anchor lacks are empty.
                bounds = np.array([[*row, *[-1] * (positives + 1 - len(row))] for row in part["limits"]], "int64")
                for slot in range(positives):
                    within = free & (scores <= bounds[:, slot, None]) & (scores > bounds[:, slot + 1, None])
                    a, r = _best(scores, within, negatives)
                    found.append((own[a], np.full(len(a), slot), ids[r], scores[a, r]))
        return _frame(found, "anchor_id", "slot", "other_id", "score")

    limited = anchors.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    slots = _in_blocks(limited, rows, sizes, best_per_slot, f"anchor_id {id_type}, slot int, other_id {id_type}, score bigint")
    slots = slots.withColumn("place", ranked("anchor_id", "slot")).where(F.col("place") <= negatives)

    # From the lowest slot up: the best rows of a slot and all below it, best first.
    entry = F.struct((-F.col("score")).alias("minus"), F.col("other_id").alias("negative_id"))
    merged = slots.groupBy("anchor_id").agg(
        *[F.collect_list(F.when(F.col("slot") == s, entry)).alias(f"slot_{s}") for s in range(positives)]
    )
    for s in reversed(range(positives)):
        below = [f"slot_{s + 1}"] if s + 1 < positives else []
        merged = merged.withColumn(f"slot_{s}", F.slice(F.array_sort(F.concat(f"slot_{s}", *below)), 1, negatives))
    suffixes = merged.select("anchor_id", F.array(*[f"slot_{s}" for s in range(positives)]).alias("best"))
    answers = banded.join(limits.select("anchor_id", "limits"), "anchor_id").join(suffixes, "anchor_id")
    own = F.expr("best[cast(array_position(limits, most) - 1 AS int)]")
    suited = F.filter(own, lambda e: -e["minus"] >= F.col("least"))
    return answers.select("anchor_id", "positive_id", "positive_score", F.posexplode(suited).alias("at", "entry")).select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        "entry.negative_id",
        "positive_score",
        (-F.col("entry.minus")).alias("negative_score"),
    )
