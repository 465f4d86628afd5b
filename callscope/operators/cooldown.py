"""Exact alert cooldown for alert types too large for one task.

A breach fires when it is the first breach at or after the last fired breach plus
the cooldown. Let nxt(b) be the first breach (in time, then request id) at or
after ts(b) + cooldown. The fired breaches of a type are exactly the chain
first, nxt(first), nxt(nxt(first)), ...

1. nxt is found without gathering a type: time is cut into segments one cooldown
   long, so ts(b) + cooldown falls in the segment after b's. A window over each
   (type, segment) finds the next breach after each probe; probes with none in
   their segment take the first breach of the next non-empty segment, found by a
   window over one row per non-empty segment. Both windows see at most one
   segment's rows or one row per segment.
2. Pointer doubling: jump_{2k}(b) = jump_k(jump_k(b)), one join per round over all
   breaches (keys are unique, so nothing is skewed), each round checkpointed. A
   chain has at most one breach per segment, so log2(segments) rounds suffice.
3. Starting from each type's first breach, the set of reached breaches doubles its
   reach each round; the reached set is the chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for the parallel cooldown")
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def next_breach(nodes: DataFrame, cooldown_us: int) -> DataFrame:
    """(alert_type, node, nxt): nxt is the first breach at or after the node's time plus the cooldown."""
    seg = F.floor(F.col("ts_us") / F.lit(cooldown_us)).cast("bigint")
    breaches = nodes.select("alert_type", seg.alias("seg"), "ts_us", F.lit(1).alias("kind"), F.col("node").alias("hit"), F.lit(None).cast("bigint").alias("src"))
    probe_ts = F.col("ts_us") + F.lit(cooldown_us)
    probes = nodes.select(
        "alert_type",
        F.floor(probe_ts / F.lit(cooldown_us)).cast("bigint").alias("seg"),
        probe_ts.alias("ts_us"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("hit"),
        F.col("node").alias("src"),
    )
    # Descending order: the last breach seen so far is the nearest one at or after the row.
    later = Window.partitionBy("alert_type", "seg").orderBy(
        F.col("ts_us").desc(), F.col("kind").desc(), F.col("hit").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_segment = (
        breaches.unionByName(probes)
        .withColumn("_next", F.last("hit", ignorenulls=True).over(later))
        .where(F.col("kind") == 0)
        .select("alert_type", "seg", "src", "_next")
    )
    firsts = nodes.groupBy("alert_type", seg.alias("seg")).agg(
        F.min_by("node", F.struct("ts_us", "node")).alias("first")
    )
    asks = in_segment.where(F.col("_next").isNull()).select("alert_type", "seg").distinct()
    # One row per non-empty segment or asked segment: the first breach of the nearest later segment.
    after = Window.partitionBy("alert_type").orderBy(F.col("seg").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fallback = (
        firsts.select("alert_type", "seg", "first", F.lit(1).alias("kind"))
        .unionByName(asks.select("alert_type", "seg", F.lit(None).cast("bigint").alias("first"), F.lit(0).alias("kind")))
        .withColumn("_after", F.last("first", ignorenulls=True).over(after))
        .where(F.col("kind") == 0)
        .select("alert_type", "seg", "_after")
    )
    resolved = in_segment.join(fallback, ["alert_type", "seg"], "left")
    return resolved.select("alert_type", F.col("src").alias("node"), F.coalesce("_next", "_after").alias("nxt"))


def fired_chain(nodes: DataFrame, cooldown_us: int) -> DataFrame:
    """(alert_type, node) of the breaches that fire. ``nodes`` has alert_type, node (unique per
    type, ordering ties) and ts_us."""
    # A type's chain has at most one breach per segment, and no more than the type has breaches.
    segments = F.floor((F.max("ts_us") - F.min("ts_us")) / F.lit(cooldown_us)) + 2
    longest = nodes.groupBy("alert_type").agg(F.least(segments, F.count("*")).alias("n")).agg(F.max("n")).first()[0]
    if longest is None:
        return nodes.select("alert_type", "node").limit(0)
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    jump = _checkpointed(next_breach(nodes, cooldown_us))
    jumps = [jump]
    for _ in range(rounds - 1):
        a = jump.alias("a")
        b = jump.select("alert_type", F.col("node").alias("_mid"), F.col("nxt").alias("_far"))
        jump = _checkpointed(
            a.join(b, (F.col("a.alert_type") == b.alert_type) & (F.col("a.nxt") == F.col("_mid")), "left").select(
                F.col("a.alert_type").alias("alert_type"), F.col("a.node").alias("node"), F.col("_far").alias("nxt")
            )
        )
        jumps.append(jump)
    reached = nodes.groupBy("alert_type").agg(F.min_by("node", F.struct("ts_us", "node")).alias("node"))
    for jump in jumps:
        step = reached.join(jump, ["alert_type", "node"]).where(F.col("nxt").isNotNull())
        reached = _checkpointed(
            reached.unionByName(step.select("alert_type", F.col("nxt").alias("node"))).distinct()
        )
    return reached
