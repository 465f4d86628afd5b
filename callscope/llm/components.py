"""Connected components of a link table, computed by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.sources.shared import checkpointed


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has two columns of one orderable type, a row for each undirected
    link; repeats and links of a node to itself are allowed. Nodes without a link
    to another node are left out. Links with a NULL end are ignored.

    Every round hangs each node's larger neighbours, then the smaller ones, onto
    its smallest neighbour. Rounds grow with the logarithm of a component's size;
    minima are combined before the shuffle, so a node with very many links is no
    burden to one task. Each round's links are kept in the shared checkpoint
    folder, never on the driver, and are joined by merging: a table small enough for a
    broadcast would pass through the driver in every round.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns)
    edges = checkpointed(
        links.where(left != right).select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct()
    )
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.where("v > u").join(low.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low.hint("merge"), "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = checkpointed(smaller.union(low).distinct())
        before, state = state, _signature(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
