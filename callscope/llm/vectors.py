"""Near-duplicate vectors through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; the pairs of codewords form
a grid of cells. A vector lives in its nearest cell and visits the next nearest ones
in order of distance, up to a number that reaches the target recall on vectors just
similar enough. Every pair that meets in a cell is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.components import connected_components
from callscope.sources.shared import checkpointed

VISIT = "id bigint, length int, home int, cell int, lives boolean, visits array<int>, vector array<float>"


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means; an empty codeword moves to a random point."""
    codes = points[rng.choice(len(points), size)]
    for _ in range(rounds):
        nearest = _distances(points, codes).argmin(1)
        for c in range(size):
            own = points[nearest == c]
            codes[c] = own.mean(0) if len(own) else points[rng.integers(len(points))]
    return codes


def _nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[int]:
    """Cells by rising sum of their halves' distances: both codebooks are walked in sorted order at once."""
    rows, columns, size = first.argsort(), second.argsort(), len(first)
    waiting, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while waiting and len(cells) < count:
        _, i, j = heappop(waiting)
        cells.append(int(rows[i]) * size + int(columns[j]))
        if j == 0 and i + 1 < size:
            heappush(waiting, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        if j + 1 < size:
            heappush(waiting, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
    return cells


class MultiIndex:
    """Two codebooks and the number of cells to visit, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.codes = [_codebook(part.copy(), size, rng) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.count = size * size
        probes = sample[rng.choice(len(sample), min(len(sample), 2000), replace=False)]
        aside = rng.normal(size=probes.shape)
        aside -= (aside * probes).sum(1)[:, None] * probes
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partners = cosine * probes + math.sqrt(1 - cosine**2) * aside
        ranks = [own.index(other[0]) for own, other in zip(self.cells(probes), self.cells(partners, 1))]
        self.count = int(np.quantile(ranks, recall)) + 1

    def cells(self, vectors: np.ndarray, count: int | None = None) -> list[list[int]]:
        first, second = _distances(vectors[:, : self.half], self.codes[0]), _distances(vectors[:, self.half :], self.codes[1])
        return [_nearest_cells(a, b, count or self.count) for a, b in zip(first, second)]


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(float)
    return stacked / np.linalg.norm(stacked, axis=1)[:, None]


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the vectors that live in a cell and those that visit it: their number and a root per vector.

    A pair that also meets in the other vector's cell is left to the cell where the
    vector with the smaller id is the visitor.
    """
    here, guests = rows[rows["lives"]], rows[~rows["lives"]]
    if not len(here) or not len(guests):
        return pd.DataFrame({"id": [], "root": [], "n": []})
    a, b = guests["id"].to_numpy(), here["id"].to_numpy()
    linked = (_unit(guests["vector"]) @ _unit(here["vector"]).T >= cosine) & (a[:, None] != b)
    i, j = np.nonzero(linked)
    visits, home = np.stack(here["visits"].to_numpy()), guests["home"].to_numpy()
    twice = np.concatenate([(visits[j[k : k + 65536]] == home[i[k : k + 65536], None]).any(1) for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    keep = ~twice | (a[i] < b[j])
    i, j = i[keep], j[keep]
    ids, at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
    left, right, root = at[: len(i)], at[len(i) :], np.arange(len(ids))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == root).all():
            break
        root = new
    return pd.DataFrame({"id": ids, "root": ids[root], "n": np.bincount(at, minlength=len(ids))})


def near_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 20_000,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: ``id_col``, ``n_links`` (vectors at ``cosine`` or more) and ``component_id``.

    ``component_id`` is the smallest id reachable over links. Vectors are compared with
    those of the same length, and each length has an index of its own. Its codebooks are
    fitted on the driver from at most ``sample_rows`` vectors, picked by a hash of the id;
    all vectors are indexed. A length with at most ``block_rows`` vectors is one cell. ``recall`` is the share of pairs at exactly ``cosine`` that the
    visits must reach; closer pairs are found more often. A crowded cell is verified in
    blocks of about ``block_rows`` residents by as many visitors.

    Vectors that are NULL, empty, zero, or that hold NULL or non-finite numbers link with
    nothing, and neither do rows with a NULL id.
    Rows with the same id are one vector and do not link with each other. An empty table
    gives an empty result. Other columns are ignored.
    """
    given = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    usable = given.where(F.col("id").isNotNull() & finite & nonzero).withColumn("length", F.size("vector"))
    counts = {r["length"]: r["count"] for r in usable.groupBy("length").count().collect()}
    ids = given.select("id")
    if max(counts.values(), default=0) < 2:
        return ids.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))

    def fitted(length: int) -> MultiIndex:
        own = usable.where(F.col("length") == length).orderBy(F.xxhash64("id"), "id")
        size = min(256, max(4, round(math.sqrt(counts[length] / 200))))
        return MultiIndex(_unit(own.limit(sample_rows).select("vector").toPandas()["vector"]), size, cosine, recall)

    indexes = embeddings.sparkSession.sparkContext.broadcast({n: fitted(n) for n, count in counts.items() if count > block_rows})

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, alike in rows.groupby("length"):
                index = indexes.value.get(length)
                for start in range(0, len(alike), 2048):
                    part = alike.iloc[start : start + 2048]
                    cells = index.cells(_unit(part["vector"])) if index else [[0]] * len(part)
                    part = part.assign(home=[c[0] for c in cells], visits=cells)
                    yield part.assign(cell=part["home"], lives=True)
                    yield part.assign(cell=cells, lives=False).explode("cell").astype({"cell": "int32"})

    visits = usable.mapInPandas(visiting, VISIT)
    sizes = visits.groupBy("length", "cell").agg(F.count_if("lives").alias("living"), F.count_if(~F.col("lives")).alias("guests"))
    parts = sizes.where("living > 0").select(
        "length", "cell", *[F.ceil(F.col(c) / block_rows).cast("int").alias(c) for c in ("living", "guests")]
    )
    own = F.pmod(F.xxhash64("id"), F.when(F.col("lives"), F.col("living")).otherwise(F.col("guests"))).cast("int")
    across = F.explode(F.sequence(F.lit(0), F.when(F.col("lives"), F.col("guests")).otherwise(F.col("living")) - 1))
    blocks = (
        visits.join(parts, ["length", "cell"])
        .select("*", own.alias("own"), across.alias("other"))
        .withColumn("block", F.when(F.col("lives"), F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other"))))
    )
    found = checkpointed(
        blocks.groupBy("length", "cell", "block").applyInPandas(lambda rows: _links(rows, cosine), "id bigint, root bigint, n bigint")
    )
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    return (
        ids.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
