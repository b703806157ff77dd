"""Nearest neighbours by inner product with a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random
projection.  Directions and medians come from a bounded sample, so the trees are
small; all vectors are then sorted into the leaves of all trees.  A query keeps
one priority queue for the whole forest, ordered by how far it lies on the other
side of the cuts, and takes leaves from it until it has a given share of them.
The vectors in these leaves are scored exactly.

Leaves and queries meet in blocks of bounded size.  Each block passes on only
its best rows, so a leaf that fills up is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one block.
BLOCK = 8192

#: Vectors that the trees are fitted on.
SAMPLE = 20_000


class Forest:
    """Trees over the unit sphere, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, trees: int = 4, levels: int = 5, seed: int = 0):
        rng, width = np.random.default_rng(seed), sample.shape[1]
        self.trees, self.levels = trees, levels
        self.directions, self.cuts, self.sizes = [], [], []
        for _ in range(trees):
            directions = rng.standard_normal((width, levels))
            directions /= np.linalg.norm(directions, axis=0)
            at, leaf, cuts = sample @ directions, np.zeros(len(sample), dtype=np.int64), []
            for level in range(levels):
                inside = [at[leaf == node, level] for node in range(1 << level)]
                cuts.append(np.array([np.median(x) if x.size else 0.0 for x in inside]))
                leaf = 2 * leaf + (at[:, level] > cuts[-1][leaf])
            self.directions.append(directions)
            self.cuts.append(cuts)
            self.sizes.append(np.bincount(leaf, minlength=1 << levels).tolist())

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree, numbered over the forest."""
        found = np.empty((len(vectors), self.trees), dtype=np.int64)
        for tree in range(self.trees):
            at, leaf = vectors @ self.directions[tree], np.zeros(len(vectors), dtype=np.int64)
            for level in range(self.levels):
                leaf = 2 * leaf + (at[:, level] > self.cuts[tree][level][leaf])
            found[:, tree] = leaf + (tree << self.levels)
        return found

    def search(self, query: np.ndarray, share: float, least: int) -> list[int]:
        """The nearest leaves of the forest, nearest first, up to ``share`` of all.

        More are taken until those of one tree hold ``least`` vectors of the sample.
        """
        at = [(query @ d).tolist() for d in self.directions]
        queue, found = [(0.0, tree, 0, 0) for tree in range(self.trees)], []
        wanted, held = int(np.ceil(share * (self.trees << self.levels))), [0] * self.trees
        while queue and (len(found) < wanted or max(held) < least):
            far, tree, level, node = heapq.heappop(queue)
            while level < self.levels:
                margin = at[tree][level] - self.cuts[tree][level][node]
                near = 2 * node + (margin > 0)
                level += 1
                heapq.heappush(queue, (far + margin * margin, tree, level, near ^ 1))
                node = near
            found.append(int(node) + (tree << self.levels))
            held[tree] += self.sizes[tree][node]
        return found


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 4,
    levels: int = 5,
    share: float = 0.4,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Both have ``vec_id`` and ``embedding``, arrays of one length.  Returns
    ``query_id, rank, vec_id, score``: the largest inner products, ties to the
    smaller id, never the query's own id.  Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do those without an id.  If no more than ``k`` others
    exist, every leaf is searched and all are returned.  More ``share`` of the
    leaves costs time and finds more of the true neighbours.
    """
    spark = vectors.sparkSession
    fit = F.col("vec_id").isNotNull() & _usable(F.col("embedding"))
    usable, asked = (rows.where(fit).select("vec_id", "embedding") for rows in (vectors, queries))
    total, many = usable.count(), asked.count()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {kind}, rank int, vec_id {kind}, score double"
    if not total or not many:
        return spark.createDataFrame([], schema)
    # The sample is the rows with the smallest hashes, at most SAMPLE of them in expectation.
    part = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / total)))
    sample = _vectors((part if part.limit(1).count() else usable.limit(1)).select("embedding").toArrow()["embedding"].combine_chunks())
    forest = spark.sparkContext.broadcast(Forest(sample, trees, levels, seed))
    # Of equal vectors only the smallest ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = usable.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n")

    def sort(choose):
        def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves = choose(_vectors(batch.column("embedding")))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], names=[*batch.schema.names, "_leaves"]
                    )

        return task

    def blocks(rows: DataFrame, own: str, own_size: int, other: str, other_size: int) -> DataFrame:
        """Deal rows to the blocks of their leaves, once for each block of the other side."""
        return rows.select(
            "vec_id", "embedding", F.explode("_leaves").alias("leaf"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_size)).cast("long").alias(own),
        ).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_size - 1).cast("long"))))

    typed = f"vec_id {kind}, embedding {vectors.schema['embedding'].dataType.simpleString()}, _leaves array<long>"
    rows = index.mapInArrow(sort(lambda v: forest.value.leaves(v).tolist()), typed)
    asks = asked.mapInArrow(sort(lambda v: [forest.value.search(q, share, k + 1) for q in v]), typed)
    a, b = (total >> levels) // BLOCK + 1, int(many * share) // BLOCK + 1
    keys = ["leaf", "_a", "_b"]

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if left.num_rows and right.num_rows:
            ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            stored, wanted = (_vectors(t["embedding"].combine_chunks()) for t in (left, right))
            # Rounding may reorder copies of a vector: take enough rows to hold them all.
            top = min(2 * k + 2, len(ids))
            for start in range(0, len(own), 512):
                part = wanted[start : start + 512]
                best = np.argpartition(part @ stored.T, len(ids) - top, axis=1)[:, len(ids) - top :]
                exact = np.einsum("qd,qkd->qk", part, stored[best])
                order = np.lexsort((ids[best], -exact), axis=1)[:, : k + 1]
                best, exact = np.take_along_axis(best, order, 1), np.take_along_axis(exact, order, 1)
                asker = np.repeat(own[start : start + 512], best.shape[1])
                other = ids[best.ravel()]
                for column, values in zip(found, (asker, other, exact.ravel())):
                    column.append(values[asker != other])
        columns = [np.concatenate(c) if c else np.empty(0) for c in found]
        return pa.table(
            [pa.array(columns[0]).cast(left.schema.field("vec_id").type), pa.array(columns[1]).cast(left.schema.field("vec_id").type), pa.array(columns[2], pa.float64())],
            names=["query_id", "vec_id", "score"],
        )

    found = (
        blocks(rows, "_a", a, "_b", b).groupBy(*keys)
        .cogroup(blocks(asks, "_b", b, "_a", a).groupBy(*keys))
        .applyInArrow(score, f"query_id {kind}, vec_id {kind}, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A neighbour can be found once in every tree.
    first = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k * trees)
    ranked = first.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
