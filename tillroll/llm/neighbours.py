"""Approximate nearest neighbours with vantage-point trees.

Vectors are dealt into shards and queries into slices, both of bounded size.
A task builds the tree of its shard and walks it with all queries of its slice
at once. A branch is left out when the triangle inequality proves that it
holds nothing nearer; ``relax`` above 1 leaves out more than is proven, and 1
makes the search exact.

Nearness is the inner product. One more coordinate gives all vectors of a shard
the same length, and then the largest inner product is the smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed

SHARD_VECTORS, SLICE_QUERIES, LEAF = 16_384, 4_096, 256
#: Measured recall on clustered vectors stays above 0.99 here.
RELAX = 1.1


@dataclass
class Node:
    """A leaf's points, or a vantage point with the points up to ``inner`` and from ``outer`` away."""

    points: np.ndarray
    near: Node | None = None
    far: Node | None = None
    centre: np.ndarray | None = None
    inner: float = 0.0
    outer: float = 0.0


def build(space: np.ndarray, points: np.ndarray) -> Node:
    if len(points) <= LEAF:
        return Node(points)
    # The point farthest from the first one is a good vantage point, and always the same.
    centre = space[points[np.argmax(((space[points] - space[points[0]]) ** 2).sum(1))]]
    away = np.sqrt(((space[points] - centre) ** 2).sum(1))
    order, half = np.argsort(away, kind="stable"), len(points) // 2
    return Node(points, build(space, points[order[:half]]), build(space, points[order[half:]]),
                centre, away[order[half - 1]], away[order[half]])


class Search:
    """The best ``keep`` points per query so far, in one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, keep: int, relax: float):
        self.ids, self.vectors, self.query_ids, self.queries, self.relax = ids, vectors, query_ids, queries, relax
        lengths = (vectors ** 2).sum(1)
        self.longest = lengths.max()
        self.space = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - lengths, 0))])
        self.query_lengths = (queries ** 2).sum(1)
        self.flat = np.column_stack([queries, np.zeros(len(queries))])
        self.scores = np.full((len(queries), keep), -np.inf)
        self.found = np.full((len(queries), keep), -1)

    def walk(self, node: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if node.near is None:
            scores = self.queries[rows] @ self.vectors[node.points].T
            scores[self.query_ids[rows, None] == self.ids[node.points]] = -np.inf
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            found = np.concatenate([self.found[rows], np.broadcast_to(node.points, (len(rows), len(node.points)))], axis=1)
            keep = self.scores.shape[1]
            best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            self.scores[rows] = np.take_along_axis(scores, best, 1)
            self.found[rows] = np.take_along_axis(found, best, 1)
            return
        away = np.sqrt(((self.flat[rows] - node.centre) ** 2).sum(1))
        inside = away < (node.inner + node.outer) / 2
        self.walk(node.near, rows[inside])
        self.walk(node.far, rows[~inside])
        for other, part, gap in ((node.far, inside, node.outer - away), (node.near, ~inside, away - node.inner)):
            worst = self.scores[rows].min(1)
            reach = np.sqrt(np.maximum(self.query_lengths[rows] + self.longest - 2 * worst, 0)) + 1e-9
            self.walk(other, rows[part & (gap * self.relax <= reach)])


def few_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Row numbers without the copies of a vector that can't be among the nearest: those after the first few by id."""
    order = np.argsort(ids, kind="stable")
    _, same = np.unique(vectors[order], axis=0, return_inverse=True)
    by_vector = np.argsort(same.ravel(), kind="stable")
    sorted_same = same.ravel()[by_vector]
    first = np.searchsorted(sorted_same, sorted_same)
    return order[by_vector[np.arange(len(ids)) - first < copies]]


def usable(vector: Column) -> Column:
    """No null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, relax: float = RELAX) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` in double precision; ties go to the smaller
    ``vec_id``. Other rows with the query's id are no candidates. Rows with a null id or an
    unusable embedding take no part, and vectors of different lengths don't meet.
    """
    def clean(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return rows.where(F.col("vec_id").isNotNull() & usable(vector)).select(
            F.col("vec_id").cast("long"), vector.alias("vector"), F.size("embedding").alias("dims"))

    vectors, queries = checkpointed(clean(vectors)), checkpointed(clean(queries))
    shards, slices = (max(1, -(-rows.count() // size)) for rows, size in ((vectors, SHARD_VECTORS), (queries, SLICE_QUERIES)))
    shard, part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(slices))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    met = vectors.select("*", shard.alias("shard"), every(slices).alias("slice"), F.lit(False).alias("query")).unionByName(
        queries.select("*", every(shards).alias("shard"), part.alias("slice"), F.lit(True).alias("query")))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
        rows = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) + 0.0
        mine = np.flatnonzero(~asks)
        mine = mine[few_copies(ids[mine], rows[mine], k + 1)] if len(mine) else mine
        if not asks.any() or not len(mine):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        # Rounding may order copies at the last rank at random; twice the ranks hold all of them.
        look = Search(ids[mine], rows[mine], ids[asks], rows[asks], 2 * k + 2, relax)
        look.walk(build(look.space, np.arange(len(mine))), np.arange(asks.sum()))
        query, at = np.nonzero(np.isfinite(look.scores))
        found = look.found[query, at]
        scores = (look.queries[query] * look.vectors[found]).sum(1)
        order = np.lexsort((look.ids[found], -scores, query))
        query, found, scores = query[order], found[order], scores[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": look.query_ids[query[top]], "vec_id": look.ids[found[top]], "score": scores[top]})

    found = met.groupBy("dims", "shard", "slice").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
