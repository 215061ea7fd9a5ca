"""Nearest vectors by inner product, through random projections in a kd-tree.

Vectors get one more component that makes all of a shard equally long, so that
the largest inner product becomes the smallest distance. A projection on a few
normally distributed directions multiplies each squared distance by a
chi-square variable. The kd-tree over the projections yields candidates by
growing projected distance, and each is verified on its original vector. The
search stops when a nearer vector would need an improbably long projection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kfoodtext.llm.shared import settled
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``probability``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class ProjectionTree:
    """A kd-tree over the projections of a shard's vectors, kept as its leaves and their boxes."""

    def __init__(self, vectors: np.ndarray, dimensions: int, leaf_size: int, seed: int):
        squares = (vectors**2).sum(axis=1)
        self.longest = squares.max()
        filler = np.sqrt(np.maximum(self.longest - squares, 0))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, dimensions))
        points = np.c_[vectors, filler] @ self.directions
        self.leaves: list[np.ndarray] = []
        todo = [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= leaf_size:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            order = np.argpartition(points[rows, widest], len(rows) // 2)
            todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, the squared projected distance that no vector of the leaf is under."""
        points = (queries @ self.directions[:-1])[:, None, :]
        return (np.maximum(np.maximum(self.low - points, points - self.high), 0) ** 2).sum(axis=2)


def search_shard(vectors: np.ndarray, queries: np.ndarray, k: int, dimensions: int = 8, leaf_size: int = 64,
                 probability: float = 0.95, seed: int = 20) -> np.ndarray:
    """Inner products of each query with the distinct ``vectors`` it verified; minus infinity for the others."""
    tree = ProjectionTree(vectors, dimensions, leaf_size, seed)
    bounds = tree.least_distances(queries)
    order = np.argsort(bounds, axis=1)
    stretch = chi_square_quantile(probability, dimensions)
    squares = (queries**2).sum(axis=1) + tree.longest
    products = np.full((len(queries), len(vectors)), -np.inf)
    best = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for turn in range(len(tree.leaves)):
        leaf_of = order[active, turn]
        distance = np.maximum(squares[active] - 2 * best[active].min(axis=1), 0)  # of the k-th nearest so far
        going_on = ~(bounds[active, leaf_of] > stretch * distance)
        active, leaf_of = active[going_on], leaf_of[going_on]
        for leaf in np.unique(leaf_of):
            asking, rows = active[leaf_of == leaf], tree.leaves[leaf]
            found = queries[asking] @ vectors[rows].T
            products[np.ix_(asking, rows)] = found
            best[asking] = np.partition(np.c_[best[asking], found], -k, axis=1)[:, -k:]
    return products


def _nearest_in_shard(k: int):
    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(stored) and len(asked):
            stored = stored.sort_values("vec_id")
            ids = stored["vec_id"].to_numpy()
            vectors, place = np.unique(np.stack(stored["vector"]).astype(np.float64), axis=0, return_inverse=True)
            by_vector = np.argsort(place, kind="stable")
            owners = np.split(ids[by_vector], np.cumsum(np.bincount(place))[:-1])
            # One more than k, for a query does not count itself.
            products = search_shard(vectors, np.stack(asked["vector"]).astype(np.float64), k + 1)
            nearest = np.argsort(-products, axis=1, kind="stable")[:, : k + 1]
            for row, query_id in enumerate(asked["vec_id"].tolist()):
                at = nearest[row][np.isfinite(products[row, nearest[row]])]
                equal = np.isin(products[row], products[row, at[-1:]]) if len(at) else []  # ties with the last
                at = np.union1d(at, np.flatnonzero(equal)).astype(int)
                found = [owners[i][: k + 1] for i in at]
                score = np.repeat(products[row, at], [len(f) for f in found])
                found = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
                score, found = score[found != query_id], found[found != query_id]
                best = np.lexsort((found, -score))[:k]
                columns["query_id"].append(np.full(len(best), query_id))
                columns["vec_id"].append(found[best])
                columns["score"].append(score[best])
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in columns.items()})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192,
                    block_rows: int = 512) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, itself left out.

    ``vectors`` and ``queries``: ``vec_id, embedding``; other columns are
    ignored. Vectors that are null, zero, or hold a null or non-finite component
    take no part, and only vectors of a query's own length are compared with
    it. Blocks of queries meet shards of vectors, so the work is the number of
    queries times the number of vectors, less what the stopping test saves.
    Output: ``query_id, rank`` (from 1), ``vec_id, score`` (inner product in
    double precision), nearest first, ties to the smaller vec_id; fewer than
    ``k`` rows when there are fewer candidates.
    """
    ship_library_by_value()

    def prepared(rows: DataFrame) -> DataFrame:
        return settled(rows.where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
            F.size("embedding").alias("length"),
        ))

    stored, asked = prepared(vectors), prepared(queries)
    shards, blocks = (-(-df.count() // n) or 1 for df, n in ((stored, shard_rows), (asked, block_rows)))
    key = F.xxhash64("vec_id")
    stored = stored.withColumn("shard", F.pmod(key, F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(key, F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pair = ["length", F.col("shard").cast("long"), F.col("block").cast("long")]
    found = stored.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInPandas(
        _nearest_in_shard(k), "query_id long, vec_id long, score double"
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each row whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
