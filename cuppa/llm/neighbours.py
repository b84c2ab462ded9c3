"""Nearest neighbours by inner product with collision-counting hashing.

A hash function is one random projection, kept as a sorted array of the
projected vectors. Around a query, each array has a window; a vector collides
with the query in every array where it lies inside. The windows grow together
(virtual rehashing: one index serves every radius) until enough vectors reach
the collision threshold, and only those are compared exactly.

The stated queries are compared with all vectors in blocks: a task holds one block
of vectors, indexes it and answers one group of queries on it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuppa.llm.shared import staged

_SCHEMA = "query_id long, vec_id long, score double"


def _direction(vector: np.ndarray) -> np.ndarray:
    """The vector with length one."""
    scaled = vector / np.abs(vector).max()
    return scaled / math.sqrt(scaled @ scaled)


class CollisionIndex:
    """Sorted projections of one block of vectors.

    ``share`` is the share of the block that is compared exactly for a query, and
    ``least`` the number of vectors; ``threshold`` is the share of projections in
    which a vector has to collide. Windows grow by the factor ``growth``.
    """

    def __init__(self, vectors: np.ndarray, projections: int = 64, threshold: float = 0.8, share: float = 0.25,
                 least: int = 1_000, growth: float = 1.08, seed: int = 7) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float64)
        scaled = self.vectors / np.abs(self.vectors).max()  # squares of very large or small numbers leave the range
        squares = np.square(scaled).sum(axis=1)
        self._longest = math.sqrt(squares.max())
        # One more coordinate gives all vectors the same length; the nearest is then the one of largest inner product.
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        axes = np.random.Generator(np.random.PCG64(seed)).standard_normal((self.vectors.shape[1] + 1, projections))
        self._axes = axes[:-1]
        hashed = scaled @ self._axes + rest[:, None] * axes[-1]
        self._order = np.argsort(hashed, axis=0, kind="stable").T.copy()
        self._sorted = np.sort(hashed, axis=0, kind="stable").T.copy()
        self._needed = math.ceil(threshold * projections)
        self._enough, self._growth = max(least, math.ceil(share * len(self.vectors))), growth
        self._rough = (scaled / self._longest).astype(np.float32)
        self._width = 0.1 * self._longest
        # Windows that are too narrow for a few vectors of the block are too narrow for nearly all queries.
        self._width = min(self._search(v, 1)[1] for v in self.vectors[:: max(1, len(self.vectors) // 5)]) / growth

    def _collisions(self, at: np.ndarray, width: float) -> np.ndarray:
        """In how many arrays each vector lies in the window; of wide windows, the outside is counted."""
        bounds = [np.searchsorted(row, (x - width, x + width)) for row, x in zip(self._sorted, at)]
        size = len(self.vectors)
        if sum(right - left for left, right in bounds) < size * len(at) / 2:
            inside = [row[left:right] for row, (left, right) in zip(self._order, bounds)]
            return np.bincount(np.concatenate(inside), minlength=size)
        outside = [part for row, (left, right) in zip(self._order, bounds) for part in (row[:left], row[right:])]
        return len(at) - np.bincount(np.concatenate(outside), minlength=size)

    def _search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, float]:
        enough = min(len(self.vectors), k + self._enough)
        at = (_direction(query) * self._longest) @ self._axes
        width = self._width
        while True:
            found = np.flatnonzero(self._collisions(at, width) >= self._needed)
            if found.size >= enough:
                return found, width
            width *= self._growth

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Vectors that collide often enough with ``query``: as many as the index compares, if there are."""
        return self._search(query, k)[0]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the k best candidates and of all that tie with the last of them."""
        found = self.candidates(query, k)
        if found.size > k:  # single precision tells which cannot be among the k best
            rough = self._rough[found] @ _direction(query).astype(np.float32)
            found = found[rough >= np.partition(rough, -k)[-k] - 1e-4]
        scores = (self.vectors[found] * query).sum(axis=1)
        if found.size > k:
            keep = scores >= np.partition(scores, -k)[-k]
            found, scores = found[keep], scores[keep]
        return found, scores


def _usable(vector: Column) -> Column:
    """Vectors with a direction: neither null, empty, zero, nor with null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, query_every: int = 20, k: int = 20, block_rows: int = 50_000,
                       group_queries: int = 1_000) -> DataFrame:
    """The ``k`` nearest found for every vector whose id is divisible by ``query_every``.

    Takes ``vec_id`` and ``embedding`` and returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller vec_id, and a query never finds its own id. Null, empty and zero
    vectors and those with null or non-finite components take no part. Vectors
    are compared with those of equal length only. Fewer candidates give fewer
    rows; an empty table gives an empty result.

    Of equal vectors only the k + 1 with the smallest ids can be among the
    nearest, so the index holds no more of them, however many there are.
    """
    vector = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    clean = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    clean = staged(clean.withColumn("size", F.size("vector")), "vectors")
    same = Window.partitionBy("vector").orderBy("vec_id")
    base = clean.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    queries = clean.where(F.col("vec_id") % query_every == 0)
    blocks, groups = 1 + clean.count() // block_rows, 1 + queries.count() // group_queries
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = base.select("size", number(blocks).alias("block"), spread(groups).alias("part"), "vec_id", "vector")
    right = queries.select("size", spread(blocks).alias("block"), number(groups).alias("part"), "vec_id", "vector")

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if held.num_rows and asked.num_rows:
            held = held.sort_by("vec_id")
            ids, index = held["vec_id"].to_numpy(), CollisionIndex(_matrix(held["vector"]))
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"])):
                at, scores = index.nearest(query, k + 1)
                best = [i for i in np.lexsort((ids[at], -scores)) if ids[at[i]] != query_id][:k]
                for column, values in zip(found, (np.full(len(best), query_id), ids[at[best]], scores[best])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in found], ["query_id", "vec_id", "score"])

    keys = ["size", "block", "part"]
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, _SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
