"""k-means over integer vectors, sparing distances by Ptolemy's inequality.

Four points in Euclidean space obey Ptolemy's inequality. With two fixed pivots
p and s it bounds the distance of a vector v to a centroid c from below:

    d(v, c) >= |d(v, p) d(c, s) - d(v, s) d(c, p)| / d(p, s)

The distances of the vectors to the pivots never change, so they are computed
once and stored with the vectors; each round adds those of a few centroids. A
centroid is measured exactly only where no pair of pivots rules it out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.tables import stored

#: Components stay below this, so that squared distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27
#: Relative error allowed for each bound, far above what rounding can add up to.
ROUNDING = 1e-12
PIVOTS = 4


def squared(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``rows`` to an integer ``point``."""
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances, one row per vector, that no vector can be nearer to each centroid than."""
    bounds = np.zeros((len(to_pivots), len(centroids)))
    from_pivots = np.sqrt([squared(centroids, p) for p in pivots])
    for p, s in combinations(range(len(pivots)), 2):
        gap = np.sqrt(squared(pivots[p:p + 1], pivots[s])[0])
        if gap:
            one, other = np.outer(to_pivots[:, p], from_pivots[s]), np.outer(to_pivots[:, s], from_pivots[p])
            np.maximum(bounds, (np.abs(one - other) - ROUNDING * (one + other)) / gap, out=bounds)
    return bounds * bounds * (1 - ROUNDING)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid (the first of equals) and squared distance of every row, and how many distances that took."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance, measured = squared(rows, centroids[cluster]), len(rows)
    for c, point in enumerate(centroids):
        left = np.flatnonzero((bounds[:, c] <= distance) & (cluster != c))
        found = squared(rows[left], point)
        measured += len(left)
        better = (found < distance[left]) | (found == distance[left]) & (c < cluster[left])
        cluster[left[better]], distance[left[better]] = c, found[better]
    return cluster, distance, measured


def whole_vectors(vectors: DataFrame, dims: int, scale: float, id_col: str, vec_col: str) -> DataFrame:
    """``id`` and ``v``, integers floor(scale * x), of rows with ``dims`` components, none null or non-finite."""
    x = F.col("x")
    finite = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    # NaN is larger than any number in comparisons, so it is not below infinity either.
    scaled = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))))
    fits = F.forall("x", lambda c: F.abs(c) * F.lit(float(scale)) < LARGEST)
    too_large = F.raise_error(F.lit(f"a component times the scale is not below {LARGEST}"))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("x"))
            .where((F.size("x") == dims) & finite)
            .select("id", F.when(fits, scaled).otherwise(too_large).cast("array<long>").alias("v")))


def _each_batch(table: DataFrame, schema: str, body: Callable) -> DataFrame:
    """``body(ids, vectors, distances to the pivots)`` for every Arrow batch, as record batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, near = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in (1, 2))
                yield body(batch.column(0), rows, near)

    return table.mapInArrow(run, schema)


def cluster_vectors(vectors: DataFrame, k: int, *, rounds: int = 10, dims: int = 64, scale: float = 1.0,
                    salt: str = "", id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Vectors become integers, floor(scale * x), so every sum is exact and the
    result does not depend on how the table is split. Centroids start as the
    ``k`` vectors whose ids, after ``salt``, have the smallest SHA-256 (of equal
    ids, the smaller vector first). Each round assigns every vector to the nearest
    centroid, the smaller number of equals, and moves each centroid that has any
    to their floored mean; then all are assigned once more. ``distance`` is squared.

    Rows with a null vector, another number of components, or a component that is
    null, infinite or NaN are left out. A component of 2^27 or more after scaling
    fails the job, since distances would not fit. With fewer than ``k`` vectors
    there are fewer centroids, without any the result is empty. Repeated rows count
    each time. The driver holds ``k`` centroids and their sums, never vectors.
    """
    rows = whole_vectors(vectors, dims, scale, id_col, vec_col)
    rank = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in rows.orderBy(rank, "v").limit(k).collect()], np.int64).reshape(-1, dims)
    # Pivots far apart, each the farthest from those before it.
    pivots = centroids[:1]
    while 0 < len(pivots) < min(PIVOTS, len(centroids)):
        pivots = np.vstack([pivots, centroids[np.min([squared(centroids, p) for p in pivots], axis=0).argmax()]])

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, dims)
            near = np.sqrt([squared(rows, p) for p in pivots]).T
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, near.ravel())],
                                             names=["id", "v", "near"])

    id_type = rows.schema["id"].dataType.simpleString()
    table = stored(rows.mapInArrow(with_pivots, f"id {id_type}, v array<long>, near array<double>"), "vectors")
    for _ in range(rounds):
        def sums(ids: pa.Array, rows: np.ndarray, near: np.ndarray, centroids: np.ndarray = centroids) -> pa.RecordBatch:
            cluster = nearest(rows, near, centroids, pivots)[0]
            order = cluster.argsort()
            present, first = np.unique(cluster[order], return_index=True)
            counted = np.column_stack([rows, np.ones(len(rows), np.int64)])  # the last column counts
            total = np.add.reduceat(counted[order], first)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(present, dims + 1).astype(np.int32)),
                 pa.array(np.tile(np.arange(dims + 1, dtype=np.int32), len(present))), pa.array(total.ravel())],
                names=["cluster", "dim", "total"])

        parts = _each_batch(table, "cluster int, dim int, total long", sums).groupBy("cluster", "dim").agg(F.sum("total"))
        totals = np.zeros((len(centroids), dims + 1), np.int64)
        for c, d, total in parts.collect():
            totals[c, d] = total
        filled, before = totals[:, dims] > 0, centroids
        centroids = before.copy()
        centroids[filled] = totals[filled, :dims] // totals[filled, dims:]
        if (centroids == before).all():  # later rounds would change nothing either
            break

    def assigned(ids: pa.Array, rows: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        cluster, distance, _ = nearest(rows, near, centroids, pivots)
        return pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                          names=["id", "cluster", "distance"])

    found = stored(_each_batch(table, f"id {id_type}, cluster int, distance long", assigned), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = table.sparkSession.createDataFrame(
        [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
