"""K-means that skips distances with Ptolemy's inequality.

The distances of every vector to a few fixed pivots are computed once and kept with it.  For a vector x, a centroid
c and two pivots p and s, d(x, c) is at least |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).  A centroid whose
bound lies above the best distance found so far cannot be the nearest; all others are checked exactly.  Vectors,
centroids and distances are integers, so every run gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import map_batches, staged
from .vectors import fixed_point

ROUNDING = 1e-12
"""Share by which a bound is lowered, far above the rounding errors of its few operations."""


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def squared(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    away = x - point
    return np.einsum("ij,ij->i", away, away)


def lower_bounds(to_pivots: np.ndarray, centroid: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances that no vector can be nearer to the centroid than, from the vectors' distances to the pivots."""
    its = np.sqrt(squared(pivots, centroid).astype(float))
    best = np.zeros(len(to_pivots))
    for p, s in combinations(range(len(pivots)), 2):
        if apart := float(squared(pivots[p:p + 1], pivots[s])[0]) ** 0.5:
            a, b = to_pivots[:, p] * its[s], to_pivots[:, s] * its[p]
            np.maximum(best, (np.abs(a - b) - (a + b) * ROUNDING) / apart, out=best)
    return best


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of every vector (the first of equally near ones), its squared distance, and how many distances were computed."""
    bounds = np.stack([lower_bounds(to_pivots, c, pivots) for c in centroids], axis=1)
    cluster = bounds.argmin(axis=1)
    distance, checked = squared(x, centroids[cluster]), len(x)
    first = cluster.copy()
    for k, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, k] <= np.sqrt(distance.astype(float)) * (1 + ROUNDING)) & (first != k))
        exact = squared(x[near], centroid)
        nearer = (exact < distance[near]) | ((exact == distance[near]) & (k < cluster[near]))
        cluster[near[nearer]], distance[near[nearer]] = k, exact[nearer]
        checked += len(near)
    return cluster, distance, checked


def _moved(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of each cluster; empty clusters stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in (b for b in batches if b.num_rows):
            x = _matrix(batch.column("x"), batch.num_rows)
            cluster, _, _ = nearest(x, _matrix(batch.column("to_pivots"), batch.num_rows), centroids, pivots)
            for k in range(len(centroids)):
                mine = x[cluster == k]
                sums[k] += mine.sum(axis=0)
                counts[k] += len(mine)
        at = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()), pa.array(counts[at // sums.shape[1]])], ["at", "total", "n"])

    totals = rows.select("x", "to_pivots").mapInArrow(add, "at long, total long, n long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    moved = centroids.copy()
    for r in totals:
        if r.n:
            moved.flat[r.at] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int | None = 64, seed: int = 3,
                    key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Cluster embeddings around centroids that start from the vectors whose hashed key is smallest.

    Other columns are ignored.  Vectors that are null, hold null or non-finite entries or have not `dims` components
    are left out (None: not the most common number).  Repeated rows each count.  A row without key is clustered, but
    starts a centroid only when there are too few others; fewer vectors than clusters start fewer centroids.  An empty
    table gives no rows.

    One row per vector: the key, `cluster`, `distance` (squared, of the fixed-point vector), `cluster_inertia` and
    `inertia` (its sum over the cluster and over all), `centroid_sha256` (of the centroid's components, comma-joined).
    """
    fixed = staged(fixed_point(vectors, key, column, dims=dims), "points")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    starts = fixed.sort(hashed.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    schema = f"{key} long, cluster int, distance long"
    if not starts:
        return vectors.sparkSession.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = pivots = np.array([r.x for r in starts], np.int64)

    def measure(batch: pa.RecordBatch) -> dict:
        x = _matrix(batch.column("x"), batch.num_rows)
        away = np.sqrt(np.stack([squared(x, p) for p in pivots], axis=1).astype(float))
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(pivots)
        return {key: batch.column(key), "x": batch.column("x"), "to_pivots": pa.ListArray.from_arrays(ends, away.ravel())}

    rows = staged(map_batches(fixed, measure, f"{key} long, x array<long>, to_pivots array<double>"), "pivoted")
    for _ in range(rounds):
        moved = _moved(rows, centroids, pivots)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def assign(batch: pa.RecordBatch) -> dict:
        cluster, distance, _ = nearest(_matrix(batch.column("x"), batch.num_rows), _matrix(batch.column("to_pivots"), batch.num_rows), centroids, pivots)
        return {key: batch.column(key), "cluster": pa.array(cluster), "distance": pa.array(distance)}

    assigned = staged(map_batches(rows, assign, schema), "clusters")
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for c in centroids])
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    own = F.array(*[F.lit(inertia.get(k, 0)).cast("long") for k in range(len(centroids))])
    return assigned.select("*", own[F.col("cluster")].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                           digests[F.col("cluster")].alias("centroid_sha256"))
