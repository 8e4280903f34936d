"""Exact k-means on whole numbers with a filter on rotated coordinates.

Vectors are rotated onto the principal axes of the table. For each, the leading
coordinates and the length of the rest are stored. The distance between leading
coordinates and the difference of the rests bound the distance to a centroid from
below. Only centroids whose bound reaches the best distance are compared in full,
in whole numbers, so the filter never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import matrix, saved

LEADING = 16


class Rotation:
    """Leading principal axes of vectors with the given mean and covariance."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray, leading: int = LEADING):
        self.mean, self.axes = mean, np.linalg.eigh(covariance)[1][:, ::-1][:, :leading]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """The leading coordinates of each vector and, last, the length of what they leave."""
        centred = vectors - self.mean
        lead = centred @ self.axes
        return np.column_stack([lead, np.sqrt(((centred - lead @ self.axes.T) ** 2).sum(1))])


def nearest(vectors: np.ndarray, rotated: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, ties to the smaller one, and the squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for own, other in zip(rotated.T, rotation(centroids).T):
        bound += (own[:, None] - other) ** 2

    def exact(row: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        parts = range(0, len(row), 1 << 15)
        return np.concatenate([((vectors[row[i : i + (1 << 15)]] - centroids[centroid[i : i + (1 << 15)]]) ** 2).sum(1) for i in parts] or [row])

    rows = np.arange(len(vectors))
    guess = exact(rows, bound.argmin(1))
    size = (vectors.astype(np.float64) ** 2).sum(1) + 1  # rounding grows with the vectors
    row, centroid = np.nonzero(bound <= (guess * (1 + 1e-9) + 1e-9 * size + 1e-3)[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[row, centroid] = exact(row, centroid)
    best = distance.argmin(1)
    return best, distance[rows, best]


def _summed(table: DataFrame, arrays: Callable[[pa.RecordBatch], np.ndarray], kind: str, cells: int) -> np.ndarray:
    """Sum over all batches of ``arrays``, each with the same number of cells."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(arrays(batch).ravel() for batch in batches)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    out = np.zeros(cells, np.int64 if kind == "long" else np.float64)
    for cell, n in table.mapInArrow(add, f"cell long, n {kind}").groupBy("cell").agg(F.sum("n")).collect():  # a row for each cell
        out[cell] = n
    return out


def whole_vectors(table: DataFrame, width: int, scale: int = 256) -> DataFrame:
    """(vec_id, vector): the rows of ``table`` (vec_id, embedding) with ``width`` finite components, each as floor(scale * component)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return table.where(F.size("embedding") == width).where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` of the ``vectors``, or all if there are fewer: those whose ids have the smallest hashes."""
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id is not null").orderBy(chosen, "vector").limit(k).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every row of ``vectors`` (vec_id, vector), and the final centroids.

    Each of the ``rounds`` assigns all vectors to their nearest centroid and moves
    every centroid to the mean of its vectors, rounded down; one without vectors
    stays. Distances are squared. Vectors have as many whole components as the
    centroids, of less than 2**28. Repeated rows take part each. Without
    vectors or centroids there are no rows.
    """
    if not len(centroids):
        return vectors.limit(0).selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    k, width = centroids.shape

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([np.ones(len(batch)), matrix(batch.column(1), width)])
        return x.T @ x

    vectors = saved(vectors.select("vec_id", "vector"), "cluster-vectors")
    sums = _summed(vectors, moments, "double", (width + 1) ** 2).reshape(width + 1, -1) / max(vectors.count(), 1)
    mean = sums[0, 1:]
    rotation = Rotation(mean, sums[1:, 1:] - np.outer(mean, mean))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = rotation(matrix(batch.column(1), width))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rotated.ravel()), rotated.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "rotated"])

    table = saved(vectors.mapInArrow(rotate, "vec_id long, vector array<long>, rotated array<double>"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, rotated = matrix(batch.column(1), width), matrix(batch.column(2), min(LEADING, width) + 1, np.float64)
        return x, *nearest(x, rotated, centroids, rotation)

    for _ in range(rounds):

        def cluster_sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            x, cluster, _ = assigned(batch, centroids)
            total = np.zeros((k, width + 1), np.int64)
            np.add.at(total, cluster, np.column_stack([np.ones(len(x), np.int64), x]))
            return total

        total = _summed(table, cluster_sums, "long", k * (width + 1)).reshape(k, -1)
        centroids = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return saved(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids
