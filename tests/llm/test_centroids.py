"""Clustering against plain k-means on whole numbers, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.llm.centroids import cluster_vectors, first_centroids, whole_vectors

COLUMNS = "vec_id long, embedding array<float>"


def plain(x: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for left in range(rounds, -1, -1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if left:
            centroids = np.array([x[cluster == c].sum(0) // max((cluster == c).sum(), 1) if (cluster == c).any() else old for c, old in enumerate(centroids)])
    return cluster, distance.min(1), centroids


@pytest.mark.parametrize(("width", "spread"), [(5, 0.01), (24, 1.0), (24, 900.0)])
def test_equals_plain_clustering(spark, width, spread):
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(12, width))[draw.integers(0, 12, 700)] + draw.normal(size=(700, width)) * spread).astype(np.float32)
    x[:60] = x[0]  # copies, so some first centroids are equal and stay empty
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], COLUMNS).repartition(5)
    vectors = whole_vectors(rows, width)
    start = np.floor(x[[0, 1, *range(100, 110)]].astype(float) * 256).astype(np.int64)
    found, centroids = cluster_vectors(vectors, start, rounds=3)
    cluster, distance, expected = plain(np.floor(x.astype(float) * 256).astype(np.int64), start, 3)
    assert (centroids == expected).all()
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == list(zip(range(700), cluster.tolist(), distance.tolist()))


def test_odd_rows(spark):
    odd = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []), (None, [0.0, -0.001])]
    vectors = whole_vectors(spark.createDataFrame(odd, COLUMNS).withColumn("vector", F.lit(0)), 2)
    assert sorted((r.vec_id or 0, r.vector) for r in vectors.collect()) == [(0, [0, -1]), (1, [256, 512]), (1, [256, 512])]
    found, _ = cluster_vectors(vectors, first_centroids(vectors, 40, 2), 5)
    # Both first centroids are equal, so the first takes all three rows, moves, and leaves the copies to the second.
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), (1, 1, 0), (1, 1, 0)]
    none = vectors.limit(0)
    assert cluster_vectors(none, first_centroids(none, 40, 2), 5)[0].count() == 0
    assert cluster_vectors(none, np.zeros((1, 2), np.int64), 2)[0].count() == 0
