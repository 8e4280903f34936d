"""Recall of the graph search against all pairs, exact scores, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.llm.graph_search import finite_vectors, nearest_neighbours

COLUMNS = "vec_id long, embedding array<float>"


def all_pairs(x: np.ndarray, queries: range, k: int) -> dict[int, list[int]]:
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[queries] @ unit.T
    near[np.arange(len(queries)), queries] = -2
    return {q: np.lexsort((np.arange(len(x)), -np.round(row, 12)))[:k].tolist() for q, row in zip(queries, near)}


def test_recall_and_scores(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 24)).astype(np.float32).astype(np.float64)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], COLUMNS).repartition(3)
    found = nearest_neighbours(finite_vectors(rows), F.col("vec_id") % 50 == 0, k=5, shard_rows=1100, query_rows=40).collect()
    expected = all_pairs(x, range(0, 3000, 50), 5)
    assert sum(r.vec_id in expected[r.query_id] for r in found) >= 0.95 * 300
    by_query: dict[int, list] = {}
    for r in sorted(found):
        a, b = x[r.query_id], x[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)
        by_query.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    assert all([r[0] for r in hits] == [1, 2, 3, 4, 5] and hits == sorted(hits, key=lambda h: h[1:]) for hits in by_query.values())


def test_many_copies_give_the_smallest_ids(spark):
    rows = [(i, [1.0, 2.0]) for i in range(500)] + [(i, [2.0, float(i)]) for i in range(500, 520)]
    found = nearest_neighbours(finite_vectors(spark.createDataFrame(rows, COLUMNS)), F.col("vec_id").isin(0, 3, 500), k=3).collect()
    assert [[r.vec_id for r in sorted(found) if r.query_id == q] for q in (0, 3)] == [[1, 2, 3], [0, 1, 2]]


def test_odd_rows(spark):
    odd = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (None, [1.0, 1.0]), (7, []), (8, [0.0, 3.0])]
    table = spark.createDataFrame(odd, COLUMNS).withColumn("vector", F.lit(0))
    found = nearest_neighbours(finite_vectors(table), F.lit(True), k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 8, 0.0), (8, 1, 1, 0.0)]
    for rows in (table.limit(0), table.limit(1)):
        assert nearest_neighbours(finite_vectors(rows), F.lit(True), k=5).count() == 0
