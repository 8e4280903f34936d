"""Exact search against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from clipframe.llm.topk_search import scaled_vectors, top_k

COLUMNS = "vec_id long, embedding array<float>"


def brute_force(rows, k: int) -> set:
    whole = {}
    for name, vector in rows:
        if name is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            ints = [math.floor(256 * x) for x in vector]
            whole[name] = min(ints, whole.get(name, ints))
    found = set()
    for query in whole:
        if query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[query], v)), name) for name, v in whole.items() if name != query]
            found |= {(query, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_equals_brute_force(spark):
    draw = random.Random(4)
    centers = [[draw.gauss(0, 0.2) for _ in range(16)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, 0.05) for c in draw.choice(centers)]) for i in range(400)]
    rows = [(i, [float(f"{x:.3f}") * 1.0 for x in v]) for i, v in rows]
    rows += [(1000 + i, rows[5][1]) for i in range(20)]  # ties
    rows += [(2000, [0.0] * 16), (2005, [0.5, -0.5]), (2010, []), (2015, None), (None, [1.0] * 16), (2020, [math.nan] * 16),
             (2025, [math.inf] * 16), (2030, [None] * 16), (2035, [0.25] * 16), (2035, [-0.25] * 16)]
    table = spark.createDataFrame(rows, COLUMNS)
    exact = [(r.vec_id, r.embedding) for r in table.collect()]
    for blocks in ({}, {"block_rows": 50, "query_rows": 30}):
        found = top_k(scaled_vectors(table), F.col("vec_id") % 5 == 0, k=5, **blocks).collect()
        assert {tuple(r) for r in found} == brute_force(exact, 5) and len(found) == len(set(found))


def test_few_vectors(spark):
    for rows in ([], [(5, [1.0])], [(5, [1.0]), (6, [2.0])]):
        found = top_k(scaled_vectors(spark.createDataFrame(rows, COLUMNS)), F.col("vec_id") % 5 == 0, k=5)
        assert {tuple(r) for r in found.collect()} == brute_force(rows, 5)
