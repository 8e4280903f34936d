"""Exact top-k search by inner product with an impact-ordered index, score at a time.

Vectors of whole numbers are indexed by component, like words by document: a
posting is a vector that isn't zero there, and its impact is the component's
size, quantised into levels. Postings are processed from the highest impact
level down, for many queries at once. After each level the Cauchy-Schwarz
inequality bounds what a vector can still gain from the components not yet
seen. The search stops only when this proves all but a few vectors too weak;
those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.llm.common import saved

LEVELS = 8
QUERIES_AT_ONCE = 128


class ImpactIndex:
    """Postings of a block of vectors, ordered by impact level and component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors.astype(np.float64))
        level = np.minimum(size * (LEVELS / max(size.max(initial=0), 1)), LEVELS - 1).astype(np.int64)
        component = np.arange(vectors.shape[1])
        segment = ((LEVELS - 1 - level) * vectors.shape[1] + component)[vectors != 0]
        self.rows = np.nonzero(vectors)[0][by := np.argsort(segment, kind="stable")]
        self.ends = np.searchsorted(segment[by], np.arange(LEVELS * vectors.shape[1]), "right")

    def levels(self):
        """For each impact level, from the highest: (component, rows) of each of its segments."""
        start, width = 0, self.vectors.shape[1]
        for level in range(LEVELS):
            segments = []
            for component in range(width):
                end = self.ends[level * width + component]
                if end > start:
                    segments.append((component, self.rows[start:end]))
                start = end
            yield segments

    def candidates(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, query) pairs that may be among the k best; ``least`` is the score known to be needed."""
        q = queries.astype(np.float64)
        score = np.where(self.ids[:, None] == query_ids, -np.inf, 0.0)
        rest = (self.vectors.astype(np.float64) ** 2).sum(1)
        norm = np.sqrt((q**2).sum(1))
        possible = np.isfinite(score)
        for segments in self.levels():
            for component, rows in segments:
                value = self.vectors[rows, component].astype(np.float64)
                score[rows] += value[:, None] * q[:, component]
                rest[rows] -= value * value
            gain = np.sqrt(np.maximum(rest, 0))[:, None] * norm * (1 + 1e-9) + 1e-3
            if len(score) > k:
                least = np.maximum(least, np.partition(score - gain, len(score) - k, axis=0)[len(score) - k])
            possible = (score + gain >= least) & np.isfinite(score)
            if possible.sum() <= 0.01 * possible.size:
                break
        return np.nonzero(possible)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query_id, vec_id, score) of each query's k best vectors in the block, ties to the smaller id."""
        found = []
        for at in range(0, len(query_ids), QUERIES_AT_ONCE):
            names, some = query_ids[at : at + QUERIES_AT_ONCE], queries[at : at + QUERIES_AT_ONCE]
            row, query = self.candidates(names, some, np.full(len(names), -np.inf), k)
            exact = np.concatenate(
                [(self.vectors[row[i : i + 65536]] * some[query[i : i + 65536]]).sum(1) for i in range(0, len(row), 65536)] or [row]
            )
            best = np.lexsort((self.ids[row], -exact, query))
            first = np.searchsorted(query[best], query[best])
            best = best[np.arange(len(best)) - first < k]
            found.append((names[query[best]], self.ids[row[best]], exact[best]))
        return tuple(map(np.concatenate, zip(*found)))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return out


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * component).

    Rows with a null id, a null vector or a component that is null, infinite or
    not a number take no part. Of rows that share an id, the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = table.where("vec_id is not null and embedding is not null").where(finite)
    return rows.select(F.col("vec_id").cast("long"), whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int, block_rows: int = 8192, query_rows: int = 65536) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors for each row where ``is_query`` holds.

    ``vectors`` has (vec_id, vector) with unique ids and whole components; a
    shorter vector counts as filled up with zeros. Blocks of vectors meet groups
    of queries, each of bounded size, so every pair is covered and no task holds
    all of either. Ties go to the smaller vec_id; fewer than k others give fewer
    rows, and an empty table gives none.
    """
    vectors = saved(vectors, "search-vectors")
    rows, queries, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    blocks, groups = max(1, -(-rows // block_rows)), max(1, -(-queries // query_rows))

    def part(name: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias(name)

    asked = vectors.where(is_query).select("vec_id", "vector", part("of", groups), every("block", blocks))
    indexed = vectors.select("vec_id", "vector", part("block", blocks), every("of", groups))

    def search(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(asked) and len(indexed):
            index = ImpactIndex(indexed["vec_id"].to_numpy(), _matrix(indexed["vector"], width))
            columns = index.search(asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = asked.groupBy("of", "block").cogroup(indexed.groupBy("of", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
