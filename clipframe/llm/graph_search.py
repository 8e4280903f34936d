"""Approximate nearest neighbours by cosine with robust-pruned graphs.

Vectors are dealt over shards. Each shard gets a directed graph: greedy searches
from a central vector propose neighbours, and pruning drops a neighbour when a
closer one already leads towards it, with some slack so that long edges remain. A
query walks each shard's graph with a beam of the nearest vectors met so far.
What the walks find is scored exactly, and the best of all shards are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.llm.common import matrix, saved

INDEX = "shard long, ids array<long>, vector array<double>, neighbours array<int>"
#: Vectors whose walks run side by side.
AT_ONCE = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in single precision, for the walks."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


class NeighbourGraph:
    """Directed graph over unit vectors; ``neighbours`` is filled up with the number of vectors."""

    def __init__(self, points: np.ndarray, neighbours: np.ndarray):
        self.size = len(points)
        self.points = np.vstack([points, np.zeros((1, points.shape[1]), np.float32)])
        self.neighbours = np.vstack([neighbours, np.full((1, neighbours.shape[1]), self.size, neighbours.dtype)])
        self.start = int((points @ points.mean(0)).argmax())

    @classmethod
    def build(cls, points: np.ndarray, degree: int = 32, beam: int = 48, slack: float = 1.2) -> NeighbourGraph:
        """A graph with at most ``degree`` neighbours a vector, from two passes over a random one."""
        draw, n = np.random.default_rng(7), len(points)
        graph = cls(points, draw.integers(0, n, (n, degree), np.int32))
        for relaxed in (1.0, slack):
            order = draw.permutation(n)
            for at in range(0, n, AT_ONCE):
                graph._link(order[at : at + AT_ONCE], beam, relaxed)
        return graph

    def _link(self, nodes: np.ndarray, beam: int, slack: float) -> None:
        """Choose the neighbours of ``nodes`` anew, and link back to them."""
        met = self.search(self.points[nodes], beam)[0]
        self.neighbours[nodes] = self._prune(nodes, np.hstack([met, self.neighbours[nodes]]), slack)
        to, back = self.neighbours[nodes].ravel(), np.repeat(nodes, self.neighbours.shape[1])
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order].astype(np.int32)
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        for start in range(0, len(targets) - (self.size in targets), 4 * AT_ONCE):  # the last target may be the filler
            part = slice(start, min(start + 4 * AT_ONCE, len(targets) - (self.size in targets)))
            extra = np.full((part.stop - start, count[part].max()), self.size, np.int32)
            inside = slice(first[start], first[part.stop - 1] + count[part.stop - 1])
            extra[np.repeat(np.arange(part.stop - start), count[part]), place[inside]] = back[inside]
            self.neighbours[targets[part]] = self._prune(targets[part], np.hstack([self.neighbours[targets[part]], extra]), slack)

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray, slack: float) -> np.ndarray:
        """At most ``degree`` of the vectors ``proposed`` for each node: the nearest ones that no chosen one leads to."""
        degree = self.neighbours.shape[1]
        proposed = np.sort(proposed, axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = self.size
        proposed[proposed == nodes[:, None]] = self.size
        away = 1 - np.einsum("bcd,bd->bc", self.points[proposed], self.points[nodes])
        away[proposed == self.size] = np.inf
        nearest = np.argsort(away, axis=1, kind="stable")[:, : 3 * degree]
        proposed, away = np.take_along_axis(proposed, nearest, 1), np.take_along_axis(away, nearest, 1)
        points, rows = self.points[proposed], np.arange(len(nodes))
        between = 1 - points @ points.transpose(0, 2, 1)
        chosen = np.full((len(nodes), degree), self.size, np.int32)
        left = np.isfinite(away)
        for place in range(degree):
            best = left.argmax(1)
            some = left[rows, best]
            if not some.any():
                break
            chosen[some, place] = proposed[rows[some], best[some]]
            left &= slack**2 * between[rows, best] > away  # squared distances are twice these
            left[rows, best] = False
        return chosen

    def search(self, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors that each query's walk meets, and 1 - cosine; ``step`` of them are left at a time."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        near = np.full((n, beam), self.size, np.int32)
        away = np.full((n, beam), np.inf, np.float32)
        near[:, 0], away[:, 0] = self.start, 1 - queries @ self.points[self.start]
        left = np.ones((n, beam), bool)
        met = np.zeros((n, self.size + 1), bool)
        met[:, [self.start, self.size]] = True
        while True:
            ahead = np.where(left, away, np.inf)
            nearest = np.argpartition(ahead, step, axis=1)[:, :step] if beam > step else np.argsort(ahead, axis=1)
            going = np.isfinite(np.take_along_axis(ahead, nearest, 1))
            active = np.flatnonzero(going.any(1))
            if not len(active):
                return near, away
            left[rows[active], nearest[active]] = False
            new = np.where(going[active, :, None], self.neighbours[near[rows[active], nearest[active]]], self.size)
            for part in range(new.shape[1]):
                seen = met[rows[active], new[:, part]]
                met[rows[active], new[:, part]] = True
                new[:, part][seen] = self.size
            new = new.reshape(len(active), -1)
            far = 1 - np.einsum("bcd,bd->bc", self.points[new], queries[active])
            far[new == self.size] = np.inf
            every = [np.hstack(pair) for pair in ((near[active], new), (away[active], far), (left[active], np.ones(new.shape, bool)))]
            best = np.argpartition(every[1], beam - 1, axis=1)[:, :beam]
            near[active], away[active], left[active] = (np.take_along_axis(part, best, 1) for part in every)


def finite_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows of ``table`` (vec_id, embedding) with finite components that aren't all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))


def build_index(vectors: DataFrame, keep: int, shard_rows: int = 8192, **options) -> DataFrame:
    """The ``INDEX`` of all ``vectors`` (vec_id, vector): a saved table with a graph for each shard.

    Equal vectors are one node, which lists the ``keep`` smallest of their ids, so
    copies neither fill a shard nor crowd out other neighbours.
    """
    smallest = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= keep)
    nodes = saved(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "graph-vectors")
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards = max(1, -(-count // shard_rows))

    def link(shard: pa.Table) -> pa.Table:
        graph = NeighbourGraph.build(unit(matrix(shard["vector"].combine_chunks(), width, np.float64)), **options)
        near = graph.neighbours[:-1]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)), pa.array(near.ravel()))
        return shard.append_column("neighbours", lists)

    dealt = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "ids", "vector")
    return saved(dealt.groupBy("shard").applyInArrow(link, INDEX), "graph-index")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, beam: int = 128, query_rows: int = 65536, **options) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest other vectors by cosine for each row where ``is_query`` holds.

    ``vectors`` has (vec_id, vector), none of them zero; shorter ones count as
    filled up with zeros. Scores are exact; a wider ``beam`` misses fewer neighbours. Ties go to
    the smaller vec_id, repeated rows count once, fewer than k others give fewer
    rows, and an empty table gives none.
    """
    index = build_index(vectors, k + 1, **options)
    shards, width = index.agg(F.max("shard"), F.max(F.size("vector"))).first()
    if shards is None:
        return index.selectExpr("shard as query_id", "1 as rank", "shard as vec_id", "0D as score")
    asked = saved(vectors.where(is_query).distinct(), "graph-queries")
    groups = max(1, -(-asked.count() // query_rows))

    def every(name: str, parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias(name)

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asked) and len(shard):
            points = matrix(shard["vector"].combine_chunks(), width, np.float64)
            graph = NeighbourGraph(unit(points), matrix(shard["neighbours"].combine_chunks(), len(shard["neighbours"][0]), np.int32))
            ids = matrix(shard["ids"].combine_chunks(), k + 1)
            there = np.arange(k + 1) < shard["ids"].combine_chunks().value_lengths().to_numpy()[:, None]
            names, queries = asked["vec_id"].to_numpy(), matrix(asked["vector"].combine_chunks(), width, np.float64)
            for at in range(0, len(names), AT_ONCE):
                found.append(best_of(names[at : at + AT_ONCE], queries[at : at + AT_ONCE], graph, points, ids, there))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def best_of(names, queries, graph, points, ids, there) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near = graph.search(unit(queries), beam)[0]
        query, place = np.nonzero(near < graph.size)
        node = near[query, place]
        lengths = np.sqrt((points[node] ** 2).sum(1)) * np.sqrt((queries[query] ** 2).sum(1))
        score = (points[node] * queries[query]).sum(1) / lengths
        row, which = np.nonzero(there[node] & (ids[node] != names[query][:, None]))
        query, other, score = query[row], ids[node[row], which], score[row]
        order = np.lexsort((other, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        return names[query[order]], other[order], score[order]

    sent = asked.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("of"), every("shard", shards + 1))
    met = sent.groupBy("of", "shard").cogroup(index.select("*", every("of", groups)).groupBy("of", "shard"))
    near = met.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
