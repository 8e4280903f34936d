"""Importance resampling of documents towards a target distribution.

Words and their runs are hashed into buckets. A document weighs more the more
common its buckets are in the target's texts than among all documents. Gumbel
noise is added to the weights, so the highest scores are a random draw without
replacement in which likely documents come first.

The draw needs the exact rank of each score. Rows are sorted in runs, each run
gives regularly spaced samples, and splitters taken from these cut all runs into
segments of about equal size. Segments are exchanged and merged on their own;
the sizes of the segments before one give the ranks in it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import saved

#: A-Z in lower case; every other ASCII character but letters and digits is a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SCORED = "doc_id long, n_features long, n_words long, weight long, score long"
DRAWN = "doc_id long, n_features long, weight long, score long, rank long"
SAMPLES_A_RUN = 64


def feature_buckets(text: bytes | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each run of 1 to ``longest`` words; null has none."""
    words = (text or b"").translate(_FOLD).split()
    hashes = [crc32(word) for word in words]
    for size in range(2, longest + 1):
        hashes += [crc32(b" ".join(words[at : at + size])) for at in range(len(words) - size + 1)]
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features all ``texts`` (text) have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():  # at most a row for each bucket
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm, rounded down, of how much more common each bucket is in the target; one is added to every count."""
    t, s = int(target.sum()) + len(target), int(corpus.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def gumbel(name: str) -> int:
    """Thousandfold Gumbel noise, rounded down, that depends on ``name`` alone."""
    h = int(sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``SCORED`` columns of every row of ``docs`` (doc_id, text); ``weight`` is the mean gain of its features, rounded down."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, found = feature_buckets(text.as_py(), len(gains), longest)
                weight = int(gains[found].sum()) // max(len(found), 1)
                rows.append((doc, len(found), words, weight, weight + gumbel(f"{seed}:{'' if doc is None else doc}")))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in SCORED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, SCORED)


class _Run:
    """Rows sorted by falling score, then doc_id, then row number."""

    def __init__(self, table: pa.Table):
        self.score, self.row = table["score"].to_numpy(), table["row"].to_numpy()
        self.doc = table["doc_id"].fill_null(-(2**63)).to_numpy()
        self.order = np.lexsort((self.row, self.doc, -self.score))

    def key(self, place: int) -> tuple[int, int, int]:
        at = self.order[place]
        return -int(self.score[at]), int(self.doc[at]), int(self.row[at])

    def samples(self) -> list[tuple[int, int, int, float]]:
        """Keys at regular distances, each with the number of rows that it stands for."""
        n = min(SAMPLES_A_RUN, len(self.order))
        return [(*self.key((2 * i + 1) * len(self.order) // (2 * n)), len(self.order) / n) for i in range(n)]

    def segments(self, splitters: list[tuple[int, int, int]]) -> np.ndarray:
        """The segment of each row: the number of splitters that aren't after it."""
        cuts = [bisect_left(range(len(self.order)), splitter, key=self.key) for splitter in splitters]
        out = np.empty(len(self.order), np.int32)
        out[self.order] = np.searchsorted(cuts, np.arange(len(self.order)), "right")
        return out


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def rank_highest(scored: DataFrame, take: int, rows: int, segment_rows: int = 1_000_000) -> DataFrame:
    """``DRAWN`` columns of all ``scored`` rows, of which there are ``rows``: the ``take`` highest scores get their rank.

    Ties go to the smaller doc_id, null first. Only the segments that the ranks reach into are exchanged.
    """
    table = saved(scored.select("doc_id", "n_features", "weight", "score", F.monotonically_increasing_id().alias("row")), "draw-scores")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, segment_rows):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*_Run(run).samples())], ["score", "doc_id", "row", "n"])

    splitters: list[tuple[int, int, int]] = []
    if rows > segment_rows:
        stood_for = 0.0
        for *key, n in sorted(map(tuple, table.mapInArrow(sample, "score long, doc_id long, row long, n double").collect())):
            stood_for += n
            if stood_for >= segment_rows * (len(splitters) + 1):
                splitters.append(tuple(key))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, segment_rows):
            yield from run.append_column("segment", pa.array(_Run(run).segments(splitters))).to_batches()

    placed = saved(table.mapInArrow(place, "doc_id long, n_features long, weight long, score long, row long, segment int"), "draw-segments")
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for segment, n in placed.groupBy("segment").count().collect():  # a row for each segment
        sizes[segment] = n
    before = np.cumsum(sizes) - sizes

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        start, order = int(before[key[0].as_py()]), _Run(table).order
        rank = pa.array(start + 1 + np.arange(len(order)), mask=start + np.arange(len(order)) >= take)
        return table.select(["doc_id", "n_features", "weight", "score"]).take(pa.array(order)).append_column("rank", rank)

    reached = int((before < take).sum())
    ranked = placed.where(F.col("segment") < reached).groupBy("segment").applyInArrow(merge, DRAWN)
    return ranked.unionByName(_undrawn(placed.where(F.col("segment") >= reached)))


def _undrawn(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
    segment_rows: int = 1_000_000,
) -> DataFrame:
    """``DRAWN`` columns of every row of ``docs`` (doc_id, text), drawn to resemble ``target`` (text).

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are
    drawn and ranked from 1; the others have no rank. Null and empty texts have
    no features and weight 0. Repeated rows take part each. An empty target
    makes buckets that are rare among the documents weigh more; an empty table
    of documents gives no rows.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(target, buckets, longest), bucket_counts(docs, buckets, longest))
    scored = saved(score_documents(docs, gains, longest, seed), "document-scores")
    long_enough = F.col("n_words") >= least_words
    rows = scored.where(long_enough).count()
    drawn = rank_highest(scored.where(long_enough), percent * rows // 100, rows, segment_rows)
    return drawn.unionByName(_undrawn(scored.where(~long_enough)))
