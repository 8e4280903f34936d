"""Packing of tokenized documents into sequences of a fixed length.

Whole windows are cut from the front of each long document first. What is left
is packed best-fit decreasing: the longest piece goes into the open window with
the least room that still holds it. A segment tree over the remaining capacity
finds that window. Each task packs the documents it reads, so no document or
count is gathered; a task leaves few windows unfilled however many it packs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.tokens import TokenizerFile

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of capacities in use."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the smallest room of at least ``least``."""
        node = self.leaves + least
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        while not self.windows[room] and node:
            self.used[node] = 0
            if node > 1 and self.used[node ^ 1]:
                break
            node >>= 1
        return room, window


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows; pieces have 1 to ``size`` ids."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, n = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, window[i] = rooms.take(length) or (size, n)
        n += window[i] == n
        offset[i] = size - room
        if room > length:
            rooms.add(room - length, int(window[i]))
    return window, offset, int(n)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024, words: int = 1_600_000, keep_words: bool = True) -> DataFrame:
    """Pieces (``PIECES``) of all ``docs`` (doc_id, text), packed into sequences of ``size`` ids.

    Each document is its ids without special tokens and then ``end_id``; null
    and empty texts are ``end_id`` alone. Pieces of a document cover its ids
    without a gap, and pieces of a sequence follow each other from offset 0.
    Repeated rows are packed each. An empty table has no pieces. Each Python process remembers the ids of ``words``
    words, for later tasks too unless ``keep_words`` is false; then their memory is free for what runs next.
    """
    encoder = TokenizerFile.read(tokenizer, words)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        left: list[np.ndarray] = []
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)):
            docs, starts, lengths, sums, totals = [], [], [], [], []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end_id.to_bytes(4, "little")
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    docs.append(doc)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            columns = np.array([starts, lengths, sums, totals], np.int64).reshape(4, -1)
            whole = columns[1] == size
            known = np.array([d is not None for d in docs], bool)
            names = np.array([d or 0 for d in docs], np.int64)
            full = int(whole.sum())
            yield rows(names[whole], known[whole], columns[:, whole], sequence + np.arange(full), np.zeros(full, np.int64))
            sequence += full
            left.append(np.vstack([names, known, columns])[:, ~whole])
        if not keep_words:
            encoder.forget()
        if not left:
            return
        rest = np.hstack(left)
        rest = rest[:, np.lexsort(rest[[4, 2, 0]])]  # the same result whatever order the rows came in
        window, offset, _ = best_fit_decreasing(rest[3], size)
        for at in range(0, rest.shape[1], 1 << 16):
            cut = slice(at, at + (1 << 16))
            yield rows(rest[0, cut], rest[1, cut] > 0, rest[2:, cut], sequence + window[cut], offset[cut])

    def rows(doc, known, columns, sequence, offset) -> pa.RecordBatch:
        arrays = [pa.array(doc, mask=~known), *map(pa.array, columns), pa.array(sequence), pa.array(offset)]
        return pa.RecordBatch.from_arrays(arrays, [p.split()[0] for p in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
