"""Byte-level BPE encoding and decoding with a rank queue.

The queue has a bucket of positions for each merge rank and two levels of
bitmaps over the ranks: a bit of the lower level says that a bucket is in use, a
bit of the upper one that a group of buckets has any. The lowest rank is found
with one find-first-set per level, so n bytes take about n steps however long
their piece is. Tokens are a linked list; entries of pairs that have changed
since are skipped when they come up. Short pieces share one queue, so a bucket
serves all places that need the same merge.
"""

from __future__ import annotations

import base64
import gc
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.tokens import words

#: The split pattern of the rank files. White space is Unicode's, not Python's.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Bytes of short pieces that share a queue.
TOGETHER = 1 << 16
#: Characters of the longest word that is remembered.
LONG = 64


class RankQueue:
    """Positions by rank; the lowest rank comes first.

    Python's whole numbers serve as bitmaps, each as wide as there are groups.
    """

    def __init__(self, ranks: int):
        self.shift = (ranks - 1).bit_length() + 1 >> 1
        self.buckets: list[list[int] | None] = [None] * ranks
        self.used = [0] * ((ranks - 1 >> self.shift) + 1)
        self.groups = 0

    def push(self, rank: int, position: int) -> None:
        if bucket := self.buckets[rank]:
            bucket.append(position)
            return
        self.buckets[rank] = [position]
        group = rank >> self.shift
        self.used[group] |= 1 << rank - (group << self.shift)
        self.groups |= 1 << group

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank in use and its positions in ascending order, which leave the queue."""
        groups = self.groups
        if not groups:
            return None
        group = (groups & -groups).bit_length() - 1
        used = self.used[group]
        low = used & -used
        rank = (group << self.shift) + low.bit_length() - 1
        bucket, self.buckets[rank] = self.buckets[rank], None
        self.used[group] = used ^ low
        if used == low:
            self.groups = groups ^ 1 << group
        bucket.sort()
        return rank, bucket


class ByteBpe:
    """Encoder and decoder for a table of ranks, in which a token's rank is its id.

    The ids of words and of pieces (matches of the split pattern) are remembered,
    at about 200 bytes each. The memory is emptied once it holds ``most`` of them.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, most: int = 1_200_000):
        self.ranks, self.split, self.most = ranks, regex.compile(pattern).findall, most
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; null is empty."""
        texts = [words(text or "") or self.split(text or "") for text in texts]
        if len(self.known) > self.most:
            self.known = {}
        known = self.known
        new = {word: self.split(word) for word in set().union(*texts).difference(known)}
        pieces = list(set().union(*new.values()).difference(known))
        known.update(zip(pieces, self.encode_pieces([piece.encode() for piece in pieces])))
        known.update((word, b"".join(map(known.__getitem__, parts))) for word, parts in new.items() if len(parts) != 1)
        found = [b"".join(map(known.__getitem__, text)) for text in texts]
        for word in [word for part in (new, pieces) for word in part if len(word) > LONG]:
            known.pop(word, None)
        return found

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of each piece, in the same form."""
        group: list[bytes] = []
        size = 0
        for piece in pieces:
            group.append(piece)
            size += len(piece)
            if size >= TOGETHER:
                yield from self._merge(group)
                group, size = [], 0
        yield from self._merge(group)

    def _merge(self, pieces: list[bytes]) -> Iterator[bytes]:
        rank_of, push, pop = self.ranks.get, self.queue.push, self.queue.pop
        text = b"".join(pieces)
        starts = np.cumsum([0, *map(len, pieces)])
        first = bytearray(len(text) + 1)  # whether a piece starts here
        for start in starts.tolist():
            first[start] = 1
        after, before = array("q", range(1, len(text) + 2)), array("q", range(-1, len(text)))
        pair = array("q", [-1]) * (len(text) + 1)  # rank of a token with the next one
        for start, piece in zip(starts.tolist(), pieces):
            if (whole := rank_of(piece)) is not None:  # a token already
                after[start] = start + len(piece)
                continue
            for at in range(start, start + len(piece) - 1):
                if (rank := rank_of(text[at : at + 2])) is not None:
                    pair[at] = rank
                    push(rank, at)
        while entry := pop():
            rank, bucket = entry
            for number, start in enumerate(bucket, 1):
                if pair[start] != rank:
                    continue  # the pair has changed since
                gone, least = after[start], rank
                after[start] = end = after[gone]
                pair[gone] = pair[start] = -1
                if not first[end]:
                    before[end] = start
                    if (new := rank_of(text[start : after[end]])) is not None:
                        pair[start] = least = new
                        push(new, start)
                if not first[start]:
                    left = before[start]
                    if (new := rank_of(text[left:end])) is None:
                        pair[left] = -1
                    else:
                        pair[left] = new
                        push(new, left)
                        least = min(least, new)
                if least < rank:  # the new pair comes before the rest of the bucket
                    for other in bucket[number:]:
                        push(rank, other)
                    break
        token_rank = self.ranks.__getitem__
        for start, piece in zip(starts.tolist(), pieces):
            end, ids = start + len(piece), array("I")
            while start < end:
                stop = after[start]
                ids.append(token_rank(text[start:stop]))
                start = stop
            yield ids.tobytes()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines 'base64 rank' of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(2)
def _loaded(data: bytes) -> ByteBpe:
    bpe = ByteBpe(parse_ranks(data))
    gc.freeze()  # so that the collector doesn't visit the tables again and again
    return bpe


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs`` (doc_id, text).

    ``decoded`` are the bytes that the ids stand for, which are the text's own.
    Null and empty texts have no ids; repeated rows are each encoded.
    """
    with open(rank_file, "rb") as file:
        data = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(data)
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                ids = bpe.encode(part.column(1).to_pylist())
                decoded = [bpe.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")
