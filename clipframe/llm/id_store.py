"""A store of token ids with a shared compression dictionary.

Every document's ids are serialized and compressed alone, with a zstandard
dictionary trained on such arrays, so one short document is read without its
neighbours and is small all the same. A store is a folder of three Parquet
tables that Spark writes:

- ``dictionary``: the dictionary and its SHA-256.
- ``blocks``: documents in ascending doc_id order, some thousand a row: their
  ids and the range of these, token counts and frame offsets, the compressed frames one
  after another, and the hash of the dictionary they need.
- ``starts``: for each block, the number of token ids in all blocks before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipframe.llm.tokens import TokenizerFile

BLOCK = "block long, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary, dictionary_sha256 string"
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(arrays: Sequence[bytes], size: int = 32768) -> bytes:
    """A dictionary for serialized id arrays; the arrays' own end where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, list(arrays)).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-size:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_id_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, sample: int = 400, block_docs: int = 1024, words: int = 800_000) -> None:
    """Encode all ``docs`` (doc_id, text) and write them as a store to the new folder ``path``.

    Each document's ids end with ``end_id``; null and empty texts have only
    that. The dictionary is trained on about ``sample`` documents from all over the table, long ones
    represented by 8,192 characters from anywhere in them. Rows that share a doc_id follow each
    other by a hash of their text; null ids come first. An empty table makes an empty store.
    Each Python process remembers the ids of ``words`` words.
    """
    spark, encoder = docs.sparkSession, TokenizerFile.read(tokenizer, words)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    end = end_id.to_bytes(4, "little")
    start = (1 + F.rand(7) * F.greatest(F.length("text") - 8192, F.lit(0))).cast("int")
    short = docs.sample(min(1.0, sample / max(docs.count(), 1)), seed=7).select(F.col("text").substr(start, F.lit(8192))).toArrow()
    dictionary = train_dictionary([ids + end for ids in encoder.encode(short.column(0).to_pylist())])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)).compress
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), block_docs):
                part = batch.slice(at, block_docs)
                ids = [i + end for i in encoder.encode(part.column(1).to_pylist())]
                frames = [compress(i) for i in ids]
                docs = part.column(0)
                span = pc.min_max(docs).as_py()
                row = [number, span["min"], span["max"], docs.to_pylist(), [len(i) // 4 for i in ids], np.cumsum([0, *map(len, frames)]).tolist(), b"".join(frames), digest]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)
                number += 1

    names = [column.split()[0] for column in BLOCK.split(", ")]
    numbers = pa.list_(pa.int64())
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.int64(), numbers, numbers, numbers, pa.binary(), pa.string()])))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(blocks, BLOCK).write.parquet(f"{path}/blocks")

    sizes = spark.read.parquet(f"{path}/blocks").select(
        "block", F.shiftright("block", 32).alias("part"), F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")
    )
    earlier = Window.unboundedPreceding, -1
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # a row for each task that wrote
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    starts = sizes.select("block", "part", inside.alias("inside")).join(parts, "part")
    starts.select("block", (F.col("before") + F.col("inside")).alias("start")).write.parquet(f"{path}/starts")


def read_id_store(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in the store ``path``, or of ``doc_ids`` alone.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers. For given documents the scan skips blocks by their
    range of ids, and only the documents' own frames are decompressed.
    """
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} is damaged")
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(dictionary))).decompress
        for row in (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist()):
            if row["dictionary_sha256"] != digest:
                raise ValueError(f"block {row['block']} of {path} needs another dictionary")
            starts = row["start"] + np.cumsum([0, *row["n_tokens"]])
            kept = [i for i, doc in enumerate(row["doc_ids"]) if wanted is None or doc in wanted]
            frames = [decompress(row["frames"][row["offsets"][i] : row["offsets"][i + 1]]) for i in kept]
            columns = [[row["doc_ids"][i] for i in kept], starts[kept] if kept else [], [row["n_tokens"][i] for i in kept]]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(frames, pa.binary())], names)

    names = [column.split()[0] for column in DOCUMENT.split(", ")]
    blocks = spark.read.parquet(f"{path}/blocks")
    if wanted is not None:
        near = sorted(wanted)
        ranges = [near[at : at + max(1, len(near) // 64)] for at in range(0, len(near), max(1, len(near) // 64))]
        inside = [(F.col("first_id") <= r[-1]) & (F.col("last_id") >= r[0]) for r in ranges]
        blocks = blocks.where(reduce(or_, inside, F.lit(False))).where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<long>")))
    return blocks.join(spark.read.parquet(f"{path}/starts"), "block").mapInArrow(documents, DOCUMENT)
