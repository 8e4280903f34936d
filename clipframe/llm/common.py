"""Steps shared by the corpus operators: reading tables, saving intermediate results, key clashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.session import new_run_dir
from clipframe.sources.tables import table_path


def read_corpus_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of '<root>/<name>.parquet'."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs one stage at most, and it
    gives Spark the true size of the result when it plans the next join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name when ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def row_key() -> list:
    """Key of a document row: its id and a hash of its text.

    Rows that repeat exactly share a key, and so share every decision.
    """
    return [F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_text")]


def slices(texts: Iterable[str], most: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of text slices of about ``most`` characters, each with its text's number.

    Long texts are cut, short ones are grouped, so memory is bounded whatever
    the lengths are. Every character is in exactly one slice.
    """
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(len(text), 1), most):
            part = text[start : start + most]
            owners.append(number)
            parts.append(part)
            size += len(part)
            if size >= most:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def matrix(vectors: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
