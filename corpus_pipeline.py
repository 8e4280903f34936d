"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder). ``run`` saves what a stage
returns as Parquet before the next one reads it, so a lost executor never costs
more than the running stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm.common import saved
from clipframe.llm.language_id import keep_identified
from clipframe.llm.packing import pack_documents
from clipframe.llm.quality import keep_good
from clipframe.llm.sentence_spans import remove_repeated_passages
from clipframe.llm.simhash import keep_one_of_each


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents that go to a Python process at once. Both sides hold such a batch whole, and documents can be long.
BATCH_DOCS = 1000


def in_small_batches(stage: Callable) -> Callable:
    """``stage``, run in a session that hands at most ``BATCH_DOCS`` rows to Python at once."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        rows = int(spark.conf.get(BATCH_SETTING))
        spark.conf.set(BATCH_SETTING, min(rows, BATCH_DOCS) if rows > 0 else BATCH_DOCS)
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_identified(docs)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or made of boilerplate lines; cut such lines from the others."""
    return keep_good(docs)


@in_small_batches
def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs, shingle=3, distance=2)


@in_small_batches
def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents that have nothing else."""
    return remove_repeated_passages(docs).where(F.col("text").rlike(r"\P{IsWhite_Space}"))


@in_small_batches
def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, end_id=0, words=300_000, keep_words=False)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over '<root>/documents.parquet'; returns the packed pieces."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
