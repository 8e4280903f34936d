"""Shared pieces of the incremental jobs: sources, triggers and run folders.

A source is a table: a Parquet file or a folder where new ones land, of which
``pattern`` may pick some (for example 'review_decisions*.parquet'). Progress lives in the
checkpoint folder, so stopping and restarting a job resumes where it stopped;
file sinks commit through their own log, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipframe.session import file_system
from clipframe.sources.tables import SCHEMAS


def read_landing(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``table`` landing in ``folder``, with its declared schema."""
    system, path = file_system(spark, folder)
    if system.isFile(path):  # streams read folders
        folder, pattern = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(SCHEMAS[table])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
