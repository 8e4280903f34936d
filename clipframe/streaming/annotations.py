"""Incremental expansion of annotation export documents to per-frame labels.

A document is identified by its path; one that lands again adds nothing (the
stream keeps the paths it has seen), while a re-export under a new name adds
its own rows. Expansion is stateless and the Parquet sink commits each
micro-batch through its log, so rows are appended exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.plans.common import output_dir
from clipframe.sources.annotations import distinct_documents, expand_segments, valid_segments
from clipframe.sources.tables import table_path
from clipframe.streaming.common import read_landing, run

FRAME_COLUMNS = ("in_path", "dataset_norm", "filename", "sample_id", "frame", "label")


def annotation_frames_stream(exports: DataFrame) -> DataFrame:
    """Streaming per-frame labels of export documents, each document path once."""
    return expand_segments(valid_segments(distinct_documents(exports))).select(*FRAME_COLUMNS)


def land_annotation_exports(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Expand all landed documents not yet seen; return the frame table so far."""
    frames = annotation_frames_stream(read_landing(spark, source, "annotation_exports", pattern, max_files_per_trigger))
    query = (
        frames.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/annotation_frames")
        .trigger(availableNow=True)
        .start(f"{out_dir}/annotation_frames")
    )
    run(query)
    return spark.read.schema(frames.schema).parquet(f"{out_dir}/annotation_frames")


def stream_annotation_exports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expand the ``annotation_exports`` table incrementally into a fresh run folder."""
    out = output_dir(spark, out_dir, "stream-annotations")
    return land_annotation_exports(spark, table_path(root, "annotation_exports"), out)
