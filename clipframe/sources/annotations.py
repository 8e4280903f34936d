"""Annotation tool exports: one JSON document per annotated clip video.

A document names its dataset (the annotation task batch), the annotated video
file and a list of labelled segments with 0-based, end-exclusive frame
offsets from the clip start. The clip's start frame is in the document name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.functions.names import name_of, sample_id_of_video, start_frame_of_document
from clipframe.sources.file_tree import file_texts, scan_tree
from clipframe.sources.tables import SEGMENT

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("segments", T.ArrayType(SEGMENT)),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

# Offsets of one segment are generated in chunks of this size, so a very long
# segment never becomes one huge array in a single row.
OFFSET_CHUNK = 4096


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as an export document (one JSON object per file), with ``problem``.

    ``problem`` tells why a file can't be read: 'empty', 'not UTF-8' or 'not a
    JSON document'; its other columns are NULL then. It is NULL for readable files, also
    those with an empty or NULL segment list.
    """
    schema = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField("_broken", T.StringType())])
    document = F.from_json("text", schema, {"columnNameOfCorruptRecord": "_broken"})
    problem = (
        F.when(F.col("text").isNull(), "not UTF-8").when(~F.col("text").rlike(r"\S"), "empty")
        .when(F.col("_doc").isNull() | F.col("_doc._broken").isNotNull(), "not a JSON document")
    )
    rows = file_texts(scan_tree(spark, path), path).select("in_path", "text", document.alias("_doc")).withColumn("problem", problem)
    fields = [F.when(F.col("problem").isNull(), F.col(f"_doc.{name}")).alias(name) for name in DOCUMENT_SCHEMA.names]
    return rows.select("in_path", *fields, "problem")


def read_export_json(spark: SparkSession, path: str) -> DataFrame:
    """The readable export documents under ``path``."""
    return read_export_files(spark, path).where("problem is null").drop("problem")


def dataset_norm(dataset: str = "dataset") -> F.Column:
    """Dataset name with the alias 'steering control' written as 'steeringcontrol'."""
    return F.when(F.col(dataset) == F.lit("steering control"), F.lit("steeringcontrol")).otherwise(F.col(dataset))


def document_name(in_path: str = "in_path") -> F.Column:
    """File name of a document without '.json'."""
    return F.regexp_replace(name_of(in_path), r"\.json$", "")


def distinct_documents(exports: DataFrame) -> DataFrame:
    """Exports with exact repeats removed and their keys derived.

    Rows landed twice share their in_path, so deduplicating on in_path removes
    exact repeats without comparing segment arrays. Adds dataset_norm,
    sample_id (clip id of the annotated video) and start_frame (from the name).
    """
    return exports.dropDuplicates(["in_path"]).withColumns(
        {
            "dataset_norm": dataset_norm(),
            "sample_id": sample_id_of_video("filename"),
            "start_frame": start_frame_of_document(document_name()),
        }
    )


def valid_segments(documents: DataFrame) -> DataFrame:
    """One row per segment with non-NULL start and end and start < end."""
    return (
        documents.select("*", F.inline_outer("segments"))
        .drop("segments")
        .where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") < F.col("end")))
    )


def expand_segments(segments: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """One row per covered frame: frame = start_frame + offset, start <= offset < end.

    Offsets are produced in two bounded steps (chunk starts, then offsets in a
    chunk), so memory per row stays small whatever the segment length.
    """
    chunked = segments.withColumn(
        "_c", F.explode(F.sequence(F.col("start"), F.col("end") - F.lit(1), F.lit(chunk).cast("bigint")))
    )
    return chunked.withColumn(
        "_offset",
        F.explode(F.sequence(F.col("_c"), F.least(F.col("_c") + F.lit(chunk - 1), F.col("end") - F.lit(1)))),
    ).withColumn("frame", (F.col("start_frame") + F.col("_offset")).cast("bigint"))


def read_annotations(exports: DataFrame) -> DataFrame:
    """Per-frame labels of every export document, shifted by the clip start frame.

    Columns: in_path, dataset_norm, filename, sample_id, frame, label. NULL or
    empty segment lists and zero-length or reversed segments give no rows;
    overlapping segments give several rows for one frame.
    """
    frames = expand_segments(valid_segments(distinct_documents(exports)))
    return frames.select("in_path", "dataset_norm", "filename", "sample_id", "frame", "label")
