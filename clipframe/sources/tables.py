"""Declared schemas of the landed source tables and their reader.

Each source (file catalog, trips, annotation exports, label files, vehicle-bus
signals, reviewer decisions) is landed as one Parquet table named after it in
a tables folder. Reading with a declared schema means building a plan never
infers anything from data, and a column of the wrong type fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEGMENT = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "trips": T.StructType(
        [
            T.StructField("trip_id", T.LongType()),
            T.StructField("trip_label_share", T.StringType()),
            T.StructField("subject_id", T.LongType()),
            T.StructField("fleet", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
        ]
    ),
    "clip_files": T.StructType(
        [
            T.StructField("in_path", T.StringType()),
            T.StructField("file", T.StringType()),
            T.StructField("size_bytes", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    "annotation_exports": T.StructType(
        [
            T.StructField("in_path", T.StringType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("filename", T.StringType()),
            T.StructField("segments", T.ArrayType(SEGMENT)),
            T.StructField("exported_at", T.TimestampType()),
        ]
    ),
    "coded_10hz": T.StructType(
        [
            T.StructField("in_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("time_s", T.DoubleType()),
            T.StructField("label", T.StringType()),
        ]
    ),
    "label_frames": T.StructType(
        [
            T.StructField("in_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("frame", T.LongType()),
            T.StructField("label", T.StringType()),
        ]
    ),
    "can_trip_rows": T.StructType(
        [
            T.StructField("in_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("ts_micro", T.DoubleType()),
            T.StructField("vehicle_speed_mph", T.DoubleType()),
            T.StructField("steering_wheel_position_deg", T.DoubleType()),
            T.StructField("lateral_acceleration", T.DoubleType()),
            T.StructField("acc_active", T.IntegerType()),
            T.StructField("lkas_mode", T.IntegerType()),
        ]
    ),
    "review_decisions": T.StructType(
        [
            T.StructField("file", T.StringType()),
            T.StructField("frame", T.LongType()),
            T.StructField("old_label", T.StringType()),
            T.StructField("new_label", T.StringType()),
            T.StructField("mediated_label", T.StringType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("decided_at", T.TimestampType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed source table from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
