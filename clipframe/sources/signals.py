"""Whole-trip vehicle-bus (CAN) signals at 30 Hz.

Each trip has one CSV, '<trip_label_share>.csv'; a row's frame is its 0-based
line position in that file, not its timestamp. Landed rows carry ``line_no``;
raw CSVs are read with their position captured at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.names import name_of, strip_suffix
from clipframe.sources.csv_files import read_positioned_csv

SIGNAL_COLUMNS = (
    "ts_micro",
    "vehicle_speed_mph",
    "steering_wheel_position_deg",
    "lateral_acceleration",
    "acc_active",
    "lkas_mode",
)
SIGNAL_TYPES = {
    "ts_micro": "double",
    "vehicle_speed_mph": "double",
    "steering_wheel_position_deg": "double",
    "lateral_acceleration": "double",
    "acc_active": "int",
    "lkas_mode": "int",
}
# Rows of one trip are split into chunks of this many lines when shuffled, so
# one very long trip never lands in a single task.
ROWS_PER_CHUNK = 1 << 20


def automation_level(acc_active: str | Column = "acc_active", lkas_mode: str | Column = "lkas_mode") -> Column:
    """'L0' or 'L1' when lane keeping is 0 or 1 and cruise is 0 or 1; 'L2' otherwise.

    A NULL or unknown state code falls through to 'L2', so the result is never NULL.
    """
    acc = F.col(acc_active) if isinstance(acc_active, str) else acc_active
    lkas = F.col(lkas_mode) if isinstance(lkas_mode, str) else lkas_mode
    low = F.coalesce(lkas.isin(0, 1), F.lit(False))
    return (
        F.when(low & F.coalesce(acc == 0, F.lit(False)), F.lit("L0"))
        .when(low & F.coalesce(acc == 1, F.lit(False)), F.lit("L1"))
        .otherwise(F.lit("L2"))
    )


def trip_label_of(path: str | Column) -> Column:
    """Trip label share of a whole-trip signal file: its name without '.csv'."""
    return strip_suffix(name_of(path), ".csv")


def with_frame_keys(rows: DataFrame) -> DataFrame:
    """Add trip_label_share, frame = line_no - 1, and automation_level to landed rows."""
    return rows.withColumns(
        {
            "trip_label_share": trip_label_of("in_path"),
            "frame": (F.col("line_no") - F.lit(1)).cast("bigint"),
            "automation_level": automation_level(),
        }
    )


FRAME_TABLE_COLUMNS = (
    "in_path",
    "trip_label_share",
    "frame",
    "ts_micro",
    "vehicle_speed_mph",
    "steering_wheel_position_deg",
    "lateral_acceleration",
    "acc_active",
    "lkas_mode",
    "automation_level",
)


def in_chunks(rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """``rows`` (in_path, line_no, ...) hashed on (in_path, _chunk), where ``_chunk`` is the line's chunk of the trip.

    Steps within a chunk need no further shuffle. The number of partitions is given because Spark
    would otherwise merge partitions by their compressed size, and signals of a trip compress so
    well that a task could get tens of millions of rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.floor(F.col("line_no") / F.lit(rows_per_chunk))
    return rows.withColumn("_chunk", chunk).repartition(partitions, "in_path", "_chunk")


def distinct_lines(can_trip_rows: DataFrame, *columns: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """in_path, line_no and ``columns`` of every distinct row, with ``_chunk``.

    Repeats are removed after the shuffle, where they meet, so a task that reads the
    table holds no rows in memory, however many it reads.
    """
    return in_chunks(can_trip_rows.select("in_path", "line_no", *columns), rows_per_chunk).distinct()


def ingest_trip_signals(can_trip_rows: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """One typed row per distinct (in_path, line_no); lines sent twice count once.

    A trip's lines sit together for a write partitioned by trip, while a very
    long trip spreads over many tasks by line chunk. What can be derived from a row is
    added after the shuffle. Signals pass through unchanged (NaN stays NaN, NULL stays NULL).
    """
    return with_frame_keys(distinct_lines(can_trip_rows, *SIGNAL_COLUMNS, rows_per_chunk=rows_per_chunk)).select(*FRAME_TABLE_COLUMNS)


def read_trip_frames(spark: SparkSession, path: str) -> DataFrame:
    """The frame table that the ingest job landed, one folder per trip."""
    types = {"in_path": "string", "trip_label_share": "string", "frame": "bigint", **SIGNAL_TYPES, "automation_level": "string"}
    return spark.read.schema(", ".join(f"{name} {types[name]}" for name in FRAME_TABLE_COLUMNS)).parquet(path)


def read_trip_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Read whole-trip CSVs (with header) into landed rows: in_path, line_no and the six signals.

    Columns are found by the header of each file, so files with further columns
    or another order load together. An empty field, and one that isn't a number, is
    NULL. The line number is each row's 1-based position in its file.
    """
    rows = read_positioned_csv(spark, path, SIGNAL_TYPES)
    return rows.select("in_path", (F.col("position") + 1).alias("line_no"), *SIGNAL_COLUMNS)


CLIP_FILE_TYPES = {
    "ts_micro": "double",
    "vehicle_speed_mph": "double",
    "steering_wheel_position_deg": "double",
    "automation_level": "string",
    "lateral_acceleration": "double",
}


def read_signal_clip_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Read per-epoch signal clip CSVs ('<file>.csv', no frame column) as clip rows.

    ``file`` is the name without '.csv'; ``frame`` is the row position plus the
    start frame at the end of the name. A clip cut from a trip with lost lines
    has fewer rows, so its later rows come back shifted to earlier frames; the
    trip frame table keeps the true frames. ``in_path`` and ``line_no`` (from 1) tell
    where each row stands.
    """
    rows = read_positioned_csv(spark, path, CLIP_FILE_TYPES)
    file = strip_suffix(name_of("in_path"), ".csv")
    start = F.regexp_extract(file, r"_([0-9]+)$", 1)
    return rows.select(
        file.alias("file"),
        (F.col("position") + F.when(start != "", start.cast("bigint"))).alias("frame"),
        *CLIP_FILE_TYPES,
        "in_path",
        (F.col("position") + 1).alias("line_no"),
    )
