"""Signal landing job and signal reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import signals as sig
from clipframe.plans.common import Study, compute_once, output_dir
from clipframe.sources.signals import SIGNAL_COLUMNS, distinct_lines, read_trip_csvs
from clipframe.sources.signals import automation_level as _level
from clipframe.sources.signals import ingest_trip_signals as _ingest
from clipframe.sources.writers import write_epoch_csvs, write_table


def automation_level(spark: SparkSession, root: str) -> DataFrame:
    """Automation level of every distinct vehicle-bus row."""
    # Rows equal in (in_path, line_no) are copies, so distinct rows are distinct lines.
    lines = distinct_lines(Study(spark, root).can_trip_rows, "acc_active", "lkas_mode")
    return lines.drop("_chunk").withColumn("automation_level", _level())


def ingest_trip_signals(spark: SparkSession, root: str, out_dir: str | None = None,
                        csv_path: str | None = None) -> DataFrame:
    """Land vehicle-bus rows as a typed frame table, partitioned by trip.

    Rows come from the landed ``can_trip_rows`` table, or from raw whole-trip
    CSV files under ``csv_path`` (columns picked by header name, line numbers
    taken from file position). Writes ``<out_dir>/trip_frames`` (Parquet, one
    folder per trip_label_share) and returns it as read back.
    """
    out = output_dir(spark, out_dir, "trip-frames")
    rows = Study(spark, root).can_trip_rows if csv_path is None else read_trip_csvs(spark, csv_path)
    frames = _ingest(rows)
    path = write_table(frames, f"{out}/trip_frames", partition_by=["trip_label_share"])
    return spark.read.schema(frames.schema).parquet(path).select(*frames.columns)


def load_trip_signal_files(spark: SparkSession, path: str) -> DataFrame:
    """Signals of whole-trip CSV files under ``path``, whatever the order and number of their columns.

    One row per data line: in_path, frame (its 0-based position in the file),
    the six signals and the automation level.
    """
    rows = read_trip_csvs(spark, path)
    return rows.select("in_path", (F.col("line_no") - 1).alias("frame"), *SIGNAL_COLUMNS, _level().alias("automation_level"))


def clip_trip_signals(spark: SparkSession, root: str, trip_frames: str | None = None) -> DataFrame:
    """Signal clip of every delivered epoch.

    With ``trip_frames``, the table that ``ingest_trip_signals`` wrote, only the trips that have an epoch are read.
    """
    return Study(spark, root, trip_frames=trip_frames).clips


def trip_clock_check(spark: SparkSession, root: str) -> DataFrame:
    """Per trip file, whether its clock agrees with its line count."""
    return sig.clock_check(Study(spark, root).can_trip_rows)


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered epoch, how much of its window has signal rows."""
    study = Study(spark, root)
    return sig.signal_coverage(study.delivered, study.clips)


def automation_share_per_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered epoch and automation level, frame count and share."""
    return sig.automation_share_per_epoch(Study(spark, root).clips)


def cut_signal_clips(spark: SparkSession, root: str, out_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Cut every delivered epoch's signal clip and write it as its own CSV.

    Writes '<out_dir>/can/30Hz/<file>.csv' per epoch: the five clip columns in
    frame order, without the frame (a reader rebuilds it from the row position
    and the start frame in the name). Returns the clip rows, which are computed
    once. ``resume`` goes on in the ``out_dir`` of a run that failed.
    """
    out = output_dir(spark, out_dir, "signal-clips")
    clips = compute_once(Study(spark, root).clips, "signal-clip-rows")
    write_epoch_csvs(
        clips, f"{out}/can/30Hz", columns=sig.CLIP_COLUMNS, order=("frame",), suffix=".csv", resume=resume
    ).count()
    return clips


def epoch_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered epoch and automation level, frame counts and signal ranges."""
    return sig.epoch_signal_summary(Study(spark, root).clips)
