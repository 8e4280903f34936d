"""Vehicle-bus signals cut into epoch windows, and reports over them.

An epoch is the inclusive frame range [start_frame, start_frame + length - 1]
of a trip. Cutting every epoch from its trip is a range join. Comparing each
frame with every epoch of its trip would be quadratic in a long trip, so both
sides are keyed by ``floor(frame / length)``: an epoch touches one or two such
buckets, a frame exactly one. The equi-join on (trip, bucket) followed by the
range test is exact, and a long trip spreads over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.functions.names import split_delivered
from clipframe.functions.timecode import frames_to_millis, millis_to_seconds
from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.sources.signals import ROWS_PER_CHUNK, automation_level, in_chunks, trip_label_of

EPOCH_FRAMES = 600
FPS = 30
CLIP_COLUMNS = (
    "ts_micro",
    "vehicle_speed_mph",
    "steering_wheel_position_deg",
    "automation_level",
    "lateral_acceleration",
)


def epoch_windows(delivered: DataFrame) -> DataFrame:
    """(file, trip_label_share, start_frame) of delivered epoch names with a start frame."""
    return delivered.select("file", *[c.alias(n) for n, c in split_delivered("file").items()]).where(
        F.col("start_frame").isNotNull()
    )


def in_windows(rows: DataFrame, epochs: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """``rows`` (trip_label_share, frame, ...) with the ``file`` of each epoch whose window holds them."""
    first = F.floor(F.col("start_frame") / F.lit(length))
    last = F.floor((F.col("start_frame") + F.lit(length - 1)) / F.lit(length))
    buckets = epochs.select("file", "trip_label_share", "start_frame", F.explode(F.sequence(first, last)).alias("_bucket"))
    joined = rows.withColumn("_bucket", F.floor(F.col("frame") / F.lit(length))).join(buckets, ["trip_label_share", "_bucket"])
    return joined.where(F.col("frame").between(F.col("start_frame"), F.col("start_frame") + F.lit(length - 1)))


def clip_rows(can_trip_rows: DataFrame, epochs: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """Landed signal rows inside each epoch window, one row per (epoch, landed row).

    Lines landed twice are still repeated here; callers deduplicate on
    (file, in_path, line_no) together with their own grouping, so no extra
    shuffle is spent on it. Overlapping epochs each get the row.
    """
    # Only the join keys are computed on every landed row; the automation level
    # is derived after the join, on the rows that fall inside an epoch.
    rows = can_trip_rows.select(
        "in_path", "line_no", "ts_micro", "vehicle_speed_mph", "steering_wheel_position_deg",
        "lateral_acceleration", "acc_active", "lkas_mode",
        trip_label_of("in_path").alias("trip_label_share"),
        (F.col("line_no") - F.lit(1)).cast("bigint").alias("frame"),
    )
    return in_windows(rows, epochs, length).withColumn("automation_level", automation_level()).select(
        "file", "in_path", "line_no", "frame", *CLIP_COLUMNS
    )


def clip_frame_rows(trip_frames: DataFrame, epochs: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """As ``clip_rows``, from the frame table that ``ingest_trip_signals`` landed.

    That table is partitioned by trip, so Spark reads only the folders of trips that have an epoch.
    """
    rows = trip_frames.select("in_path", "trip_label_share", "frame", *CLIP_COLUMNS)
    return in_windows(rows, epochs, length).select("file", "in_path", (F.col("frame") + 1).alias("line_no"), "frame", *CLIP_COLUMNS)


def automation_changes(can_trip_rows: DataFrame) -> DataFrame:
    """(trip_label_share, frame, from_level, to_level) of every change of the automation level.

    Rows without a state code are passed over. Lines are compared within chunks of
    ``ROWS_PER_CHUNK`` and chunk ends with each other, so a long trip spreads over tasks.
    A line sent twice stands beside its copy, which has the same level, so it makes no change.
    """
    known = can_trip_rows.where("acc_active is not null and lkas_mode is not null")
    rows = in_chunks(known.select("in_path", "line_no", automation_level().alias("to_level")), ROWS_PER_CHUNK)
    inside = Window.partitionBy("in_path", "_chunk").orderBy("line_no", "to_level")
    rows = rows.withColumns({"from_level": F.lag("to_level").over(inside), "_next": F.lead("to_level").over(inside)})
    # Left are changes and the ends of chunks, which have no line before or after them.
    found = rows.where("from_level is null or _next is null or from_level <> to_level")
    trip = Window.partitionBy("in_path").orderBy("_chunk", "line_no", "to_level", F.col("from_level").isNotNull())
    changes = found.withColumn("from_level", F.coalesce("from_level", F.lag("to_level").over(trip))).where("from_level <> to_level")
    return changes.select(trip_label_of("in_path").alias("trip_label_share"), (F.col("line_no") - 1).alias("frame"), "from_level", "to_level")


def clock_check(can_trip_rows: DataFrame, fps: int = FPS) -> DataFrame:
    """Per trip file: lines, lost lines, steps back of the clock, and its largest drift from the line count in seconds.

    Lines whose clock isn't a finite number count as lines only. Lines are compared in
    chunks, as in ``automation_changes``. Of a chunk only the lines that drift most to
    either side are compared with the first line of the file, so the lines are shuffled once.
    """
    ts, line = F.col("ts_micro"), F.col("line_no")
    finite = ~F.isnan(ts) & (F.abs(ts) != float("inf"))
    inside = Window.partitionBy("in_path", "_chunk").orderBy("line_no", "ts_micro")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def drift(ts: Column, line: Column, first_ts: Column, first_line: Column) -> Column:
        return (ts - first_ts) / 1_000_000 - (line - first_line) / fps

    lines = in_chunks(can_trip_rows.select("in_path", "line_no", "ts_micro"), ROWS_PER_CHUNK).select(
        "*", F.when(finite, line).alias("_line"),
        (~F.struct(line, ts).eqNullSafe(F.lag(F.struct(line, ts)).over(inside))).alias("_new"),
        (finite & (ts < F.last(F.when(finite, ts), ignorenulls=True).over(before))).alias("_back"),
        F.first(F.when(finite, ts), ignorenulls=True).over(so_far).alias("_ts0"),
        F.first(F.when(finite, line), ignorenulls=True).over(so_far).alias("_line0"),
    ).withColumn("_drift", F.when(finite, drift(ts, line, F.col("_ts0"), F.col("_line0"))))
    chunks = lines.groupBy("in_path", "_chunk").agg(
        F.count_if("_new").alias("_n"), F.min("line_no").alias("_from"), F.max("line_no").alias("_to"), F.count_if("_back").alias("_back"),
        F.min_by("ts_micro", "_line").alias("_first"), F.min("_line").alias("_first_line"), F.max_by("ts_micro", "_line").alias("_last"),
        *[by(value, "_drift").alias(f"{name}_{value}") for name, by in (("low", F.min_by), ("high", F.max_by)) for value in ("ts_micro", "line_no")],
    )
    trip = Window.partitionBy("in_path").orderBy("_chunk")
    until = trip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = F.col("_first") < F.last("_last", ignorenulls=True).over(trip.rowsBetween(Window.unboundedPreceding, -1))
    start = [F.first(name, ignorenulls=True).over(until) for name in ("_first", "_first_line")]
    drifts = [F.abs(drift(F.col(f"{name}_ts_micro"), F.col(f"{name}_line_no"), *start)) for name in ("low", "high")]
    return chunks.select("*", across.alias("_across"), F.greatest(*drifts).alias("_drift")).groupBy("in_path").agg(
        F.sum("_n").alias("n_lines"), (F.max("_to") - F.min("_from") + 1 - F.sum("_n")).alias("n_lost"),
        (F.sum("_back") + F.count_if("_across")).alias("n_back"), F.max("_drift").alias("max_drift_s"),
    )


def clip_trip_signals(rows: DataFrame) -> DataFrame:
    """Signal clip of every epoch: file, frame and the five clip columns, one row per trip line, from ``clip_rows``.

    Lines landed twice are identical rows, so ``distinct`` removes them; it
    deduplicates within each task before hashing on the whole row.
    """
    return rows.distinct().select("file", "frame", *CLIP_COLUMNS)


def signal_coverage(delivered: DataFrame, clips: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """Per delivered epoch (also those without rows): how much of its window has signal rows."""
    stats = clips.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        F.count_if(F.col("vehicle_speed_mph").isNull()).alias("n_null_speed"),
    )
    out = delivered.select("file").join(stats, "file", "left")
    n = F.coalesce(F.col("n_frames"), F.lit(0)).cast("bigint")
    return out.select(
        "file",
        n.alias("n_frames"),
        "first_frame",
        "last_frame",
        (F.lit(length) - n).cast("bigint").alias("n_missing"),
        (n < F.lit(length)).alias("short"),
        F.coalesce(F.col("n_null_speed"), F.lit(0)).cast("bigint").alias("n_null_speed"),
    )


def automation_share_per_epoch(clips: DataFrame) -> DataFrame:
    """Per epoch and automation level present: frame count and share of the epoch's clip frames."""
    counts = clips.groupBy("file", "automation_level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("file"))
    return counts.select("file", "automation_level", "n", (F.col("n") / total).cast("double").alias("share"))


def epoch_signal_summary(clips: DataFrame) -> DataFrame:
    """Per epoch and automation level: frames and the range of each signal.

    NULL values are skipped; NaN lateral accelerations are counted apart and
    left out of its range. Only exact statistics are reported (no means, whose
    last digits depend on summation order). Aggregates are partial per task,
    so an epoch is never gathered raw.
    """
    lat = F.col("lateral_acceleration")
    lat_ok = F.when(~F.isnan(lat), lat)
    return clips.groupBy("file", "automation_level").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if(F.col("vehicle_speed_mph").isNull()).alias("n_null_speed"),
        F.min("vehicle_speed_mph").alias("speed_min"),
        F.max("vehicle_speed_mph").alias("speed_max"),
        F.min("steering_wheel_position_deg").alias("steering_min"),
        F.max("steering_wheel_position_deg").alias("steering_max"),
        F.min(lat_ok).alias("lateral_min"),
        F.max(lat_ok).alias("lateral_max"),
        F.count_if(F.isnan(lat)).alias("n_nan_lateral"),
    )


def plan_video_clips(missing: DataFrame, fps: int = FPS, seconds: int = EPOCH_FRAMES // FPS,
                     layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Cut list for missing 4-panel videos: file, vid_path, start_time, duration_s, out_path.

    start_time is (start_frame - 1) / fps seconds truncated to whole
    milliseconds in integer arithmetic, and never below 0.
    """
    parts = split_delivered("file")
    ms = frames_to_millis(parts["start_frame"] - F.lit(1), fps)
    return missing.select(
        "file",
        F.concat(F.lit(layout.trip_videos + "/"), parts["trip_label_share"], F.lit(".mp4")).alias("vid_path"),
        millis_to_seconds(F.when(ms < 0, F.lit(0)).otherwise(ms)).alias("start_time"),
        F.lit(seconds).cast("int").alias("duration_s"),
        F.concat(F.lit(layout.videos_4panel + "/"), F.col("file"), F.lit(".mp4")).alias("out_path"),
    )
