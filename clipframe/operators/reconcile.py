"""Reconciling label sets: align signals with old, new and mediation labels per frame.

The alignment is a full outer join of four sources on (file, frame) in which a
frame repeated within a source multiplies rows. Three chained full joins
would shuffle the rows six times; here the four sources are stacked, grouped
once by (file, frame) and expanded back into the joined rows. The grouping
is hashed on (file, frame) with partial aggregation before the shuffle, so a
label file with far more rows than its epoch window still spreads over many
tasks. Per-epoch reports aggregate partially as well; only the worklist's
numbering, which is an order within one epoch, gathers an epoch's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.functions.logic import any3, trim_space
from clipframe.functions.timecode import frames_to_millis, millis_to_clock
from clipframe.operators.signals import CLIP_COLUMNS, FPS

LABEL_SETS = ("old", "new", "mediation")
ALIGNED_COLUMNS = (
    "file",
    "frame",
    *CLIP_COLUMNS,
    "old_label",
    "new_label",
    "mediation_label",
    "bad_frame",
    "bad_match",
    "source_rank",
)
# Declared schema of a saved aligned frame table.
ALIGNED_SCHEMA = (
    "file string, frame bigint, ts_micro double, vehicle_speed_mph double, steering_wheel_position_deg double, "
    "automation_level string, lateral_acceleration double, old_label string, new_label string, "
    "mediation_label string, bad_frame boolean, bad_match boolean, source_rank int"
)


def align_frames(clip_rows: DataFrame, labels: DataFrame, delivered: DataFrame) -> DataFrame:
    """Frame-by-frame alignment of each delivered epoch's signal clip and three label sets.

    ``clip_rows`` are the cut signal rows (file, in_path, line_no, frame and the
    clip columns; a line landed twice counts once), ``labels`` the tagged label
    rows (label_set, file, frame, label) and ``delivered`` the epoch files.
    Output: file, frame, the five clip columns (NULL without a signal row),
    old_label, new_label, mediation_label, bad_frame, bad_match, source_rank.

    bad_frame: no signal, or a missing or NULL label of any set. bad_match:
    old_label <> new_label exactly, NULL if either is NULL. source_rank: 1 when
    a signal row holds the frame, else 2, 3, 4 for the first label set that does.
    """
    sig = F.struct("in_path", "line_no", *CLIP_COLUMNS)
    signals = clip_rows.select("file", "frame", F.lit(0).alias("_src"), sig.alias("_sig"),
                               F.lit(None).cast("string").alias("_label"))
    kept = labels.join(delivered.select("file"), "file", "left_semi")
    code = F.when(F.col("label_set") == "old", 1).when(F.col("label_set") == "new", 2).when(
        F.col("label_set") == "mediation", 3
    )
    tagged = kept.select(
        "file",
        "frame",
        code.alias("_src"),
        F.lit(None).cast(signals.schema["_sig"].dataType).alias("_sig"),
        F.col("label").alias("_label"),
    ).where(F.col("_src").isNotNull())
    stacked = signals.unionByName(tagged)
    # A landed line repeated within a file is one struct in the set; label rows
    # keep their multiplicity, wrapped in a struct so a NULL label still counts.
    grouped = stacked.groupBy("file", "frame").agg(
        F.collect_set(F.when(F.col("_src") == 0, F.col("_sig"))).alias("_sigs"),
        *[
            F.collect_list(F.when(F.col("_src") == i, F.struct(F.col("_label").alias("v")))).alias(f"_{name}")
            for i, name in enumerate(LABEL_SETS, start=1)
        ],
    )
    rank = (
        F.when(F.size("_sigs") > 0, 1)
        .when(F.size("_old") > 0, 2)
        .when(F.size("_new") > 0, 3)
        .otherwise(4)
        .cast("int")
    )
    expanded = (
        grouped.withColumn("source_rank", rank)
        .withColumn("_s", F.explode_outer("_sigs"))
        .withColumn("_o", F.explode_outer("_old"))
        .withColumn("_n", F.explode_outer("_new"))
        .withColumn("_m", F.explode_outer("_mediation"))
    )
    old, new, med = F.col("_o.v"), F.col("_n.v"), F.col("_m.v")
    return expanded.select(
        "file",
        "frame",
        *[F.col(f"_s.{c}").alias(c) for c in CLIP_COLUMNS],
        old.alias("old_label"),
        new.alias("new_label"),
        med.alias("mediation_label"),
        (F.col("_s.ts_micro").isNull() | old.isNull() | new.isNull() | med.isNull()).alias("bad_frame"),
        (old != new).alias("bad_match"),
        "source_rank",
    )


def epoch_status(aligned: DataFrame) -> DataFrame:
    """Per aligned epoch: n rows, any bad frame, and three-valued any of bad_match."""
    return aligned.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or("bad_frame").alias("bad_frames"),
        any3("bad_match").alias("bad_matches"),
    )


def disagreement_worklist(aligned: DataFrame, fps: int = FPS) -> DataFrame:
    """Frames where old and new labels disagree, with their position and time in the epoch video.

    All aligned rows of an epoch are numbered from 1 in (source_rank, frame)
    order first, then disagreements are kept. media_time is media_frame / fps
    seconds truncated to milliseconds, as 'HH:MM:SS.mmm'.
    """
    # Rows sharing a frame are ordered by their labels, so numbering is reproducible.
    w = Window.partitionBy("file").orderBy(
        "source_rank",
        "frame",
        F.col("old_label").asc_nulls_first(),
        F.col("new_label").asc_nulls_first(),
        F.col("mediation_label").asc_nulls_first(),
    )
    numbered = aligned.withColumn("media_frame", F.row_number().over(w).cast("bigint"))
    return numbered.where(F.col("bad_match")).select(
        "file",
        "frame",
        "media_frame",
        millis_to_clock(frames_to_millis(F.col("media_frame"), fps)).alias("media_time"),
        "old_label",
        "new_label",
    )


def bad_frame_reasons(aligned: DataFrame) -> DataFrame:
    """Per aligned epoch: rows lacking a signal or a label of each set."""
    return aligned.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ts_micro").isNull()).alias("n_no_signal"),
        F.count_if(F.col("old_label").isNull()).alias("n_no_old"),
        F.count_if(F.col("new_label").isNull()).alias("n_no_new"),
        F.count_if(F.col("mediation_label").isNull()).alias("n_no_mediation"),
    )


def label_confusion(aligned: DataFrame) -> DataFrame:
    """Counts of each (old_label, new_label) pair over aligned rows with both labels."""
    return (
        aligned.where(F.col("old_label").isNotNull() & F.col("new_label").isNotNull())
        .groupBy("old_label", "new_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_label_frames(labels: DataFrame) -> DataFrame:
    """(label_set, file, frame) listed more than once, with the number of distinct labels."""
    return (
        labels.groupBy("label_set", "file", "frame")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("n_labels"))
        .where(F.col("n_rows") > 1)
    )


def label_variants(labels: DataFrame) -> DataFrame:
    """Spellings of a label that differ only in case or surrounding white space.

    norm = trimmed, lower-cased label. One row per (label_set, norm, label) for
    norms with more than one distinct spelling across all sets; n = rows of
    that set with that exact label.
    """
    counts = (
        labels.where(F.col("label").isNotNull())
        .withColumn("norm", F.lower(trim_space("label")))
        .groupBy("label_set", "norm", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spellings = counts.groupBy("norm").agg(F.count_distinct("label").alias("_k")).where(F.col("_k") > 1)
    return counts.join(spellings.select("norm"), "norm", "left_semi").select("label_set", "norm", "label", "n")
