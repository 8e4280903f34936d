"""The released dataset and what it says about glances.

A glance target is a label without surrounding white space, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.functions.logic import blank_to_null, pct_half_even
from clipframe.operators.signals import CLIP_COLUMNS, EPOCH_FRAMES, epoch_windows, in_windows

#: Glance target of a driver who watches the road, and targets that say nothing about where they look.
ON_ROAD = "road_ahead"
UNKNOWN_TARGETS = ("no eyes visible", "not_codable", "not_annotatable", "not_annotated")


def glance_target(label: Column) -> Column:
    """Where a label says the driver looked; NULL for a NULL or blank label."""
    return F.lower(blank_to_null(label))


def judge_frames(mediated: DataFrame) -> DataFrame:
    """One row per (file, frame): signals, final label and the reasons to hold the frame back.

    ``incomplete``: a source is missing. ``conflicting``: the frame's rows
    differ in a signal or the label. ``unresolved``: a reviewer hasn't decided
    yet. Rows that merely repeat are one frame.
    """
    values = [*CLIP_COLUMNS, "label"]
    disputed = F.coalesce("bad_match", F.lit(False)) & F.col("decided").isNull()
    variants = (
        mediated.withColumn("label", F.col("mediated_label")).groupBy("file", "frame", *values)
        .agg(F.bool_or(F.coalesce("bad_frame", F.lit(False))).alias("incomplete"), F.bool_or(disputed).alias("unresolved"))
    )
    frames = variants.groupBy("file", "frame").agg(
        F.min(F.struct(*values)).alias("row"), F.bool_or("incomplete").alias("incomplete"),
        F.bool_or("unresolved").alias("unresolved"), (F.count("*") > 1).alias("conflicting"),
    )
    reasons = [F.when(F.col(c), F.lit(c)) for c in ("incomplete", "conflicting", "unresolved")]
    return frames.select(
        "file", "frame", "row.*", F.array_compact(F.array(*reasons)).alias("reasons")
    )


def glance_by_automation_level(released: DataFrame, epochs: DataFrame) -> DataFrame:
    """Per automation level and glance target: frames, share of the level's frames, and drivers.

    Counts are made per epoch before subjects join, so few rows are shuffled.
    """
    counts = (
        released.select("automation_level", "file", glance_target(F.col("label")).alias("target")).where("target is not null")
        .groupBy("automation_level", "target", "file").agg(F.count("*").alias("n"))
    )
    found = (
        counts.join(epochs.select("file", "subject_id"), "file", "left").groupBy("automation_level", "target")
        .agg(F.sum("n").alias("n_frames"), F.count_distinct("subject_id").alias("n_subjects"))
    )
    total = F.sum("n_frames").over(Window.partitionBy("automation_level"))
    return found.select("automation_level", "target", "n_frames", (F.col("n_frames") / total).alias("share"), "n_subjects")


def frame_targets(final: DataFrame) -> DataFrame:
    """(file, frame, target) of the frames whose labels name one target; others have no row."""
    target = F.col("target")
    named = final.select("file", "frame", glance_target(F.col("label")).alias("target")).where("target is not null")
    return named.groupBy("file", "frame").agg(F.min(target).alias("target"), F.max(target).alias("_other")).where(
        "target = _other"
    ).drop("_other")


def glance_episodes(final: DataFrame, frames_per_second: int = 30) -> DataFrame:
    """Glances: longest runs of consecutive frames of an epoch with the same target."""
    order = Window.partitionBy("file", "target").orderBy("frame")
    runs = frame_targets(final).withColumn("_run", F.col("frame") - F.row_number().over(order))
    found = runs.groupBy("file", "target", "_run").agg(F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame"))
    length = F.col("last_frame") - F.col("first_frame") + 1
    return found.select("file", "target", "first_frame", "last_frame", length.alias("n_frames"), (length / frames_per_second).alias("duration_s"))


def eyes_off_road(glances: DataFrame, epochs: DataFrame, frames_per_second: int = 30, long_frames: int = 60) -> DataFrame:
    """Per driver: share of frames off the road, and the number and length of looks away.

    A look away is a chain of glances off the road without a gap, whatever they
    turn to. Frames that can't be coded are neither on nor off the road.
    """
    seen = glances.where(~F.col("target").isin(*UNKNOWN_TARGETS)).withColumn("_off", F.col("target") != ON_ROAD)
    order = Window.partitionBy("file").orderBy("first_frame")
    begins = ~F.coalesce(F.lag("last_frame").over(order) == F.col("first_frame") - 1, F.lit(False))
    away = seen.where("_off").withColumn("_look", F.when(begins, 1).otherwise(0))
    away = away.withColumn("_look", F.sum("_look").over(order)).groupBy("file", "_look").agg(F.sum("n_frames").alias("n"))
    looks = away.groupBy("file").agg(F.count("*").alias("looks"), F.count_if(F.col("n") > long_frames).alias("long"), F.max("n").alias("longest"))
    frames = seen.groupBy("file").agg(F.sum("n_frames").alias("n"), F.sum(F.when(F.col("_off"), F.col("n_frames")).otherwise(0)).alias("off"))
    every = glances.select("file").distinct().join(frames, "file", "left").join(looks, "file", "left").na.fill(0, ["n", "off", "looks", "long"])
    n = F.sum("n")
    return every.join(epochs.select("file", "subject_id"), "file", "left").groupBy("subject_id").agg(
        n.alias("n_frames"), F.when(n > 0, F.sum("off") / n).alias("off_share"), F.sum("looks").alias("n_looks"),
        F.sum("long").alias("n_long"), (F.max("longest") / frames_per_second).alias("longest_s"),
    )


def gaze_around_changes(changes: DataFrame, delivered: DataFrame, released: DataFrame, frames_per_second: int = 30) -> DataFrame:
    """Glance targets by whole seconds before and after each kind of automation change.

    ``changes`` are rows of ``automation_changes``. A change counts in every
    epoch whose window holds it, and meets that epoch's frames only.
    """
    held = in_windows(changes, epoch_windows(delivered)).select("file", "from_level", "to_level", F.col("frame").alias("_at"))
    targets = released.select("file", "frame", glance_target(F.col("label")).alias("target")).where("target is not null")
    offset = F.floor((F.col("frame") - F.col("_at")) / frames_per_second).alias("offset_s")
    kind = ["from_level", "to_level", "offset_s"]
    counts = held.join(targets, "file").groupBy("from_level", "to_level", offset, "target").agg(F.count("*").alias("n_frames"))
    return counts.withColumn("share", F.col("n_frames") / F.sum("n_frames").over(Window.partitionBy(*kind)))


def label_set_agreement(aligned: DataFrame) -> DataFrame:
    """For each two label sets, how often they differ and Cohen's kappa, over frames that both label.

    The frames are counted per combination of labels first; the rest works on
    those few rows. Two sets without a common frame have n = 0 and NULL figures.
    """
    names = ("old", "new", "mediation")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    combinations = aligned.groupBy(*[f"{n}_label" for n in names]).agg(F.count("*").alias("n"))
    both = [F.struct(F.lit(a).alias("set_a"), F.lit(b).alias("set_b"), F.col(f"{a}_label").alias("a"), F.col(f"{b}_label").alias("b")) for a, b in pairs]
    counts = combinations.select("n", F.inline(F.array(*both))).where("a is not null and b is not null")
    counts = counts.groupBy("set_a", "set_b", "a", "b").agg(F.sum("n").alias("n"))
    keys = ["set_a", "set_b"]
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("a") != F.col("b"), F.col("n")).otherwise(0)).alias("n_disagree"))
    of_a = counts.groupBy(*keys, F.col("a").alias("label")).agg(F.sum("n").alias("n_a"))
    of_b = counts.groupBy(*keys, F.col("b").alias("label")).agg(F.sum("n").alias("n_b"))
    chance = of_a.join(of_b, [*keys, "label"]).groupBy(*keys).agg(F.sum(F.col("n_a").cast("double") * F.col("n_b")).alias("chance"))
    every = aligned.sparkSession.createDataFrame(pairs, "set_a string, set_b string")
    found = every.join(totals, keys, "left").join(chance, keys, "left").na.fill(0, ["n", "n_disagree", "chance"])
    squared = F.col("n").cast("double") * F.col("n")
    equal = (F.col("n") - F.col("n_disagree")).cast("double") * F.col("n")
    kappa = F.when(squared > F.col("chance"), (equal - F.col("chance")) / (squared - F.col("chance")))
    return found.select(*keys, "n", "n_disagree", pct_half_even(F.col("n_disagree"), F.col("n")).alias("disagree_pct"), kappa.alias("kappa"))


def overlapping_epochs(delivered: DataFrame, final: DataFrame, length: int = EPOCH_FRAMES) -> DataFrame:
    """Pairs of epochs that share frames of a trip, and on how many of those their targets differ.

    Epochs meet by window number, so a long trip spreads over many join keys.
    """
    window = F.floor(F.col("start_frame") / length)
    epochs = epoch_windows(delivered)
    first = epochs.select("trip_label_share", F.col("file").alias("file_a"), F.col("start_frame").alias("start_a"), F.explode(F.array(window, window + 1)).alias("_window"))
    second = epochs.select("trip_label_share", F.col("file").alias("file_b"), F.col("start_frame").alias("start_b"), window.alias("_window"))
    later = (F.col("start_b") > F.col("start_a")) | ((F.col("start_b") == F.col("start_a")) & (F.col("file_b") > F.col("file_a")))
    pairs = first.join(second, ["trip_label_share", "_window"]).where(later & (F.col("start_b") - F.col("start_a") < length))
    pairs = pairs.select("file_a", "file_b", "trip_label_share", "start_b", (F.col("start_a") + length - F.col("start_b")).cast("bigint").alias("n_shared"))
    targets = frame_targets(final)
    of_a = targets.select(F.col("file").alias("file_a"), "frame", F.col("target").alias("_a"))
    of_b = targets.select(F.col("file").alias("file_b"), "frame", F.col("target").alias("_b"))
    compared = (
        pairs.join(of_a, "file_a").where((F.col("frame") >= F.col("start_b")) & (F.col("frame") < F.col("start_b") + F.col("n_shared")))
        .join(of_b, ["file_b", "frame"]).groupBy("file_a", "file_b")
        .agg(F.count("*").alias("n_compared"), F.count_if(F.col("_a") != F.col("_b")).alias("n_differ"))
    )
    return pairs.drop("start_b").join(compared, ["file_a", "file_b"], "left").na.fill(0, ["n_compared", "n_differ"])
