"""Mediation: merge a reviewer's decisions into the aligned frames and score agreement.

A decision names an epoch frame, the two labels the reviewer saw and the
reviewer's choice. The current decision of a frame is its latest one. The
final label of a frame is the current choice, else the old label. Each label
set agrees with the reviewer when the decision sheet's label equals the
choice; frames without a usable choice count as agreeing with both sets, and
percentages are over all frames, disputed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.logic import count_true, pct_half_even
from clipframe.sources.decisions import DECISION_COLUMNS

CURRENT_COLUMNS = (*DECISION_COLUMNS, "n_versions")
MATCH_COLUMNS = ("bad_match", "old_label_match", "new_label_match")


def upsert_review_decisions(decisions: DataFrame) -> DataFrame:
    """Current decision per (file, frame): the row with the largest decided_at.

    Exact repeats count once; n_versions is the number of distinct rows of the
    frame. Ties on decided_at go to the largest (decided, reviewer, old_label,
    new_label), so the merge is deterministic. Repeats are removed with partial
    aggregation before any shuffle, so a row saved many times is never gathered
    in one task. Merging the same or older rows again gives the same result.
    """
    latest = F.max(F.struct("decided_at", "decided", "reviewer", "old_label", "new_label")).alias("_latest")
    merged = (
        decisions.select(*DECISION_COLUMNS)
        .distinct()
        .groupBy("file", "frame")
        .agg(latest, F.count(F.lit(1)).alias("n_versions"))
    )
    return merged.select(
        "file",
        "frame",
        F.col("_latest.old_label").alias("old_label"),
        F.col("_latest.new_label").alias("new_label"),
        F.col("_latest.decided").alias("decided"),
        F.col("_latest.reviewer").alias("reviewer"),
        F.col("_latest.decided_at").alias("decided_at"),
        "n_versions",
    )


def mediate(aligned: DataFrame, current: DataFrame) -> DataFrame:
    """Aligned rows with the current decision applied; keeps every aligned column.

    Adds decided (the usable choice or NULL), mediated_label, old_label_match
    and new_label_match. Decisions for frames that are not aligned are ignored.
    """
    d = current.select(
        "file",
        "frame",
        F.col("old_label").alias("_d_old"),
        F.col("new_label").alias("_d_new"),
        "decided",
    )
    joined = aligned.join(d, ["file", "frame"], "left")
    return joined.select(
        *aligned.columns,
        "decided",
        F.coalesce(F.col("decided"), F.col("old_label")).alias("mediated_label"),
        F.coalesce(F.col("_d_old") == F.col("decided"), F.lit(True)).alias("old_label_match"),
        F.coalesce(F.col("_d_new") == F.col("decided"), F.lit(True)).alias("new_label_match"),
    )


def apply_decisions(mediated: DataFrame) -> DataFrame:
    """Final label and agreement of every aligned frame: the report columns of ``mediate``."""
    return mediated.select(
        "file", "frame", "old_label", "new_label", "bad_match", "mediated_label", "old_label_match", "new_label_match"
    )


def labelled_frames(mediated: DataFrame) -> DataFrame:
    """Every aligned frame's signals with its final label."""
    return mediated.select(
        "file",
        "frame",
        "ts_micro",
        "vehicle_speed_mph",
        "steering_wheel_position_deg",
        "automation_level",
        "lateral_acceleration",
        F.col("mediated_label").alias("label"),
    )


def _unresolved() -> F.Column:
    return F.count_if(F.coalesce(F.col("bad_match"), F.lit(False)) & F.col("decided").isNull())


def agreement_summary(mediated: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """One row: for bad_match, old_label_match and new_label_match, the count and percent
    of true values, plus n_unresolved disputes. A column with any NULL has NULL
    figures; with ``skip_nulls`` they are over its other values.

    Percents are 100 * share rounded to 2 decimals, half to even; an empty
    input gives sums 0 and NULL percents.
    """
    n = F.count(F.lit(1))
    aggs = []
    for c in MATCH_COLUMNS:
        complete = F.lit(True) if skip_nulls else F.count(c) == n
        aggs.append(F.when(complete, count_true(c)).alias(f"{c}_sum"))
        aggs.append(F.when(complete, pct_half_even(count_true(c), F.count(c) if skip_nulls else n)).alias(f"{c}_pct"))
    aggs.append(_unresolved().alias("n_unresolved"))
    return mediated.agg(*aggs)


def subject_agreement(mediated: DataFrame, epochs: DataFrame) -> DataFrame:
    """Agreement statistics per subject of the epoch (NULL subjects one group).

    ``epochs`` maps file to subject_id (the delivered epochs with their trips).
    The aggregation is partial per task before the shuffle, so one subject
    with a large share of frames is not gathered raw into one task.
    """
    joined = mediated.join(epochs.select("file", "subject_id"), "file", "left")
    n = F.count(F.lit(1))
    return joined.groupBy("subject_id").agg(
        n.alias("n"),
        count_true("old_label_match").alias("old_label_match_sum"),
        pct_half_even(count_true("old_label_match"), n).alias("old_label_match_pct"),
        count_true("new_label_match").alias("new_label_match_sum"),
        pct_half_even(count_true("new_label_match"), n).alias("new_label_match_pct"),
        _unresolved().alias("n_unresolved"),
    )


def unresolved_disputes(worklist: DataFrame, current: DataFrame) -> DataFrame:
    """Worklist rows without a usable current decision."""
    decided = current.where(F.col("decided").isNotNull()).select("file", "frame")
    return worklist.join(decided, ["file", "frame"], "left_anti").select(
        "file", "frame", "media_frame", "old_label", "new_label"
    )


def reviewer_summary(current: DataFrame, aligned: DataFrame) -> DataFrame:
    """Per reviewer, how current decisions on disputed frames split: old, new, other, blank."""
    disputed = aligned.where("bad_match").select("file", "frame").distinct()
    on_worklist = current.join(disputed, ["file", "frame"], "left_semi")
    is_old = F.coalesce(F.col("decided") == F.col("old_label"), F.lit(False))
    is_new = F.coalesce(F.col("decided") == F.col("new_label"), F.lit(False)) & ~is_old
    blank = F.col("decided").isNull()
    return on_worklist.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_old).alias("n_old"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(~blank & ~is_old & ~is_new).alias("n_other"),
        F.count_if(blank).alias("n_blank"),
    )


def stale_decisions(current: DataFrame, aligned: DataFrame) -> DataFrame:
    """Current decisions for frames that aren't disputed, and whether the frame is aligned at all."""
    frames = aligned.groupBy("file", "frame").agg(F.bool_or(F.coalesce("bad_match", F.lit(False))).alias("_disputed"))
    return current.join(frames, ["file", "frame"], "left").where(~F.coalesce("_disputed", F.lit(False))).select(
        "file", "frame", "reviewer", "decided", "decided_at", F.col("_disputed").isNotNull().alias("aligned")
    )
