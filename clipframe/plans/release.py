"""Release job and reports on glances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import release as rel
from clipframe.operators import signals as sig
from clipframe.plans.common import Study, compute_once, output_dir
from clipframe.sources.writers import write_table


def release_labelled_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole release job: one clean, final-labelled row per epoch frame.

    Writes ``<out_dir>/released``, which is returned as read back, and
    ``<out_dir>/held_back`` with the frames that are incomplete, conflicting or
    still disputed, each with its reasons.
    """
    out = output_dir(spark, out_dir, "release")
    judged = compute_once(rel.judge_frames(Study(spark, root).mediated), "judged-frames")
    write_table(judged.where(F.size("reasons") > 0), f"{out}/held_back")
    released = judged.where(F.size("reasons") == 0).drop("reasons")
    return spark.read.schema(released.schema).parquet(write_table(released, f"{out}/released"))


def _released(spark: SparkSession, root: str, released: str | None) -> DataFrame:
    return release_labelled_dataset(spark, root) if released is None else spark.read.parquet(released)


def glance_by_automation_level(spark: SparkSession, root: str, released: str | None = None) -> DataFrame:
    """How drivers divide their glances at each automation level.

    ``released`` is the path of a finished release; without it the release job runs first.
    """
    return rel.glance_by_automation_level(_released(spark, root, released), Study(spark, root).delivered_trips)


def eyes_off_road(spark: SparkSession, root: str) -> DataFrame:
    """Per driver, how much and how long they look away from the road."""
    return rel.eyes_off_road(glance_episodes(spark, root), Study(spark, root).delivered_trips)


def gaze_around_automation_changes(spark: SparkSession, root: str, released: str | None = None) -> DataFrame:
    """Where drivers look in the seconds before and after each kind of automation change."""
    study = Study(spark, root)
    changes = sig.automation_changes(study.can_trip_rows)
    return rel.gaze_around_changes(changes, study.delivered, _released(spark, root, released))


def _final_labels(study: Study) -> DataFrame:
    return study.mediated.select("file", "frame", F.col("mediated_label").alias("label"))


def glance_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Where the driver looked, from which frame to which, and for how long."""
    return rel.glance_episodes(_final_labels(Study(spark, root)))


def label_set_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement between each two label sets, also corrected for chance."""
    return rel.label_set_agreement(Study(spark, root).aligned)


def overlapping_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs that share frames of one trip, and where their final labels contradict each other."""
    study = Study(spark, root)
    return rel.overlapping_epochs(study.delivered, compute_once(_final_labels(study), "final-labels"))
