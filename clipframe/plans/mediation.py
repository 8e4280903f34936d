"""Mediation job and reports: merge reviewer decisions, score agreement, write final labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.operators import mediation as med
from clipframe.operators import reconcile as rec
from clipframe.plans.common import Study, compute_once, output_dir
from clipframe.plans.reconcile import reconcile_label_sets
from clipframe.sources.decisions import conflicting_decisions, read_decision_sheet, read_decision_sheets
from clipframe.sources.decisions import read_decisions as _read_decisions
from clipframe.sources.tables import SCHEMAS
from clipframe.sources.writers import is_complete, read_latest, write_epoch_csvs, write_table, write_version


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The reviewer's decision rows with the choice normalized as ``decided``."""
    return Study(spark, root).decisions


def upsert_review_decisions(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the decision sheet into the current-decisions table and return the current table.

    The table keeps every distinct decision row as versioned history under
    ``table_dir``; each merge writes a new version holding the union of the
    previous history and the new rows, so an older decision never replaces a
    newer one and merging the same rows again changes nothing. The current
    decisions, one row per (file, frame), are saved as the newest version under
    ``<table_dir>/current``.
    """
    out = output_dir(spark, table_dir, "current-decisions")
    incoming = Study(spark, root).decisions
    previous = read_latest(spark, f"{out}/history", incoming.schema)
    history = incoming if previous is None else previous.select(*incoming.columns).unionByName(incoming)
    written = write_version(history.distinct(), f"{out}/history")
    current = med.upsert_review_decisions(spark.read.schema(history.schema).parquet(written))
    return spark.read.schema(current.schema).parquet(write_version(current, f"{out}/current"))


def apply_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Final label of every aligned frame and whether each label set agreed with the reviewer."""
    return med.apply_decisions(Study(spark, root).mediated)


def agreement_summary(spark: SparkSession, root: str, skip_nulls: bool = False) -> DataFrame:
    """One-row agreement statistics over all aligned frames."""
    return med.agreement_summary(Study(spark, root).mediated, skip_nulls)


def subject_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement statistics per subject."""
    study = Study(spark, root)
    return med.subject_agreement(study.mediated, study.delivered_trips)


def unresolved_disputes(spark: SparkSession, root: str) -> DataFrame:
    """Worklist frames without a usable reviewer decision."""
    study = Study(spark, root)
    return med.unresolved_disputes(study.worklist, study.current_decisions)


def reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer, how current decisions on disputed frames split."""
    study = Study(spark, root)
    return med.reviewer_summary(study.current_decisions, study.aligned)


def stale_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Current decisions for frames that are not disputed."""
    study = Study(spark, root)
    return med.stale_decisions(study.current_decisions, study.aligned)


def labelled_frames(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The delivered dataset: aligned frames' signals with their final label.

    Writes the table partitioned by epoch file under ``<out_dir>/labelled_frames``
    and returns it as read back. Rows are dealt out by file, so each epoch's folder
    is written by one task.
    """
    out = output_dir(spark, out_dir, "labelled-frames")
    frames = med.labelled_frames(Study(spark, root).mediated)
    path = write_table(frames.repartition("file"), f"{out}/labelled_frames", partition_by=["file"])
    return spark.read.schema(frames.schema).parquet(path).select(*frames.columns)


def mediate_final_labels(spark: SparkSession, root: str, out_dir: str | None = None,
                         aligned_path: str | None = None, layout: Layout = DEFAULT_LAYOUT,
                         sheet_path: str | None = None, resume: bool = False) -> DataFrame:
    """Whole mediation job; returns (file, frame, label) of every aligned frame.

    Reads the aligned table saved by the reconcile job (``aligned_path``; when
    absent the reconcile job is run first into ``out_dir``) and the decisions,
    both with declared schemas; takes the latest decision per frame; writes one
    '<file>_glance.csv' (frame, label, in frame order) per epoch under
    ``annotation/mediated`` and saves the agreement summary under
    ``agreement_summary``. Decisions come from the landed table, or from a
    filled-in decision sheet (CSV) at ``sheet_path``. ``resume`` goes on in the
    ``out_dir`` of a run that failed; finished tables there are used as they are.
    """
    out = output_dir(spark, out_dir, "mediate")
    if aligned_path is None:
        aligned_path = f"{out}/reconcile/aligned"
        if not (resume and is_complete(spark, aligned_path)):
            reconcile_label_sets(spark, root, f"{out}/reconcile", layout)
    aligned = spark.read.schema(rec.ALIGNED_SCHEMA).parquet(aligned_path)
    if sheet_path is None:
        sheet = spark.read.schema(SCHEMAS["review_decisions"]).parquet(f"{root.rstrip('/')}/review_decisions.parquet")
    else:
        sheet = read_decision_sheet(spark, sheet_path)
    decisions = _read_decisions(sheet)
    mediated = compute_once(med.mediate(aligned, med.upsert_review_decisions(decisions)), "mediated-frames")
    if not (resume and is_complete(spark, f"{out}/agreement_summary")):
        write_table(med.agreement_summary(mediated), f"{out}/agreement_summary")
    final = mediated.select("file", "frame", mediated["mediated_label"].alias("label"))
    write_epoch_csvs(final, f"{out}/annotation/mediated", resume=resume).count()
    return final


def merge_decision_sheets(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Whole merge job for the sheets in the folder ``path``: the frames whose chosen labels conflict.

    Saves all sheets' rows, with the choice normalized as ``decided``, under
    ``<out_dir>/decisions`` and the conflicts, which are returned, under ``<out_dir>/conflicts``.
    """
    out = output_dir(spark, out_dir, "merge-sheets")
    decisions = _read_decisions(read_decision_sheets(spark, path))
    decisions = spark.read.schema(decisions.schema).parquet(write_table(decisions, f"{out}/decisions"))
    conflicts = conflicting_decisions(decisions)
    return spark.read.schema(conflicts.schema).parquet(write_table(conflicts, f"{out}/conflicts"))
