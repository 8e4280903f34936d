"""An aligned table that grows with its inputs: only changed epochs are computed again.

The table's folder has ``rows``, where each refresh adds the epochs that it
computed, and ``manifest``, which tells for every epoch a fingerprint of its
inputs and the refresh that its rows come from. Nothing is deleted, and a refresh
that fails leaves the table as it was.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import reconcile as rec
from clipframe.operators import signals as sig
from clipframe.plans.common import Study, compute_once
from clipframe.sources.signals import trip_label_of
from clipframe.sources.writers import read_latest, write_table, write_version

MANIFEST = "file string, signals string, labels string, refresh long"


def _digest(*columns: str) -> F.Column:
    """Aggregate: number of rows and sum of their hashes, the same in any order."""
    return F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")))


def epoch_fingerprints(can_trip_rows: DataFrame, labels: DataFrame, delivered: DataFrame) -> DataFrame:
    """(file, signals, labels) of each delivered epoch: digests of its trip's signal lines and of its label rows.

    Signals are digested per trip, which needs no join with the epochs' windows; a
    changed trip changes all its epochs. Label digests are NULL without label rows.
    """
    trips = can_trip_rows.groupBy("in_path").agg(_digest("line_no", *can_trip_rows.columns[2:]).alias("signals"))
    trips = trips.groupBy(trip_label_of("in_path").alias("trip_label_share")).agg(F.array_join(F.array_sort(F.collect_list("signals")), ",").alias("signals"))
    own = labels.groupBy("file").agg(_digest("label_set", "frame", "label").alias("labels"))
    epochs = delivered.select("file").join(sig.epoch_windows(delivered).select("file", "trip_label_share"), "file", "left")
    return epochs.join(trips, "trip_label_share", "left").join(own, "file", "left").select("file", "signals", "labels")


def refresh_reconciled_epochs(study: Study, table_dir: str) -> DataFrame:
    """Bring the aligned table in ``table_dir`` up to date; returns its manifest.

    Only epochs that are new, or whose signals or labels changed since the last
    refresh, are computed and written. They carry the manifest's largest ``refresh`` if there were any.
    """
    spark, table_dir = study.spark, table_dir.rstrip("/")
    known = read_latest(spark, f"{table_dir}/manifest", spark.createDataFrame([], MANIFEST).schema)
    known = spark.createDataFrame([], MANIFEST) if known is None else known
    now = epoch_fingerprints(study.can_trip_rows, study.labels, study.delivered).alias("now")
    same = F.col("now.signals").eqNullSafe(F.col("known.signals")) & F.col("now.labels").eqNullSafe(F.col("known.labels"))
    found = compute_once(
        now.join(known.alias("known"), "file", "left").select("file", "now.signals", "now.labels", F.when(same, F.col("refresh")).alias("refresh")),
        "epoch-fingerprints",
    )
    changed = found.where("refresh is null").select("file")
    if changed.isEmpty() and found.count() == known.count():
        return known
    refresh = time.time_ns()
    labels = study.labels.join(changed, "file", "left_semi")
    aligned = rec.align_frames(sig.clip_rows(study.can_trip_rows, sig.epoch_windows(changed)), labels, changed)
    write_table(aligned.select(*rec.ALIGNED_COLUMNS), f"{table_dir}/rows/refresh={refresh}")
    manifest = write_version(found.na.fill({"refresh": refresh}), f"{table_dir}/manifest")
    return spark.read.schema(MANIFEST).parquet(manifest)


def read_reconciled_epochs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The aligned rows of all epochs as the last refresh left them."""
    manifest = read_latest(spark, f"{table_dir.rstrip('/')}/manifest")
    rows = spark.read.schema(f"{rec.ALIGNED_SCHEMA}, refresh long").parquet(f"{table_dir.rstrip('/')}/rows")
    return rows.join(manifest.select("file", "refresh"), ["file", "refresh"], "left_semi").select(*rec.ALIGNED_COLUMNS)
