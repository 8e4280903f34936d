"""Applying reviewer decisions as they arrive.

The stream aggregates per (file, frame) the set of distinct decision rows seen
so far (exact repeats collapse in the set). In update mode each micro-batch
emits, for every frame it touched, the full set, so the batch's rows carry the
frame's latest decision and its number of versions, whatever order rows
arrive in. ``foreachBatch`` writes those rows to a change table partitioned by
batch id, replacing only that batch's partition, so a replayed batch rewrites
the same rows. The current-decisions table is the last change of each frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators.mediation import CURRENT_COLUMNS
from clipframe.plans.common import output_dir
from clipframe.session import file_system
from clipframe.sources.decisions import read_decisions
from clipframe.sources.tables import table_path
from clipframe.streaming.common import read_landing, run

CURRENT_SCHEMA = (
    "file string, frame bigint, old_label string, new_label string, decided string, reviewer string, "
    "decided_at timestamp, n_versions bigint"
)
VERSION_FIELDS = ("decided_at", "decided", "reviewer", "old_label", "new_label")


def decision_sets_stream(decisions: DataFrame) -> DataFrame:
    """Streaming aggregation: the distinct decision rows of every (file, frame)."""
    return read_decisions(decisions).groupBy("file", "frame").agg(F.collect_set(F.struct(*VERSION_FIELDS)).alias("versions"))


def latest_of_sets(sets: DataFrame) -> DataFrame:
    """Current decision columns from a frame's set of versions (latest decided_at wins)."""
    latest = F.array_max("versions")
    return sets.select(
        "file",
        "frame",
        latest["old_label"].alias("old_label"),
        latest["new_label"].alias("new_label"),
        latest["decided"].alias("decided"),
        latest["reviewer"].alias("reviewer"),
        latest["decided_at"].alias("decided_at"),
        F.size("versions").cast("bigint").alias("n_versions"),
    )


def current_decisions(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current-decisions table: for each frame, its row from the latest batch."""
    system, path = file_system(spark, changes_path)
    if not system.exists(path):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    changes = spark.read.schema(f"{CURRENT_SCHEMA}, batch_id bigint").parquet(changes_path)
    last = F.max(F.struct("batch_id", *CURRENT_COLUMNS[2:])).alias("_last")
    return changes.groupBy("file", "frame").agg(last).select(
        "file", "frame", *[F.col(f"_last.{c}").alias(c) for c in CURRENT_COLUMNS[2:]]
    )


def apply_decision_stream(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge all landed decision files not yet seen; return the current-decisions table."""
    changes_path = f"{out_dir}/decision_changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            latest_of_sets(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changes_path)
        )

    decisions = read_landing(spark, source, "review_decisions", pattern, max_files_per_trigger)
    query = (
        decision_sets_stream(decisions)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/decisions")
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return current_decisions(spark, changes_path)


def stream_review_decisions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the ``review_decisions`` table incrementally in a fresh run folder."""
    out = output_dir(spark, out_dir, "stream-decisions")
    return apply_decision_stream(spark, table_path(root, "review_decisions"), out)
