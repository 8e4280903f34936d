"""Delivery audit job and the cut list for missing videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import catalog as cat
from clipframe.operators import signals as sig
from clipframe.plans.common import Study, output_dir
from clipframe.sources.writers import write_table

FINDING_COLUMNS = ("finding", "subject_id", "n", "file", "in_path")


def audit_findings(catalog: DataFrame, trips: DataFrame, quota: int = 12) -> DataFrame:
    """Subjects off quota, orphaned files and missing 4-panel videos as one findings table."""
    delivered = cat.delivered_epochs(catalog, trips, quota)
    quota_rows = delivered.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") != F.lit(quota))
    quota_rows = quota_rows.select(
        F.lit("quota").alias("finding"),
        "subject_id",
        "n",
        F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("string").alias("in_path"),
    )
    orphans = cat.find_orphans(catalog).select(
        F.lit("orphan").alias("finding"),
        F.lit(None).cast("bigint").alias("subject_id"),
        F.lit(None).cast("bigint").alias("n"),
        "file",
        "in_path",
    )
    missing = cat.find_missing(catalog).select(
        F.lit("missing_4panel").alias("finding"),
        F.lit(None).cast("bigint").alias("subject_id"),
        F.lit(None).cast("bigint").alias("n"),
        "file",
        F.lit(None).cast("string").alias("in_path"),
    )
    return quota_rows.unionByName(orphans).unionByName(missing)


def audit_delivery(spark: SparkSession, root: str, out_dir: str | None = None, quota: int = 12) -> DataFrame:
    """Whole audit job: writes the findings table under ``<out_dir>/findings`` and returns it."""
    out = output_dir(spark, out_dir, "audit")
    study = Study(spark, root)
    path = write_table(audit_findings(study.catalog, study.trips, quota), f"{out}/findings")
    return spark.read.parquet(path).select(*FINDING_COLUMNS)


def plan_video_clips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cut list for missing 4-panel videos, written under ``<out_dir>/cut_list`` and returned."""
    out = output_dir(spark, out_dir, "cut-list")
    plan = sig.plan_video_clips(cat.find_missing(Study(spark, root).catalog))
    path = write_table(plan, f"{out}/cut_list")
    return spark.read.parquet(path).select(*plan.columns)
