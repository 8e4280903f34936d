"""Selection job and reports: screen coded epochs, draw the sample, plan its delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators import selection as sel
from clipframe.plans.common import Study, output_dir
from clipframe.sources.writers import write_table


def coded_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per earlier coded label file: distinct labels, line count and blocked flag."""
    return sel.coded_label_sets(Study(spark, root).coded_10hz)


def screen_coded_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Paired coded epochs without a blocking label: the sampling pool."""
    study = Study(spark, root)
    return sel.eligible_pool(study.catalog, study.trips, study.coded_10hz)["pool"]


def eligible_subject_counts(spark: SparkSession, root: str, n: int = sel.QUOTA) -> DataFrame:
    """Per subject: coded, paired and eligible epochs, and whether it qualifies."""
    study = Study(spark, root)
    return sel.eligible_subject_counts(study.catalog, study.trips, study.coded_10hz, n)


def select_sample(spark: SparkSession, root: str, out_dir: str | None = None, n: int = sel.QUOTA,
                  seed: int | str = 0) -> DataFrame:
    """Whole selection job: draw ``n`` epochs per eligible subject and save the sample.

    The sample is written as a Parquet table under ``<out_dir>/sample`` and
    returned as read back; the same seed and input reproduce it exactly.
    """
    out = output_dir(spark, out_dir, "select")
    study = Study(spark, root)
    sample = sel.select_sample(study.catalog, study.trips, study.coded_10hz, n, seed)
    path = write_table(sample, f"{out}/sample")
    return spark.read.parquet(path)


def deliver_sample(spark: SparkSession, root: str, out_dir: str | None = None, n: int = sel.QUOTA,
                   seed: int | str = 0) -> DataFrame:
    """Delivery manifest of the drawn sample, written as a table under ``<out_dir>/manifest``."""
    out = output_dir(spark, out_dir, "deliver")
    study = Study(spark, root)
    stages = sel.eligible_pool(study.catalog, study.trips, study.coded_10hz)
    sample = sel.sample_per_subject(stages["pool"], n, seed)
    manifest = sel.deliver_sample(sample, stages["videos"], study.catalog)
    path = write_table(manifest, f"{out}/manifest")
    return spark.read.parquet(path)


def top_up_sample(spark: SparkSession, root: str, quota: int = sel.QUOTA, seed: int | str = 0) -> DataFrame:
    """Replacement epochs for subjects delivered below quota."""
    study = Study(spark, root)
    return sel.top_up_sample(study.catalog, study.trips, study.coded_10hz, quota, seed)
