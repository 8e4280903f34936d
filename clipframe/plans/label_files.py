"""Export of all per-epoch label files, checked by reading them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.plans.annotations import ROUND_FOLDERS, ingest_annotation_exports
from clipframe.plans.common import output_dir
from clipframe.plans.mediation import mediate_final_labels
from clipframe.sources.labels import read_label_csvs
from clipframe.sources.writers import write_table

ROW = ("label_set", "file", "frame", "label")


def row_differences(exported: DataFrame, found: DataFrame) -> DataFrame:
    """Rows (``ROW``) that one side has more often than the other, with ``surplus``: above 0 if files have too many, below if too few."""
    counted = [rows.groupBy(*ROW).agg(F.count("*").alias("n")).withColumn("n", F.col("n") * sign) for rows, sign in ((found, 1), (exported, -1))]
    return counted[0].unionByName(counted[1]).groupBy(*ROW).agg(F.sum("n").alias("surplus")).where("surplus != 0")


def write_label_files_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole export check: write the label files of both export rounds and of the mediation, and read them back.

    Returns (label_set, file, frame, label) as the files hold it; ``label_set`` is
    the folder's name: 'previous_30Hz', 'new_30Hz' or 'mediated'. Rows that differ
    from the exported ones are saved under ``<out_dir>/differences``, which is empty when
    the export is sound.
    """
    out = output_dir(spark, out_dir, "label-files")
    jobs = {folder: ingest_annotation_exports(spark, root, name, out) for name, folder in ROUND_FOLDERS.items()}
    jobs["annotation/mediated"] = mediate_final_labels(spark, root, out)
    names = {folder: folder.rsplit("/", 1)[1] for folder in jobs}
    exported = [rows.select(F.lit(names[folder]).alias("label_set"), "file", "frame", "label") for folder, rows in jobs.items()]
    found = reduce(DataFrame.unionByName, [read_label_csvs(spark, f"{out}/{folder}", name) for folder, name in names.items()])
    write_table(row_differences(reduce(DataFrame.unionByName, exported), found), f"{out}/differences")
    return found
