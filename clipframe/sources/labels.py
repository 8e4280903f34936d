"""30 Hz per-epoch label files, landed as rows or read from CSV.

A label file is '<file>_glance.csv' with columns frame, label. Its folder
names the label set (old, new or mediation); its name names the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.layout import DEFAULT_LAYOUT, Layout
from clipframe.sources.csv_files import decoded_path, exact_csv

LABEL_CSV_SCHEMA = T.StructType([T.StructField("frame", T.LongType()), T.StructField("label", T.StringType())])


def _label_file_pattern(folder: str) -> str:
    # '<folder>/<file>_glance.csv' directly in the folder; group 1 is the epoch file.
    return r"^\Q" + folder + r"\E/([^/]+)_glance\.csv$"


def tag_label_files(path_col: F.Column, layout: Layout = DEFAULT_LAYOUT) -> tuple[F.Column, F.Column]:
    """(label_set, file) of a label file path; both NULL for files elsewhere."""
    label_set = F.lit(None).cast("string")
    file = F.lit(None).cast("string")
    for name, folder in layout.label_set_folders.items():
        pattern = _label_file_pattern(folder)
        hit = path_col.rlike(pattern)
        label_set = F.when(hit, F.lit(name)).otherwise(label_set)
        file = F.when(hit, F.regexp_extract(path_col, pattern, 1)).otherwise(file)
    return label_set, file


def read_label_files(label_frames: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Label rows tagged with label_set and epoch file; rows of other files are left out.

    Labels pass through exactly (case, trailing spaces and NULL kept).
    """
    label_set, file = tag_label_files(F.col("in_path"), layout)
    # The prefix test reaches the Parquet scan and skips row groups of other folders.
    inside = label_frames.where(F.col("in_path").startswith(layout.annotation + "/"))
    return (
        inside.select("in_path", "line_no", label_set.alias("label_set"), file.alias("file"), "frame", "label")
        .where(F.col("label_set").isNotNull())
    )


def read_label_csvs(spark: SparkSession, path: str, label_set: str | None = None, missing: str | None = None) -> DataFrame:
    """Read written label CSVs (header 'frame,label') as (label_set, file, frame, label).

    Labels come back exactly as ``write_epoch_csvs`` was given them. Files of
    other tools may write a text for a missing label, such as 'NA': name it as
    ``missing``. The epoch file comes from the name '<file>_glance.csv'; a
    Hive-style 'file=<file>' folder is accepted too. Spark passes over files whose
    name starts with '_' or '.'.
    """
    rows = exact_csv(spark).schema(LABEL_CSV_SCHEMA).option("recursiveFileLookup", "true").csv(path)
    in_path = decoded_path(F.col("_metadata.file_path"))
    from_name = F.regexp_extract(in_path, r"/([^/]+)_glance\.csv$", 1)
    from_folder = F.regexp_extract(in_path, r"/file=([^/]+)/[^/]*$", 1)
    file = F.when(from_name != "", from_name).when(from_folder != "", from_folder)
    label = F.col("label") if missing is None else F.nullif(F.col("label"), F.lit(missing))
    return rows.select(F.lit(label_set).cast("string").alias("label_set"), file.alias("file"), "frame", label.alias("label"))
