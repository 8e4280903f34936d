"""The reviewer's decision sheet: one row per decision on a disputed frame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.functions.logic import blank_to_null
from clipframe.session import file_system
from clipframe.sources.csv_files import exact_csv, exact_csv_writer

DECISION_COLUMNS = ("file", "frame", "old_label", "new_label", "decided", "reviewer", "decided_at")

SHEET_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("frame", T.LongType()),
        T.StructField("old_label", T.StringType()),
        T.StructField("new_label", T.StringType()),
        T.StructField("mediated_label", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)


def read_decisions(review_decisions: DataFrame) -> DataFrame:
    """Decision rows with the choice normalized as ``decided``.

    White space around the choice is removed and a blank or NULL choice means
    undecided (NULL). Case is kept, so ' ROAD_AHEAD' becomes 'ROAD_AHEAD'.
    Repeated rows are kept.
    """
    return review_decisions.select(
        "file",
        "frame",
        "old_label",
        "new_label",
        blank_to_null("mediated_label").alias("decided"),
        "reviewer",
        "decided_at",
    )


def read_decision_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a filled-in decision sheet (CSV with header) with its declared schema.

    Columns are bound by header name; a sheet without ``reviewer`` or
    ``decided_at`` gets NULL there. Texts come back exactly.
    """
    raw = exact_csv(spark).csv(path)
    cols = []
    for field in SHEET_SCHEMA.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_decision_sheets(spark: SparkSession, path: str) -> DataFrame:
    """All sheets in the folder ``path``, one for each file or subfolder, read by their own headers."""
    system, folder = file_system(spark, path)
    names = sorted(status.getPath().toString() for status in system.listStatus(folder))
    sheets = [read_decision_sheet(spark, name) for name in names if name.rsplit("/", 1)[1][0] not in "_."]
    return reduce(DataFrame.unionByName, sheets, spark.createDataFrame([], SHEET_SCHEMA))


def write_decision_sheets(decisions: DataFrame, path: str) -> None:
    """Write the rows of ``decisions`` as one CSV sheet per reviewer into the new folder ``path``.

    A sheet is sorted by file and frame and written row by row, however long it is.
    """
    rows = decisions.select(*SHEET_SCHEMA.names, F.sha2(F.coalesce("reviewer", F.lit("")), 256).alias("sheet"))
    ordered = rows.repartition("sheet").sortWithinPartitions("sheet", "file", "frame")
    exact_csv_writer(ordered.write.partitionBy("sheet")).csv(path)


def conflicting_decisions(decisions: DataFrame) -> DataFrame:
    """(file, frame, choices, n_reviewers) of the frames with more than one distinct choice.

    A reviewer's own revision counts too; undecided rows don't. ``n_reviewers`` made any of the choices.
    """
    made = decisions.where("decided is not null").select("file", "frame", "decided", "reviewer").distinct()
    found = made.groupBy("file", "frame").agg(
        F.array_sort(F.collect_set("decided")).alias("choices"), F.count_distinct("reviewer").alias("n_reviewers")
    )
    return found.where(F.size("choices") > 1)
