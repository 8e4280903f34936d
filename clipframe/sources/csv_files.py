"""CSV files that keep every value: how they are written, and readers for them.

A field of text stands in quotes where it needs them, with quotes inside it
doubled. NULL is an empty field and the empty text is ``""``, so NULL, '' and 'NA'
stay apart. Line breaks inside quotes belong to the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipframe.session import file_system

#: What the reader takes an empty field for: a character that no text may hold.
NO_VALUE = "\uffff"


def exact_csv(spark: SparkSession) -> DataFrameReader:
    """Reader for CSV files with a header that gives back every text as it was written."""
    return (
        spark.read.option("header", "true").option("multiLine", "true").option("lineSep", "\n")
        .option("escape", '"').option("nullValue", NO_VALUE).option("emptyValue", "")
    )


def exact_csv_writer(writer: DataFrameWriter) -> DataFrameWriter:
    """Settings with which Spark writes CSV files that ``exact_csv`` reads back."""
    return (
        writer.option("header", "true").option("escape", '"').option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )


def decoded_path(path: Column) -> Column:
    """The plain path of a file from Spark's file metadata, which encodes it as a URL."""
    return F.url_decode(F.regexp_replace(F.regexp_replace(path, r"^file:/*", "/"), r"\+", "%2B"))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as they stand there, however many they are."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """The text of a field: without its quotes, and NULL if it is empty."""
    inside = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inside).when(field != "", field)


def _splits_are_few(spark: SparkSession, path: str) -> bool:
    """Whether the files under ``path`` make so few splits that a row of some 300 bytes for each is small.

    Spark doesn't make splits smaller than 4 MB by itself, so 131,072 of them are 512 GB at least.
    """
    system, folder = file_system(spark, path)
    size = system.getContentSummary(folder)
    return size.getFileCount() + size.getLength() // (4 << 20) <= 131_072


def _positions(lines: DataFrame, names: Sequence[str], few_splits: bool) -> DataFrame:
    """Add ``_pos``, the line's 0-based position in its file, and ``_at``, where the file's first line has each of ``names`` (from 1; else 0).

    ``lines`` have ``_path``, ``_block`` (where their split of the file starts),
    ``_seq`` (an id that grows within a task) and ``_line``. A task reads the lines of a
    split in order, so a small table with the first id and the length of each
    split gives all positions. It is sent to all tasks if there are ``few_splits``, and
    joined by split otherwise. No file is gathered in one task. That table is made from
    numbers only, so no text is sorted or kept for it; only lines that hold one of the names are taken apart.
    """
    header = F.transform(csv_fields(F.regexp_replace("_line", "^\ufeff", "")), lambda name: F.trim(field_text(name)))
    named = reduce(or_, [F.col("_line").contains(name) for name in names])
    at = {f"_at_{n}": F.when(named, F.array_position(header, F.lit(name))).otherwise(F.lit(0)).cast("int") for n, name in enumerate(names)}
    splits = lines.select("_path", "_block", "_seq", *[place.alias(column) for column, place in at.items()]).groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"), *[F.min_by(column, "_seq").alias(column) for column in at]
    )
    order = Window.partitionBy("_path").orderBy("_block")
    before = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    top = F.first(F.array(*at)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    splits = splits.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"), top.alias("_at"))
    return lines.join(F.broadcast(splits) if few_splits else splits, ["_path", "_block"]).withColumn("_pos", F.col("_before") + F.col("_seq") - F.col("_first"))


def read_positioned_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """(in_path, position, and the columns of ``types``) of every data line of the CSV files under ``path``.

    Columns are found by name in each file's own header, so files may have
    any number of columns in any order. ``position`` counts a file's data lines from
    0. A value that doesn't fit its type is NULL; blank lines don't count. A file that lacks a
    column is an error. Each row is one line: line breaks inside quotes aren't supported here.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("_line"),
    )
    lacking = F.array_compact(F.array(*[F.when(F.col("_at")[n] == 0, F.lit(name)) for n, name in enumerate(types)]))
    problem = F.concat(F.col("_path"), F.lit(" lacks columns "), F.array_join(lacking, ", "))
    rows = _positions(lines, [*types], _splits_are_few(spark, path)).where("_pos > 0")
    rows = rows.withColumn("_fields", F.when(~F.array_contains("_at", 0), csv_fields(F.col("_line"))).otherwise(F.raise_error(problem)))
    values = [field_text(F.get("_fields", F.col("_at")[n] - 1)).try_cast(kind).alias(name) for n, (name, kind) in enumerate(types.items())]
    return rows.select(decoded_path(F.col("_path")).alias("in_path"), (F.col("_pos") - 1).alias("position"), *values)
