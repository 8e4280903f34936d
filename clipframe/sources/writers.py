"""Sinks: tables, versioned snapshots and per-epoch CSV files.

Working tables are Parquet. Per-epoch CSV files ('<file>_glance.csv' with a
header) are an export format for people and tools that expect one file per
clip; they are written by one task per epoch straight to the shared file
system, after Spark has grouped and ordered the rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.session import file_system, shared_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a Parquet table; by default refuse to touch an existing path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[str]) -> str:
    """Write a CSV table with header, globally ordered; never overwrites an existing path.

    ``orderBy`` range-partitions the rows, so the part files read in name order
    give the full order.
    """
    df.orderBy(*order).write.mode("errorifexists").option("header", "true").csv(path)
    return path


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a new version '<root>/version=<n>' of a snapshot table.

    Nothing is deleted: a rerun adds a newer version, and readers of the
    snapshot see only the latest one (``read_latest``). Spark's commit protocol
    makes a version visible only when its write has finished.
    """
    import time

    path = f"{root.rstrip('/')}/version={time.time_ns()}"
    return write_table(df, path, partition_by)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table at ``path`` was written to its end."""
    system, _ = file_system(spark, path)
    return system.exists(file_system(spark, f"{path}/_SUCCESS")[1])


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version of a snapshot table, or None.

    A version whose write never finished is passed over. Only the version
    folders are listed, and an error of the storage is raised: it never counts
    as an empty table.
    """
    system, path = file_system(spark, root)
    if not system.exists(path):
        return None
    names = [status.getPath().getName() for status in system.listStatus(path)]
    versions = sorted((int(name[8:]) for name in names if re.fullmatch("version=[0-9]+", name)), reverse=True)
    return next((v for n in versions if is_complete(spark, v := f"{root.rstrip('/')}/version={n}")), None)


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The latest complete version of a snapshot table, or None when there is none."""
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def arrow_location(qualified: str) -> str:
    """The location that pyarrow knows a fully qualified Hadoop path by.

    Local paths lose their scheme; the s3a and s3n connectors are s3 there.
    """
    scheme, _, rest = qualified.partition(":")
    if scheme == "file":
        return "/" + rest.lstrip("/")
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def shared_location(spark: SparkSession, root: str) -> str:
    """``root`` for pyarrow, resolved once with Spark's default file system.

    On a cluster a local path is refused unless it lies in the shared folder,
    because each executor would write to a disk of its own.
    """
    qualified = file_system(spark, root)[1].toString()
    if qualified.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        if not qualified.startswith(file_system(spark, shared_dir(spark))[1].toString() + "/"):
            raise ValueError(f"{root} is a local folder; executors need a shared one")
    return arrow_location(qualified)


def write_epoch_csvs(
    df: DataFrame,
    root: str,
    key: str = "file",
    columns: Sequence[str] = ("frame", "label"),
    order: Sequence[str] = ("frame",),
    suffix: str = "_glance.csv",
    resume: bool = False,
) -> DataFrame:
    """Write one CSV per key value, '<root>/<key><suffix>', rows sorted by ``order``.

    Returns a lazy manifest (key, path, n_rows); the files are written when the
    manifest is evaluated (e.g. ``count()``). Each epoch is one group of at
    most a few thousand rows, written by one task; the file is first written
    under a hidden temporary name and then moved into place, so a retried or
    speculative task leaves one complete file. Values are written so that
    the readers in ``csv_files`` give them back exactly. The ``order`` columns need not be among the written ``columns``.
    Like Spark's default save mode, an existing ``root`` is refused; with
    ``resume`` a job that failed there goes on and writes its files anew.
    """
    columns = list(columns)
    order = list(order)
    root = root.rstrip("/")
    location = shared_location(df.sparkSession, root)
    system, path = file_system(df.sparkSession, root)
    if not resume and system.exists(path):
        raise FileExistsError(f"{root} already exists")
    system.mkdirs(path)

    def write_group(rows: pa.Table) -> pa.Table:
        # Self-contained (no module-level helpers), so executors need only pyarrow.
        from pyarrow import fs

        def field(value) -> str:
            if value is None:
                return ""
            if isinstance(value, str):
                plain = value.strip() == value != "" and not set(value) & set(',"\r\n')
                return value if plain else '"' + value.replace('"', '""') + '"'
            return "NaN" if value != value else str(value)

        filesystem, base = fs.FileSystem.from_uri(location) if "://" in location else (fs.LocalFileSystem(), location)
        filesystem.create_dir(base, recursive=True)
        name = str(rows[key][0])
        ordered = rows.sort_by([(c, "ascending") for c in order])
        lines = [",".join(columns)]
        lines += [",".join(map(field, row)) for row in zip(*(ordered[c].to_pylist() for c in columns))]
        target = f"{base}/{name}{suffix}"
        temporary = f"{base}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temporary) as out:
            out.write("\n".join([*lines, ""]).encode())
        filesystem.move(temporary, target)
        return pa.table({key: [name], "path": [f"{root}/{name}{suffix}"], "n_rows": pa.array([len(rows)], pa.int64())})

    needed = list(dict.fromkeys([key, *columns, *order]))
    return (
        df.select(*needed)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .applyInArrow(write_group, f"{key} string, path string, n_rows long")
    )
