"""The file catalog: a crawl of the storage landed as rows.

``list_files`` answers "which files under this folder match this name
pattern" from the catalog table, the way a directory listing would, but as one
distributed filter. ``scan_files`` builds the same rows from a real folder
tree, whose folders are listed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.names import name_of, stem_of
from clipframe.sources.file_tree import scan_tree


def under(path_col: str, root: str, recursive: bool) -> F.Column:
    """True for paths inside ``root`` (any depth when recursive, else directly)."""
    prefix = root.rstrip("/") + "/"
    inside = F.col(path_col).startswith(prefix)
    if recursive:
        return inside
    return inside & ~F.substring(F.col(path_col), len(prefix) + 1, 1 << 30).contains("/")


def distinct_paths(catalog: DataFrame) -> DataFrame:
    """One row per distinct in_path, with its name and stem."""
    return (
        catalog.select("in_path")
        .where(F.col("in_path").isNotNull())
        .distinct()
        .withColumns({"name": name_of("in_path"), "file": stem_of("in_path")})
    )


def list_files(catalog: DataFrame, root: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Distinct (in_path, file) of catalog files under ``root`` whose name matches ``pattern``.

    ``pattern`` is a regular expression searched anywhere in the file name,
    extension included, case-sensitively. Without ``recursive`` only files
    directly in ``root`` are listed. ``file`` is the name without its last
    extension.
    """
    rows = catalog.select("in_path").where(under("in_path", root, recursive))
    if pattern is not None:
        rows = rows.where(name_of("in_path").rlike(pattern))
    return rows.distinct().withColumn("file", stem_of("in_path"))


def scan_files(spark: SparkSession, root: str, pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """Catalog rows (in_path, file, size_bytes, modified_at) of a real folder tree.

    No file content is read. Empty files and names that start with '_' or '.' are listed too.
    """
    rows = scan_tree(spark, root, recursive)
    if pattern is not None:
        rows = rows.where(name_of("in_path").rlike(pattern))
    return rows.select("in_path", stem_of("in_path").alias("file"), "size_bytes", "modified_at")
