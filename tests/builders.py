"""Build small source-table folders for tests from rows written in the test."""

from __future__ import annotations

from datetime import datetime

from clipframe.sources.tables import SCHEMAS

T0 = datetime(2021, 3, 1, 12, 0, 0)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each source table to '<folder>/<name>.parquet'; tables not given are empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def catalog_row(path: str, size: int = 100) -> tuple:
    name = path.rsplit("/", 1)[-1]
    stem = name.rsplit(".", 1)[0] if "." in name else name
    return (path, stem, size, T0)
