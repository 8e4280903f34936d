"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trips", "clip_files", "annotation_exports", "coded_10hz", "label_frames", "can_trip_rows", "review_decisions"]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clipframe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clipframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_over(root: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
