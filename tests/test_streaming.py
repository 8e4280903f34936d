"""Incremental jobs: files landing in any order and batch size, with restarts,
end equal to the batch jobs over the whole table."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from clipframe.operators.mediation import upsert_review_decisions
from clipframe.sources.annotations import read_annotations
from clipframe.sources.decisions import read_decisions
from clipframe.sources.signals import FRAME_TABLE_COLUMNS, ingest_trip_signals
from clipframe.sources.tables import read_table
from clipframe.streaming.annotations import land_annotation_exports
from clipframe.streaming.decisions import apply_decision_stream
from clipframe.streaming.signals import land_trip_signals
from tests.conftest import data_root
from tests.frames import spark_rows


def _land_in_pieces(table: str, root: str, landing, seed: int, pieces: int = 5):
    """Split a table into shuffled pieces, plus one piece landed twice under a new name."""
    data = pq.read_table(f"{root}/{table}.parquet")
    order = list(range(data.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::pieces] for i in range(pieces)]
    files = []
    for i, idx in enumerate(chunks):
        files.append((f"{table}-{i:03d}.parquet", data.take(idx)))
    files.append((f"{table}-resent.parquet", data.take(chunks[0])))
    return files


def _drive(land, table, spark, root, tmp_path, run):
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    files = _land_in_pieces(table, root, landing, seed=3)
    # Land a couple of files, run, stop; land the rest, run twice more.
    for name, part in files[:2]:
        pq.write_table(part, landing / name)
    run(spark, str(landing), out, max_files_per_trigger=1)
    for name, part in files[2:]:
        pq.write_table(part, landing / name)
    run(spark, str(landing), out, max_files_per_trigger=2)
    return run(spark, str(landing), out)


def test_decision_stream_equals_batch_merge(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    got = _drive(None, "review_decisions", spark, root, tmp_path, apply_decision_stream)
    expected = upsert_review_decisions(read_decisions(read_table(spark, root, "review_decisions")))
    assert sorted(spark_rows(got.select(*expected.columns))[1]) == sorted(spark_rows(expected)[1])


def test_signal_stream_equals_batch_landing(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    got = _drive(None, "can_trip_rows", spark, root, tmp_path, land_trip_signals)
    expected = ingest_trip_signals(read_table(spark, root, "can_trip_rows"))
    assert sorted(spark_rows(got.select(*FRAME_TABLE_COLUMNS))[1]) == sorted(spark_rows(expected)[1])


def test_annotation_stream_equals_batch_expansion(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    got = _drive(None, "annotation_exports", spark, root, tmp_path, land_annotation_exports)
    expected = read_annotations(read_table(spark, root, "annotation_exports"))
    assert sorted(spark_rows(got)[1], key=repr) == sorted(spark_rows(expected)[1], key=repr)


def test_signal_stream_writes_few_files(spark, tmp_path):
    root = str(data_root() / "sf0.001")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _drive(None, "can_trip_rows", spark, root, tmp_path, land_trip_signals)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = [path.parent for path in (tmp_path / "out" / "trip_frames").rglob("*.parquet")]
    assert len(folders) == len({*folders}) > 0  # one per trip and batch
