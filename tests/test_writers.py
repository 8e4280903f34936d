"""Sinks: per-epoch CSV round trips, snapshots, and jobs that never overwrite."""

import os

import pytest
from pyspark.sql import functions as F

from clipframe.plans import mediation, signals
from clipframe.sources.labels import read_label_csvs
from clipframe.sources.signals import read_signal_clip_csvs
from clipframe.sources.writers import read_latest, write_epoch_csvs, write_version
from tests.conftest import data_root


def test_epoch_csv_round_trip(spark, tmp_path):
    # Made-up labels, with a repeated frame, a NULL label and a trailing space.
    rows = [("e_1", 5, "road"), ("e_1", 3, None), ("e_1", 4, "left "), ("e_1", 4, "left"), ("e_2", 0, "road")]
    df = spark.createDataFrame(rows, "file string, frame bigint, label string")
    manifest = write_epoch_csvs(df, str(tmp_path / "labels")).collect()
    assert sorted((r.file, r.n_rows) for r in manifest) == [("e_1", 4), ("e_2", 1)]
    assert sorted(os.listdir(tmp_path / "labels")) == ["e_1_glance.csv", "e_2_glance.csv"]
    text = (tmp_path / "labels" / "e_1_glance.csv").read_text().splitlines()
    assert text[0] == "frame,label" and [line.split(",")[0] for line in text[1:]] == ["3", "4", "4", "5"]
    back = read_label_csvs(spark, str(tmp_path / "labels")).select("file", "frame", "label")
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    assert read_latest(spark, root) is None
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert read_latest(spark, root).count() == 5


def test_decision_merge_is_idempotent(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    once = sorted(mediation.upsert_review_decisions(spark, tables, str(tmp_path)).collect())
    twice = sorted(mediation.upsert_review_decisions(spark, tables, str(tmp_path)).collect())
    assert once == twice


def test_mediation_job_writes_sorted_label_files(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    out = str(tmp_path / "run")
    final = mediation.mediate_final_labels(spark, tables, out)
    folder = f"{out}/annotation/mediated"
    names = os.listdir(folder)
    assert names and all(n.endswith("_glance.csv") for n in names)
    for name in names[:5]:
        frames = [int(line.split(",")[0]) for line in open(f"{folder}/{name}").read().splitlines()[1:]]
        assert frames == sorted(frames)
    back = read_label_csvs(spark, folder).select("file", "frame", "label")
    assert back.count() == final.count()
    (summary,) = spark.read.parquet(f"{out}/agreement_summary").collect()
    (expected,) = mediation.agreement_summary(spark, tables).collect()
    assert summary == expected


def test_epoch_csv_writer_refuses_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("e_1", 1, "road")], "file string, frame bigint, label string")
    (tmp_path / "labels").mkdir()
    with pytest.raises(FileExistsError):
        write_epoch_csvs(df, str(tmp_path / "labels"))


def test_signal_clip_round_trip(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    out = str(tmp_path / "run")
    clips = signals.cut_signal_clips(spark, tables, out)
    folder = f"{out}/can/30Hz"
    first = sorted(os.listdir(folder))[0]
    assert open(f"{folder}/{first}").readline().strip() == (
        "ts_micro,vehicle_speed_mph,steering_wheel_position_deg,automation_level,lateral_acceleration")
    back = read_signal_clip_csvs(spark, folder)
    # Epochs whose window has no lost line come back with the same frames.
    spans = clips.groupBy("file").agg(
        (F.max("frame") - F.min("frame") + 1).alias("span"), F.count("*").alias("n"))
    whole = [r.file for r in spans.collect() if r.span == r.n]
    assert whole
    cols = ["file", "frame", "ts_micro", "automation_level"]
    left = clips.where(clips.file.isin(whole)).select(*cols)
    right = back.where(back.file.isin(whole)).select(*cols)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    assert back.count() == clips.count()


def test_decision_sheet_feeds_the_mediation(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    sheet = str(tmp_path / "sheet")
    spark.read.parquet(f"{tables}/review_decisions.parquet").coalesce(1).write.option("header", "true").csv(sheet)
    got = mediation.mediate_final_labels(spark, tables, str(tmp_path / "run"), sheet_path=sheet)
    expected = mediation.mediate_final_labels(spark, tables, str(tmp_path / "run2"))
    assert sorted(got.collect()) == sorted(expected.collect())
