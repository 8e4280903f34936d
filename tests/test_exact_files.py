"""Files that give every value back: labels, decision sheets, signal clips and trip files of any layout."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clipframe.plans.label_files import row_differences
from clipframe.plans.mediation import merge_decision_sheets
from clipframe.plans.signals import load_trip_signal_files
from clipframe.sources.decisions import SHEET_SCHEMA, read_decision_sheets, write_decision_sheets
from clipframe.sources.labels import read_label_csvs
from clipframe.sources.signals import SIGNAL_COLUMNS
from clipframe.sources.writers import write_epoch_csvs

#: Made-up texts that CSV files often lose.
TEXTS = [None, "", "NA", "null", " left ", "\t", 'a "b" c', '"', '""', "a,b", "two\nlines", "cr\rhere", "crlf\r\nend", "\n", "\\", 'back\\"slash',
         "\\N", "漢字 é \U0001f600", "#x", "'q'", "NaN", " x "]


def test_labels_survive_their_files(spark, tmp_path):
    rows = [("e 100%_+é_5", n, text) for n, text in enumerate(TEXTS)] + [("e_1", 3, "x"), ("e_1", 3, "x"), ("e_1", -2, None), ("e_1", None, "y")]
    df = spark.createDataFrame(rows, "file string, frame bigint, label string")
    write_epoch_csvs(df, str(tmp_path / "labels")).count()
    back = read_label_csvs(spark, str(tmp_path / "labels"), "old")
    assert sorted(back.select("file", "frame", "label").collect(), key=str) == sorted(df.collect(), key=str)
    assert row_differences(df.withColumn("label_set", F.lit("old")), back).count() == 0
    fewer = row_differences(df.withColumn("label_set", F.lit("old")), back.where("frame is null or frame <> 3"))
    assert sorted((r.file, r.label, r.surplus) for r in fewer.collect()) == [("e 100%_+é_5", "null", -1), ("e_1", "x", -2)]


def test_other_tools_mark_of_a_missing_label(spark, tmp_path):
    (tmp_path / "e_1_glance.csv").write_text("frame,label\n1,NA\n2,road\n")
    found = {missing: [r.label for r in read_label_csvs(spark, str(tmp_path), missing=missing).orderBy("frame").collect()] for missing in (None, "NA")}
    assert found == {None: ["NA", "road"], "NA": [None, "road"]}


def test_no_label_files(spark, tmp_path):
    none = spark.createDataFrame([], "file string, frame bigint, label string")
    assert write_epoch_csvs(none, str(tmp_path / "labels")).count() == 0
    assert read_label_csvs(spark, str(tmp_path / "labels")).count() == 0


def test_decision_sheets_of_several_reviewers(spark, tmp_path):
    at = datetime(2021, 5, 1, 9, 30, 0, 123456)
    rows = [("e_1", n, text, "NA", text, f"rev {n % 3}", at) for n, text in enumerate(TEXTS)]
    # Two reviewers disagree on frame 100, one revises frame 101, and frame 102 has one choice twice.
    rows += [("e_2", 100, "a", "b", choice, who, at) for choice, who in (("b", "x"), (" a", "y"), ("a", "x"), ("  ", "z"))]
    rows += [("e_2", 101, "a", "b", choice, "x", at) for choice in ("B", "b")] + [("e_2", 102, "a", "b", "a", who, None) for who in ("x", "é/\"\n")]
    table = spark.createDataFrame(rows, SHEET_SCHEMA)
    write_decision_sheets(table, str(tmp_path / "sheets"))
    assert sorted(read_decision_sheets(spark, str(tmp_path / "sheets")).collect(), key=str) == sorted(table.collect(), key=str)
    found = merge_decision_sheets(spark, str(tmp_path / "sheets"), str(tmp_path / "merged")).collect()
    assert sorted(map(tuple, found)) == [("e_2", 100, ["a", "b"], 2), ("e_2", 101, ["B", "b"], 1)]
    assert spark.read.parquet(str(tmp_path / "merged" / "decisions")).count() == len(rows)


@pytest.mark.parametrize("split_bytes", [None, 300])
def test_trip_files_of_any_layout(spark, tmp_path, split_bytes):
    # Made-up signals: value = 10 * line + column; one file has 200 further columns, some with commas and quotes.
    wide = [f"extra_{i}" for i in range(200)]
    layouts = {"a": [*SIGNAL_COLUMNS], "b": [*wide, *reversed(SIGNAL_COLUMNS)], "c": ["lkas_mode", "note", *SIGNAL_COLUMNS[:5]]}
    for name, columns in layouts.items():
        lines = [",".join(f'"{c}"' if name == "c" else c for c in columns)]
        for line in range(40):
            value = {c: str(10 * line + i) for i, c in enumerate(SIGNAL_COLUMNS)} | {"note": '"x, ""y"" z"', "extra_7": '",,"'}
            if line == 5:
                value |= {"vehicle_speed_mph": "", "lateral_acceleration": "NaN"}
            lines.append(",".join(value.get(c, "0") for c in columns))
        (tmp_path / f"{name}.csv").write_text(("\ufeff" if name == "a" else "") + "\n".join(lines) + "\n\n")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        found = {(r.in_path.rsplit("/", 1)[1], r.frame): r for r in load_trip_signal_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert len(found) == 120
    for (_, frame), r in found.items():
        expected = [10 * frame + i for i in range(6)]
        if frame == 5:
            assert r.vehicle_speed_mph is None and str(r.lateral_acceleration) == "nan" and r.automation_level == "L2"
        else:
            assert [r[c] for c in SIGNAL_COLUMNS] == expected


def test_trip_file_without_a_needed_column(spark, tmp_path):
    (tmp_path / "t.csv").write_text("ts_micro,acc_active\n1,0\n")
    with pytest.raises(Exception, match="lacks columns"):
        load_trip_signal_files(spark, str(tmp_path)).collect()
