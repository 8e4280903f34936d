"""Tables as folders of files, empty tables, unfinished versions and unlike file layouts."""

from datetime import datetime, timedelta

import pytest

from clipframe.plans import  mediation
from clipframe.session import file_system
from clipframe.sources.signals import read_trip_csvs
from clipframe.sources.tables import SCHEMAS, read_table
from clipframe.sources.writers import arrow_location, read_latest, write_epoch_csvs, write_version
from clipframe.streaming.annotations import stream_annotation_exports
from clipframe.streaming.decisions import stream_review_decisions
from clipframe.streaming.signals import stream_trip_signals
from tests.builders import T0, write_tables
from tests.frames import spark_rows


def rows(df) -> list:
    return sorted(spark_rows(df.select(*sorted(df.columns)))[1], key=repr)


def test_unfinished_version_is_passed_over(spark, tmp_path):
    root = str(tmp_path / "t")
    whole = write_version(spark.range(3), root)
    part = tmp_path / "t" / "version=99999999999999999999"
    spark.range(1).write.parquet(str(part))
    (part / "_SUCCESS").unlink()
    assert read_latest(spark, root).count() == 3 and whole in read_latest(spark, root).inputFiles()[0]


def test_storage_errors_are_not_an_empty_table(spark, tmp_path):
    root = write_version(spark.range(3), str(tmp_path / "t"))
    for file in (tmp_path / "t").rglob("*.parquet"):
        file.write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_latest(spark, str(tmp_path / "t")).count()
    assert root


def test_older_decision_never_replaces_a_newer_one(spark, tmp_path):
    # Made-up decisions of one frame.
    def sheet(name, label, days):
        row = ("e_1", 5, "road", "left", label, "reviewer", T0 + timedelta(days=days))
        return write_tables(spark, str(tmp_path / name), review_decisions=[row])

    out = str(tmp_path / "out")
    mediation.upsert_review_decisions(spark, sheet("newer", "left", 2), out)
    found = mediation.upsert_review_decisions(spark, sheet("older", "road", 1), out).collect()
    assert [(r.file, r.frame, r.decided, r.n_versions) for r in found] == [("e_1", 5, "left", 2)]
    assert read_latest(spark, f"{out}/current").collect() == found


def test_csv_files_with_other_column_orders(spark, tmp_path):
    # Two made-up trips with the same signals in another order.
    names = [c for c in SCHEMAS["can_trip_rows"].names if c not in ("in_path", "line_no")]
    for file, order in (("a_1", names), ("b_2", ["extra", *reversed(names)])):
        lines = [",".join(order)] + [",".join(str(10 * n + names.index(c)) if c in names else "x" for c in order) for n in (1, 2)]
        (tmp_path / f"{file}.csv").write_text("\n".join(lines) + "\n")
    found = read_trip_csvs(spark, str(tmp_path)).collect()
    assert sorted((r.in_path[-7:], r.line_no, *(int(r[c]) for c in names)) for r in found) == [
        (f"{file}.csv", n, *(10 * n + i for i in range(6))) for file in ("a_1", "b_2") for n in (1, 2)
    ]


def test_locations_for_pyarrow():
    assert arrow_location("file:/data/x") == arrow_location("file:///data/x") == "/data/x"
    assert arrow_location("s3a://bucket/key") == "s3://bucket/key"
    assert arrow_location("hdfs://name:8020/x") == "hdfs://name:8020/x"


def test_epoch_files_by_uri_and_resumed(spark, tmp_path):
    nan = float("nan")
    df = spark.createDataFrame([("e_1", 1, None), ("e_1", 2, nan), ("e_1", 3, 0.5)], "file string, frame bigint, label double")
    folder = file_system(spark, str(tmp_path / "labels"))[1].toString()
    assert folder.startswith("file:")
    for resume in (False, True):
        write_epoch_csvs(df, folder, resume=resume).count()
        assert (tmp_path / "labels" / "e_1_glance.csv").read_text() == "frame,label\n1,\n2,NaN\n3,0.5\n"


def test_agreement_may_skip_missing_labels(spark):
    from clipframe.operators.mediation import agreement_summary

    made_up = [(True, True, True, None), (None, True, False, None), (False, None, True, "left")]
    frames = spark.createDataFrame(made_up, "bad_match boolean, old_label_match boolean, new_label_match boolean, decided string")
    strict, lenient = agreement_summary(frames).first(), agreement_summary(frames, skip_nulls=True).first()
    assert (strict.bad_match_sum, strict.bad_match_pct, strict.new_label_match_sum) == (None, None, 2)
    assert (lenient.bad_match_sum, float(lenient.bad_match_pct), float(lenient.old_label_match_pct)) == (1, 50.0, 100.0)
    assert isinstance(T0, datetime)
