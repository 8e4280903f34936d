"""Signal windows: the bucketed range join against a plain one, and CSV line positions."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipframe.operators import signals as sig
from clipframe.operators.signals import clip_rows
from clipframe.plans import signals
from clipframe.sources.signals import SIGNAL_TYPES, ingest_trip_signals, read_trip_csvs
from clipframe.sources.tables import SCHEMAS
from tests.conftest import data_root


def _trip_rows(spark, lengths: dict):
    # Made-up trip signal rows: one line per frame.
    rows = [(f"/media/subject_data/fleet_a/can/{trip}.csv", line, float(line), 30.0, 0.0, 0.0, 0, 1)
            for trip, n in lengths.items() for line in range(1, n + 1)]
    schema = ("in_path string, line_no bigint, ts_micro double, vehicle_speed_mph double, "
              "steering_wheel_position_deg double, lateral_acceleration double, acc_active int, lkas_mode int")
    return spark.createDataFrame(rows, schema)


def _epochs(spark, starts: list[tuple[str, int]]):
    return spark.createDataFrame([(f"{t}_{s}", t, s) for t, s in starts],
                                 "file string, trip_label_share string, start_frame bigint")


def _plain(rows, epochs, length):
    keyed = rows.withColumn("trip_label_share", F.regexp_extract("in_path", r"([^/]*)\.csv$", 1)).withColumn(
        "frame", F.col("line_no") - 1)
    cond = (keyed["trip_label_share"] == epochs["trip_label_share"]) & keyed["frame"].between(
        epochs["start_frame"], epochs["start_frame"] + length - 1)
    return keyed.join(epochs, cond).select("file", "frame")


def test_window_sizes(spark):
    rows = _trip_rows(spark, {"trip_9": 1000})
    epochs = _epochs(spark, [("trip_9", 0), ("trip_9", 300), ("trip_9", 700), ("trip_9", 1000)])
    got = {r.file: r.n for r in clip_rows(rows, epochs).groupBy("file").agg(F.count("*").alias("n")).collect()}
    assert got == {"trip_9_0": 600, "trip_9_300": 600, "trip_9_700": 300}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    lengths=st.dictionaries(st.sampled_from(["a", "b", "c"]), st.integers(0, 400), min_size=1),
    starts=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-300, 500)), min_size=1, max_size=6),
    length=st.sampled_from([7, 50, 120]),
)
def test_bucketed_join_equals_plain_join(spark, lengths, starts, length):
    rows = _trip_rows(spark, lengths)
    epochs = _epochs(spark, list(dict.fromkeys(starts)))
    got = sorted(clip_rows(rows, epochs, length).select("file", "frame").collect())
    assert got == sorted(_plain(rows, epochs, length).collect())


def test_csv_line_numbers_survive_split_files(spark, tmp_path):
    # A made-up trip file large enough to be read in several splits.
    folder = tmp_path / "can"
    folder.mkdir()
    n = 30000
    with open(folder / "trip_5.csv", "w") as out:
        out.write("ts_micro,other,vehicle_speed_mph,steering_wheel_position_deg,lateral_acceleration,acc_active,lkas_mode\n")
        for i in range(n):
            out.write(f"{i},x,{i % 70}.5,NA,0.1,{i % 2},{i % 3}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_trip_csvs(spark, str(folder))
        assert rows.rdd.getNumPartitions() > 1
        got = rows.select((F.col("line_no") - 1 - F.col("ts_micro")).alias("d")).where("d != 0").count()
        assert got == 0 and rows.count() == n
        assert rows.where(F.col("steering_wheel_position_deg").isNotNull()).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_raw_csv_landing_equals_table_landing(spark, tmp_path):
    from clipframe.plans import signals
    from tests.conftest import data_root

    tables = str(data_root() / "sf0.001")
    rows = spark.read.parquet(f"{tables}/can_trip_rows.parquet").dropDuplicates(["in_path", "line_no"])
    trips = sorted(r.in_path for r in rows.select("in_path").distinct().collect())[:2]
    folder = tmp_path / "media"
    for path in trips:
        lines = rows.where(F.col("in_path") == path).orderBy("line_no").collect()
        target = folder / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        # Columns in another order plus one extra, with NA for NULL; no lines lost.
        with open(target, "w") as out:
            out.write("lkas_mode,ts_micro,extra,vehicle_speed_mph,acc_active,steering_wheel_position_deg,"
                      "lateral_acceleration\n")
            for i, r in enumerate(lines, start=1):
                assert r.line_no == i
                vals = [r.lkas_mode, repr(r.ts_micro), "z", r.vehicle_speed_mph, r.acc_active,
                        r.steering_wheel_position_deg, r.lateral_acceleration]
                out.write(",".join("NA" if v is None else str(v) for v in vals) + "\n")
    got = signals.ingest_trip_signals(spark, tables, str(tmp_path / "out"), csv_path=str(folder))
    got = got.withColumn("in_path", F.regexp_replace("in_path", "^" + str(folder), ""))
    expected = signals.ingest_trip_signals(spark, tables, str(tmp_path / "out2")).where(F.col("in_path").isin(trips))
    cols = ["in_path", "frame", "ts_micro", "vehicle_speed_mph", "acc_active", "lkas_mode", "automation_level"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_automation_changes_and_clocks(spark, chunk, monkeypatch):
    # Made-up trip: line, clock in microseconds, cruise and lane-keeping states. Line 6 is lost, line 4 was sent twice.
    monkeypatch.setattr(sig, "ROWS_PER_CHUNK", chunk)
    nan, step = float("nan"), 1_000_000 / 30
    lines = [(1, nan, 0, 0), (2, step, 0, 0), (3, 2 * step, None, 0), (4, 3 * step, 1, 0), (4, 3 * step, 1, 0), (5, 2 * step, 1, 2), (7, 6 * step + 500_000, 1, None), (8, 7 * step, 0, 1)]
    rows = spark.createDataFrame([("/can/t_1.csv", n, ts, 0.0, 0.0, 0.0, acc, lkas) for n, ts, acc, lkas in lines] + [("/can/u_1.csv", 9, nan, 0.0, 0.0, 0.0, 0, 0)], SCHEMAS["can_trip_rows"])
    assert sorted(map(tuple, sig.automation_changes(rows).collect())) == [("t_1", 3, "L0", "L1"), ("t_1", 4, "L1", "L2"), ("t_1", 7, "L2", "L0")]
    found = {r.in_path[5]: tuple(r)[1:] for r in sig.clock_check(rows).collect()}
    assert found["u"] == (1, 0, 0, None)
    assert found["t"][:3] == (7, 1, 2) and found["t"][3] == pytest.approx(0.5)


def test_landed_frames_give_the_same_clips_from_fewer_folders(spark, tmp_path):
    tables = str(data_root() / "sf0.001")
    signals.ingest_trip_signals(spark, tables, str(tmp_path))
    expected, found = signals.clip_trip_signals(spark, tables), signals.clip_trip_signals(spark, tables, f"{tmp_path}/trip_frames")
    assert expected.count() == found.count() > 0 and expected.exceptAll(found).count() == 0
    assert "dynamicpruning" in found._jdf.queryExecution().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_holds_no_rows_before_the_shuffle(spark):
    plan = _plan(ingest_trip_signals(_trip_rows(spark, {"trip_9": 3})))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_levels_hold_no_rows_before_the_shuffle(spark):
    plan = _plan(signals.automation_level(spark, str(data_root() / "sf0.001")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_changes_shuffle_each_line_once(spark):
    plan = _plan(sig.automation_changes(_trip_rows(spark, {"trip_9": 3})))
    assert plan.count("Exchange") == 2 and "Aggregate" not in plan  # lines, then chunk ends with changes


def test_clocks_shuffle_each_line_once(spark):
    plan = _plan(sig.clock_check(_trip_rows(spark, {"trip_9": 3})))
    assert plan.count("Exchange") == 2 and "Join" not in plan  # lines, then chunks


def test_header_places_are_found_without_sorting_text(spark, tmp_path):
    # Made-up trip file whose data also holds the name of a column.
    names = ["note", *SIGNAL_TYPES]
    (tmp_path / "t_1.csv").write_text(",".join(names) + "\nts_micro,1,2,3,4,0,1\nx,5,6,7,8,1,0\n")
    rows = read_trip_csvs(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in rows.orderBy("line_no").collect()] == [(1, 1.0, 2.0, 3.0, 4.0, 0, 1), (2, 5.0, 6.0, 7.0, 8.0, 1, 0)]
    assert "SortAggregate" not in _plan(rows)
