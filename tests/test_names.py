"""Name parsing, state codes and time codes on hand-picked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clipframe.functions.names import clip_keys, start_frame_of_document, strip_word_suffix
from clipframe.functions.timecode import frames_to_millis, millis_to_clock
from clipframe.operators.signals import plan_video_clips
from clipframe.sources.signals import automation_level


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "stem, expected",
    [
        ("1001_300", ("1001_300", 1001, 300, False)),
        ("1001_b300", ("1001_300", 1001, 300, True)),
        ("1001_300_glance", ("1001_300", 1001, 300, False)),
        ("fleet_a_s05001_1001_300", ("1001_300", 1001, 300, False)),
        ("300002_19_can", ("300002_19", 300002, 19, False)),
        ("1001_B300", (None, None, None, None)),
        ("notes", (None, None, None, None)),
        ("1001_-30_glance", (None, None, None, None)),
    ],
)
def test_clip_keys(spark, stem, expected):
    df = spark.createDataFrame([(stem,)], "stem string")
    row = df.select(*[c.alias(n) for n, c in clip_keys("stem").items()]).first()
    assert (row.clip_id, row.trip_id, row.start_frame, row.has_b) == expected


@pytest.mark.parametrize(
    "name, expected",
    [("1001__300", 300), ("1001_-30", -30), ("20200101_0007_1001_b300", 300), ("notes", 0),
     ("20200727_2100_300000_b82", 82), ("300000_b635", 635)],
)
def test_start_frame_of_document(spark, name, expected):
    assert _one(spark, start_frame_of_document, name) == expected


def test_word_suffix_is_letters_only(spark):
    # Made-up names: a Unicode-letter suffix is stripped, a digit suffix is not.
    assert _one(spark, strip_word_suffix, "trip_1_100_glance") == "trip_1_100"
    assert _one(spark, strip_word_suffix, "trip_1_100_échantillon") == "trip_1_100"
    assert _one(spark, strip_word_suffix, "trip_1_100") == "trip_1_100"


@pytest.mark.parametrize(
    "acc, lkas, level",
    [(0, 1, "L0"), (1, 0, "L1"), (0, 2, "L2"), (None, 0, "L2"), (1, None, "L2"), (0, 3, "L2"), (2, 1, "L2")],
)
def test_automation_level(spark, acc, lkas, level):
    df = spark.createDataFrame([(acc, lkas)], "acc_active int, lkas_mode int")
    assert df.select(automation_level().alias("l")).first().l == level


@pytest.mark.parametrize("start, seconds", [(0, 0.0), (1, 0.0), (300, 9.966), (970, 32.3), (2, 0.033)])
def test_cut_start_time(spark, start, seconds):
    df = spark.createDataFrame([(f"fleet_a_s1_7_{start}",)], "file string")
    row = plan_video_clips(df).first()
    assert row.start_time == seconds
    assert row.vid_path.endswith("/fleet_a_s1_7.mp4") and row.duration_s == 20


def test_clock_strings(spark):
    df = spark.range(1, 200001).select(millis_to_clock(frames_to_millis(F.col("id"))).alias("t"), "id")
    got = {r.id: r.t for r in df.where(F.col("id").isin(2, 6, 30, 108000, 200000)).collect()}
    assert got == {2: "00:00:00.066", 6: "00:00:00.200", 30: "00:00:01.000", 108000: "01:00:00.000",
                   200000: "01:51:06.666"}
