"""Catalog and annotation operators on a few rows, with results worked out by hand."""

from __future__ import annotations

import pytest

from clipframe.layout import DEFAULT_LAYOUT as AT
from clipframe.operators.annotations import classify_tasks, pivot_tasks, usable_epochs
from clipframe.operators.catalog import coded_epochs, coded_videos, delivered_epochs, filter_paths, find_missing, find_orphans, match_files, paired_clips
from clipframe.operators.selection import screen_coded_epochs
from clipframe.sources.tables import SCHEMAS
from tests.builders import T0, catalog_row

PATHS = [
    f"{AT.videos_2panel}/run_a_7_100.mp4",
    f"{AT.videos_2panel}/run_a_7_900.mp4",
    f"{AT.videos_2panel}/run_b_8_0.mp4",
    f"{AT.videos_4panel}/run_a_7_100.mp4",
    f"{AT.label_set_folders['old']}/run_a_7_100_glance.csv",
    f"{AT.label_set_folders['new']}/run_a_7_100_glance.csv",
    f"{AT.label_set_folders['old']}/run_z_9_5_glance.csv",
    f"{AT.coded_labels}/7_100_glance.csv",
    f"{AT.coded_labels}/7_900_glance.csv",
    f"{AT.coded_labels}/notes.csv",
    f"{AT.source_videos}/Fleet_A/7_b100.mp4",
    f"{AT.source_videos}/fleet_a/reclip/7_100.mp4",
    f"{AT.source_videos}/fleet_a/7_b900.mp4",
    f"{AT.source_videos}/fleet_a/baselines/7_900.mp4",
    f"{AT.source_videos}/fleet_b/7_900.mp4",
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([catalog_row(p) for p in [*PATHS, PATHS[0]]], SCHEMAS["clip_files"])


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame([(7, "run_a_7", 1, "fleet_a", T0)], SCHEMAS["trips"])


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_delivered_epochs_count_per_subject(catalog, trips):
    found = delivered_epochs(catalog, trips, quota=2).select("file", "subject_id", "n", "below_quota")
    assert rows(found) == [("run_a_7_100", 1, 2, False), ("run_a_7_900", 1, 2, False), ("run_b_8_0", None, 1, True)]


def test_missing_and_orphaned_files(catalog):
    assert rows(find_missing(catalog).select("file")) == [("run_a_7_900",), ("run_b_8_0",)]
    assert rows(find_orphans(catalog)) == [(PATHS[6], "run_z_9_5_glance", "run_z_9_5")]


def test_label_files_of_each_epoch(catalog):
    assert rows(match_files(catalog)) == [
        ("run_a_7_100", PATHS[4], PATHS[5], None), ("run_a_7_900", None, None, None), ("run_b_8_0", None, None, None),
    ]


def test_pairs_of_videos_and_blocking_labels(spark, catalog, trips):
    assert rows(filter_paths(catalog).select("in_path")) == sorted((p,) for p in PATHS[10:13])
    coded = coded_epochs(catalog, trips)
    assert rows(coded.select("clip_id", "subject_id")) == [("7_100", 1), ("7_900", 1)]
    videos = coded_videos(catalog, coded)
    assert rows(videos.select("clip_id", "panels", "n_vids")) == [("7_100", 2, 2), ("7_100", 4, 2), ("7_900", 4, 1)]
    paired = paired_clips(coded, videos)
    assert rows(paired.select("clip_id")) == [("7_100",)]
    for label, left in [("Road", 1), (None, 1), ("Eyes Closed", 0)]:
        lines = spark.createDataFrame([(PATHS[7], 1, 0.0, label)], SCHEMAS["coded_10hz"])
        assert screen_coded_epochs(paired, lines).count() == left


def test_tasks_side_by_side(spark):
    names = spark.createDataFrame([("Steering Control",), ("steering control",), ("glance_x",), ("misc_review",)], "dataset string")
    assert rows(classify_tasks(names).select("dataset", "task")) == [
        ("Steering Control", None), ("glance_x", "glance"), ("misc_review", None), ("steering control", "steeringcontrol"),
    ]
    summary = [
        ("glance_b", "7_100", "glance", 600, "b.mp4", False),
        ("glance_a", "7_100", "glance", 600, "c.mp4", False),
        ("steeringcontrol", "7_100", "steeringcontrol", 600, "a.mp4", False),
        ("secondarytasks", "7_100", "secondarytasks", 10, "a.mp4", False),
        ("glance_a", "7_900", "glance", 600, "d.mp4", False),
        ("misc", "8_0", None, 5, "e.mp4", True),
    ]
    schema = "dataset_norm string, sample_id string, task string, framecount long, filename string, uncodable boolean"
    wide = pivot_tasks(spark.createDataFrame(summary, schema))
    chosen = wide.select("sample_id", "trip_id", "start_frame", "dataset_glance", "filename_glance", "framecount_secondarytasks")
    assert rows(chosen) == [("7_100", 7, 100, "glance_a", "c.mp4", 10), ("7_900", 7, 900, "glance_a", "d.mp4", None)]
    assert rows(usable_epochs(wide)) == [("7_100", 600)]
