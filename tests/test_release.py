"""The released dataset and glance reports on frames written out by hand (all made up)."""

from __future__ import annotations

import pytest

from clipframe.operators import release as rel

NAN = float("nan")
MEDIATED = "file string, frame bigint, ts_micro double, vehicle_speed_mph double, steering_wheel_position_deg double, " \
    "automation_level string, lateral_acceleration double, mediated_label string, bad_frame boolean, bad_match boolean, decided string"


def test_frames_are_held_back_for_every_reason(spark):
    def row(frame, label="road", bad=False, speed=1.0, disputed=False, decided=None):
        return ("e_1", frame, 0.0, speed, None, "manual", NAN, label, bad, disputed, decided)

    rows = [row(1), row(1, disputed=None), row(2, bad=True), row(3), row(3, "left"), row(4, disputed=True), row(5, disputed=True),
            row(5, speed=2.0, bad=True), row(6, disputed=True, decided="road")]
    found = rel.judge_frames(spark.createDataFrame(rows, MEDIATED)).collect()
    assert {r.frame: r.reasons for r in found} == {
        1: [], 2: ["incomplete"], 3: ["conflicting"], 4: ["unresolved"], 5: ["incomplete", "conflicting", "unresolved"], 6: []}
    assert len(found) == 6


def test_eyes_off_road(spark):
    glances = [("a", "left", 0, 49), ("a", "phone", 50, 69), ("a", "road_ahead", 70, 79), ("a", "eyes closed", 80, 80), ("a", "left", 82, 82),
               ("b", "not_codable", 0, 9), ("c", "road_ahead", 5, 9), ("d", "left", 0, 59), ("d", "not_codable", 60, 60), ("d", "left", 61, 61)]
    rows = spark.createDataFrame([(*g, g[3] - g[2] + 1) for g in glances], "file string, target string, first_frame bigint, last_frame bigint, n_frames bigint")
    epochs = spark.createDataFrame([("a", 1), ("c", 1), ("b", 2), ("d", None)], "file string, subject_id bigint")
    assert {tuple(r) for r in rel.eyes_off_road(rows, epochs).collect()} == {
        (1, 87, 72 / 87, 3, 1, 70 / 30), (2, 0, None, 0, 0, None), (None, 61, 1.0, 2, 0, 2.0)}


def test_gaze_around_automation_changes(spark):
    changes = spark.createDataFrame([("t_1", 130, "L0", "L2"), ("t_1", 5000, "L0", "L2"), ("u_1", 130, "L0", "L2")], "trip_label_share string, frame bigint, from_level string, to_level string")
    delivered = spark.createDataFrame([("t_1_100",), ("t_1_131",)], "file string")
    labels = [("t_1_100", 99 + n, label) for n, label in ((1, "Left "), (30, "road"), (31, "left"), (32, None), (60, "left"), (61, "left"))]
    released = spark.createDataFrame([*labels, ("t_1_131", 131, "road")], "file string, frame bigint, label string")
    found = {tuple(r)[2:] for r in rel.gaze_around_changes(changes, delivered, released).collect()}
    assert found == {(-1, "left", 1, 0.5), (-1, "road", 1, 0.5), (0, "left", 2, 1.0), (1, "left", 1, 1.0)}


def test_glances(spark):
    labels = [(1, "Road "), (2, "road"), (2, " ROAD"), (2, None), (3, "left"), (4, "road"), (6, "road"), (7, "road"), (7, "left"), (8, " "), (9, "road")]
    final = spark.createDataFrame([("e_1", *x) for x in labels] + [("e_2", 10, "road")], "file string, frame bigint, label string")
    found = {(r.file, r.first_frame, r.last_frame, r.target, r.n_frames) for r in rel.glance_episodes(final).collect()}
    assert found == {("e_1", 1, 2, "road", 2), ("e_1", 3, 3, "left", 1), ("e_1", 4, 4, "road", 1), ("e_1", 6, 6, "road", 1),
                     ("e_1", 9, 9, "road", 1), ("e_2", 10, 10, "road", 1)}


def test_label_set_agreement(spark):
    rows = [("a", "a", None)] * 4 + [("b", "b", None)] * 3 + [("a", "b", None)] * 2 + [("b", "a", None), (None, "a", "x"), ("a", None, None)]
    found = {(r.set_a, r.set_b): r[2:] for r in rel.label_set_agreement(
        spark.createDataFrame(rows, "old_label string, new_label string, mediation_label string")).collect()}
    n, differ, percent, kappa = found["old", "new"]
    assert (n, differ, percent) == (10, 3, 30.0) and kappa == pytest.approx((0.7 - 0.5) / 0.5)
    assert found["old", "mediation"] == (0, 0, None, None) and found["new", "mediation"][:3] == (1, 1, 100.0)


def test_overlapping_epochs(spark):
    files = spark.createDataFrame([("t_1_0",), ("t_1_599",), ("t_1_600",), ("t_1_1300",), ("u_1_0",)], "file string")
    labels = [("t_1_0", 599, "road"), ("t_1_599", 599, "LEFT"), ("t_1_599", 600, "road"), ("t_1_600", 600, "Road")]
    found = rel.overlapping_epochs(files, spark.createDataFrame(labels, "file string, frame bigint, label string")).collect()
    assert {tuple(r) for r in found} == {("t_1_0", "t_1_599", "t_1", 1, 1, 1), ("t_1_599", "t_1_600", "t_1", 599, 1, 0)}
