"""One hand-worked epoch through align, status, worklist, mediation and summary.

Epoch 'trip_1_100' (trip label 'trip_1', start frame 100). Signal rows exist
for frames 100-104 of the window (and 95, 96 and 700 outside it); labels
below; a dash means the source has no row.

frame  old    new    mediation  decision
99     road   left   road       right
100    road   road   road       -
101    road   left   road       road
102    left   road   road       road
103    left   right  left       blank
104    road   -      road       -
"""

from __future__ import annotations

import pytest

from clipframe.plans import mediation
from tests.builders import T0, catalog_row, write_tables

ANN = "/share/glance_delivery/annotation"
OLD = {99: "road", 100: "road", 101: "road", 102: "left", 103: "left", 104: "road"}
NEW = {99: "left", 100: "road", 101: "left", 102: "road", 103: "right"}
MED = {99: "road", 100: "road", 101: "road", 102: "road", 103: "left", 104: "road"}
DECIDED = {99: "right", 101: "road", 102: "road", 103: "  "}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    # Made-up epoch, trip and reviewer rows for this test.
    folder = str(tmp_path_factory.mktemp("golden"))
    label_rows = []
    for folder_name, labels in ((f"{ANN}/archive/previous", OLD), (f"{ANN}/archive/new", NEW), (ANN, MED)):
        path = f"{folder_name}/trip_1_100_glance.csv"
        label_rows += [(path, i + 1, frame, label) for i, (frame, label) in enumerate(sorted(labels.items()))]
    can = [("/media/subject_data/fleet_a/can/trip_1.csv", frame + 1, 1.0e15 + frame, 40.0, 1.0, 0.1, 0, 1)
           for frame in (95, 96, 100, 101, 102, 103, 104, 700)]
    decisions = [("trip_1_100", frame, OLD[frame], NEW.get(frame), choice, "rev_a", T0) for frame, choice in DECIDED.items()]
    return write_tables(
        spark,
        folder,
        trips=[(1, "trip_1", 7, "fleet_a", T0)],
        clip_files=[catalog_row("/share/glance_delivery/videos/2-panel/trip_1_100.mp4")],
        label_frames=label_rows,
        can_trip_rows=can,
        review_decisions=decisions,
    )


def test_decisions_applied(spark, golden):
    got = {r.frame: (r.mediated_label, r.old_label_match, r.new_label_match)
           for r in mediation.apply_decisions(spark, golden).collect()}
    assert got == {
        99: ("right", False, False),
        100: ("road", True, True),
        101: ("road", True, False),
        102: ("road", False, True),
        103: ("left", True, True),
        104: ("road", True, True),
    }


def test_agreement_summary(spark, golden):
    (s,) = mediation.agreement_summary(spark, golden).collect()
    assert s.old_label_match_sum == 4 and s.new_label_match_sum == 4
    assert s.old_label_match_pct == 66.67 and s.new_label_match_pct == 66.67
    assert s.n_unresolved == 1
    assert s.bad_match_sum is None and s.bad_match_pct is None
