"""Export files with unreadable ones among them, and refreshes that compute only what changed."""

from __future__ import annotations

import json

from clipframe.operators.reconcile import ALIGNED_COLUMNS
from clipframe.plans.common import Study
from clipframe.plans.refresh import read_reconciled_epochs, refresh_reconciled_epochs
from tests.builders import catalog_row, write_tables

DELIVERED = "/share/glance_delivery/videos/2-panel/fleet_1_7_{}.mp4"
OLD = "/share/glance_delivery/annotation/archive/previous/fleet_1_7_{}_glance.csv"


def test_a_refresh_computes_only_changed_epochs(spark, tmp_path):
    catalog = [catalog_row(DELIVERED.format(start)) for start in (0, 600, 1200)]
    signals = [("/can/fleet_1_7.csv", line, float(line), 1.0, 0.0, 0.0, 0, 0) for line in range(1, 900)]
    labels = [(OLD.format(start), n + 1, start + n, "road") for start in (0, 600) for n in range(4)]

    def study(name: str, labels: list[tuple], catalog: list[tuple] = catalog) -> Study:
        return Study(spark, write_tables(spark, str(tmp_path / name), clip_files=catalog, can_trip_rows=signals, label_frames=labels))

    def refreshed(study: Study, table: str = "table") -> dict[str, int]:
        return {r.file: r.refresh for r in refresh_reconciled_epochs(study, str(tmp_path / table)).collect()}

    first = refreshed(study("before", labels))
    assert len(set(first.values())) == 1 and len(first) == 3
    assert refreshed(study("shuffled", labels[::-1], catalog * 2)) == first
    changed = labels[:-1] + [(*labels[-1][:3], "mirror")]
    after = study("after", changed)
    second = refreshed(after)
    assert [f for f in second if second[f] != first[f]] == ["fleet_1_7_600"]
    written = spark.read.parquet(str(tmp_path / "table" / "rows" / f"refresh={second['fleet_1_7_600']}"))
    assert {r.file for r in written.collect()} == {"fleet_1_7_600"}
    saved = read_reconciled_epochs(spark, str(tmp_path / "table"))
    assert sorted(saved.collect(), key=str) == sorted(after.aligned.select(*ALIGNED_COLUMNS).collect(), key=str)
    gone = refreshed(study("gone", changed, catalog[:2]))
    assert gone == {f: second[f] for f in ("fleet_1_7_0", "fleet_1_7_600")}
    assert {r.file for r in read_reconciled_epochs(spark, str(tmp_path / "table")).select("file").distinct().collect()} == set(gone)
