"""Sampling: exact group sizes, seeded and partition-independent draws."""

from __future__ import annotations

from collections import Counter

import pytest

from clipframe.operators.selection import sample_per_subject
from clipframe.plans import selection
from tests.conftest import data_root


def _pool(spark, sizes: dict):
    # Made-up pool: subject -> number of eligible epochs (None is the unknown subject).
    rows = [(f"{s}_{i}", s, f"/x/{s}_{i}_glance.csv") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "clip_id string, subject_id bigint, in_path string")


def test_group_sizes(spark):
    pool = _pool(spark, {1: 11, 2: 12, 3: 30, None: 13})
    got = Counter(r.subject_id for r in sample_per_subject(pool, 12, seed=7).collect())
    assert got == {2: 12, 3: 12, None: 12}


def test_draw_ignores_partitioning_and_depends_on_seed(spark):
    pool = _pool(spark, {3: 30, 4: 50})
    a = {r.clip_id for r in sample_per_subject(pool, 12, seed=1).collect()}
    b = {r.clip_id for r in sample_per_subject(pool.repartition(7, "clip_id"), 12, seed=1).collect()}
    c = {r.clip_id for r in sample_per_subject(pool, 12, seed=2).collect()}
    assert a == b and a != c


def test_sample_is_valid_on_tables(spark, scratch):
    root = str(data_root() / "sf0.01")
    pool = selection.screen_coded_epochs(spark, root)
    sample = selection.select_sample(spark, root, out_dir=scratch, seed=3)
    sizes = Counter(r.subject_id for r in pool.collect())
    got = Counter(r.subject_id for r in sample.collect())
    assert got == {s: 12 for s, n in sizes.items() if n >= 12}
    cols = ["clip_id", "subject_id", "trip_id", "start_frame", "trip_label_share", "in_path"]
    assert sample.select(*cols).exceptAll(pool.select(*cols)).count() == 0
    again = selection.select_sample(spark, root, out_dir=f"{scratch}/again", seed=3)
    assert sorted(again.collect()) == sorted(sample.collect())


@pytest.mark.parametrize("seed", [0, 11])
def test_deliver_manifest_covers_every_asset(spark, scratch, seed):
    root = str(data_root() / "sf0.01")
    manifest = selection.deliver_sample(spark, root, out_dir=scratch, seed=seed).collect()
    by_asset = Counter(r.asset for r in manifest)
    clips = {r.clip_id for r in manifest}
    assert by_asset["labels_10hz"] == len(clips) == by_asset["can_10hz"]
    assert by_asset["video"] == 2 * len(clips)
    assert all(r.out_path is None or r.out_path.startswith("/share/glance_delivery/") for r in manifest)
