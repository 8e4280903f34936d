"""The real-folder catalog source lists the same files as a walk of the tree."""

from __future__ import annotations

import os

import pytest

from clipframe.sources.catalog import list_files, scan_files


def test_scan_matches_walk(spark, tmp_path):
    # A made-up delivery tree, with an empty file and names that Spark's own file sources skip.
    tree = {
        "videos/2-panel/trip_1_100.mp4": b"x" * 10,
        "videos/2-panel/trip_1_700.mp4": b"x" * 3,
        "videos/4-panel/trip_1_100.mp4": b"y",
        "annotation/trip_1_100_glance.csv": b"frame,label\n1,road\n",
        "annotation/empty.csv": b"",
        "annotation/_hidden.csv": b"z",
        "notes.txt": b"n",
        "Übergabe 100%/.a+b.c.txt": b"",
        "videos/2-panel/deeper/still/x": b"1",
    }
    for rel, data in tree.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    got = {(r.in_path, r.file, r.size_bytes) for r in scan_files(spark, str(tmp_path), recursive=True).collect()}
    walked = set()
    for folder, _, names in os.walk(tmp_path):
        for name in names:
            full = os.path.join(folder, name)
            walked.add((full, name.rsplit(".", 1)[0], os.path.getsize(full)))
    assert got == walked and len(got) == len(tree)
    assert [r.file for r in scan_files(spark, str(tmp_path)).collect()] == ["notes"]
    with pytest.raises(FileNotFoundError):
        scan_files(spark, f"{tmp_path}/none")
    catalog = scan_files(spark, str(tmp_path), recursive=True)
    two = {r.file for r in list_files(catalog, f"{tmp_path}/videos/2-panel", r"[.]mp4$").collect()}
    assert two == {"trip_1_100", "trip_1_700"}
