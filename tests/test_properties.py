"""Properties: results do not depend on partitioning; aligned keys are the union of source keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clipframe.plans import mediation
from clipframe.plans.common import Study
from tests.conftest import data_root
from tests.frames import spark_rows

QUERIES = [ mediation.agreement_summary,
           ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_under_other_shuffle_partitions(spark, query):
    root = str(data_root() / "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Counter(spark_rows(query(spark, root))[1])
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Counter(spark_rows(query(spark, root))[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert a == b


def test_aligned_keys_are_the_union_of_source_keys(spark):
    study = Study(spark, str(data_root() / "sf0.01"))
    aligned = {(r.file, r.frame) for r in study.aligned.select("file", "frame").distinct().collect()}
    signal = {(r.file, r.frame) for r in study.clips.select("file", "frame").collect()}
    delivered = {r.file for r in study.delivered.collect()}
    labels = {(r.file, r.frame) for r in study.labels.select("file", "frame").collect() if r.file in delivered}
    assert aligned == signal | labels


def test_alignment_multiplies_repeated_frames(spark):
    study = Study(spark, str(data_root() / "sf0.01"))
    per_set = study.labels.groupBy("label_set", "file", "frame").agg(F.count("*").alias("k"))
    counts = {}
    for r in per_set.collect():
        counts.setdefault((r.file, r.frame), {})[r.label_set] = r.k
    signal = {(r.file, r.frame) for r in study.clips.select("file", "frame").collect()}
    delivered = {r.file for r in study.delivered.collect()}
    expected = Counter()
    for key in signal | {k for k in counts if k[0] in delivered}:
        n = 1
        for s in ("old", "new", "mediation"):
            n *= counts.get(key, {}).get(s, 1)
        expected[key] = n
    got = Counter((r.file, r.frame) for r in study.aligned.select("file", "frame").collect())
    assert got == expected
