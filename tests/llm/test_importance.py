"""Importance resampling against a plain version, and its ranks over many segments."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from clipframe.llm.importance import resample

COLUMNS = "doc_id long, text string"


def plain(docs: list[tuple], target: list[str | None], percent: int, buckets: int) -> set[tuple]:
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [crc32(w.encode()) % buckets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc, text in docs:
        found = features(text)
        h = int(sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("segment_rows", [37, 1_000_000])
def test_equals_a_plain_version(spark, segment_rows):
    draw = random.Random(4)
    words = ["Ärger", "the", "THE", "x1", "naïve", "don't", "a_b", "漢字", "end.", "\x1f", "Straße"]
    docs = [(n, " ".join(draw.choices(words[: draw.randint(2, 11)], k=draw.randint(0, 60)))) for n in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "the " * 50_000), (-3, "X " * 20)]
    target = ["the end", None, "x1 naïve naïve"]
    rows = spark.createDataFrame(docs, COLUMNS).repartition(7).selectExpr("*", "1 as row", "2 as segment")
    found = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, 2024, buckets=50, segment_rows=segment_rows)
    assert set(map(tuple, found.collect())) == plain(docs, target, 30, 50)


def test_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert resample(none, none, 10, 1).count() == 0
    copies = spark.createDataFrame([(7, "w " * 20)] * 500 + [(None, "v " * 20)], COLUMNS)
    found = resample(copies, none, 50, 1, segment_rows=40).collect()
    assert len(found) == 501 and sorted(r.rank for r in found if r.rank) == list(range(1, 251))


def test_runs_of_words_are_features_too(spark):
    rows = spark.createDataFrame([(1, "a b c")], COLUMNS)
    assert resample(rows, rows, 10, 1, longest=2).first().n_features == 5
