"""Held-out accuracy, rejection and odd rows of language identification."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.llm.language_id import fit_language_models, identify_languages, keep_identified

#: Invented syllables that stand for three languages.
SYLLABLES = {"aa": "the ing er on th and st re".split(), "bb": "ción os la que ar de ñ".split(), "cc": "сто при не на ра".split()}


def text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    rows = [(n, text(draw, lang := draw.choice([*SYLLABLES]), draw.randint(3, 60)), lang) for n in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(docs):
    held_out = F.col("doc_id") % 4 == 2
    found = identify_languages(docs, ~held_out).join(docs.select("doc_id", "lang"), "doc_id").where(held_out).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.99 * len(found)
    assert sum(r.rejected for r in found) <= 0.02 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, docs):
    odd = [(1000, None), (1001, ""), (1002, "12 !? \U0001f600"), (1003, "漢字漢語" * 30), (1004, "\U00010400\U00010401"), (None, "the and the ering"), (1005, "a\x00b")]
    every = docs.union(spark.createDataFrame([(*r, None) for r in odd], docs.schema)).withColumn("rejected", F.lit(1))
    found = {r.doc_id: r for r in identify_languages(every, F.lit(True)).where("doc_id is null or doc_id >= 1000").collect()}
    assert [found[n].lang_pred for n in (1000, 1001, 1002)] == ["und"] * 3
    assert found[None].lang_pred == "aa" and found[1004].lang_pred != "und"
    kept = keep_identified(every)
    assert kept.columns == every.columns
    assert {None} <= {r.doc_id for r in kept.collect()} and not {1000, 1001, 1002, 1003, 1004} & {r.doc_id for r in kept.collect()}


def test_probabilities_sum_to_one(docs):
    for least_share in (1e-8, 1e-3):  # with all grams, and with many left out
        models = fit_language_models(docs, least_share)
        for lang, levels in enumerate(models.levels):
            for before in ("the", " st", "zzz"):
                context = np.uint64(int.from_bytes(before.encode("utf-16-be"), "big") << 16)
                total = np.exp2(-models.bits(lang, context | levels[0][0]).astype(float)).sum()
                assert 0.8 < total <= 1 + 1e-5


def plain_probability(texts: list[str], alphabet: int, gram: str) -> float:
    """Interpolated Kneser-Ney written out: the chance of the last character after the ones before."""
    counts = {4: Counter(t[i : i + 4] for t in ("\0\0\0 " + t for t in texts) for i in range(1, len(t) - 3) if t[i : i + 4] != "\0\0\0 ")}
    for size in (3, 2, 1):
        counts[size] = Counter(longer[1:] for longer in counts[size + 1])
    p = 1 / alphabet
    for size in (1, 2, 3, 4):
        n, short = counts[size], gram[-size:]
        once, twice = sum(v == 1 for v in n.values()), sum(v == 2 for v in n.values())
        discount = once / (once + 2 * twice) if once and twice else 0.5
        followers = [v for k, v in n.items() if k[:-1] == short[:-1]]
        if followers:
            p = (max(n[short] - discount, 0) + discount * len(followers) * p) / sum(followers)
    return p


def test_models_equal_a_plain_version(spark):
    texts = ["the thing there", "ring the other thing", "one ring"]
    rows = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    models = fit_language_models(rows, calibration=F.lit(False))
    for gram in ("ther", "thin", "zing", "ring", "othe", "xyze", "e th", "the ", "rzzq"):
        key = np.array([int.from_bytes(gram.encode("utf-16-be"), "big")], np.uint64)
        assert np.exp2(-models.bits(0, key)[0]) == pytest.approx(plain_probability(texts, models.alphabet, gram), rel=1e-4), gram


def test_tables_without_labels(spark, docs):
    for rows in (docs.limit(0), docs.limit(5).withColumn("lang", F.lit(None).cast("string"))):
        assert {r.lang_pred for r in identify_languages(rows, F.lit(True)).collect()} <= {"und"}
        assert keep_identified(rows).count() == rows.count()
