"""Quality statistics against plain Python, and the frequency of lines across documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clipframe.llm.quality import judge_documents, keep_good

COLUMNS = "doc_id long, text string, source string"


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if found[run] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_statistics_equal_plain_python(spark):
    draw = random.Random(3)
    marks = ["a", "b", "é#", "\n", "\t", " ", "  ", "\x0b", "<b>", "\u00a0", "\U0001f600"]
    texts = [None, "", *("".join(draw.choice(marks[: draw.randint(2, 11)]) + " " * draw.randint(0, 1) for _ in range(draw.randint(1, 80))) for _ in range(500))]
    rows = judge_documents(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], COLUMNS)).collect()
    assert {r.doc_id: tuple(r[1:-1]) for r in rows} == {i: statistics(t) for i, t in enumerate(texts)}


def own_text(n: int) -> str:
    return "\n".join(" ".join(f"w{n}x{i}x{k}" for k in range(10)) for i in range(4))


@pytest.fixture
def corpus(spark):
    """Invented pages: 60 with a common footer, 60 of little else, 100 exact copies and 30 clean ones."""
    footer = " ".join(f"footer{k}" for k in range(40))
    rows = [(n, own_text(n) + "\n" + footer, "host") for n in range(60)]
    rows += [(100 + n, f"title {n}\n{footer}\nmore {n}", "host") for n in range(60)]
    rows += [(200 + n, own_text(999), "host") for n in range(100)]
    rows += [(400 + n, own_text(n + 1000), None) for n in range(30)]
    rows += [(None, own_text(5000), "host"), (500, None, "host"), (501, "", None)]
    return spark.createDataFrame([(*r, 7) for r in rows], COLUMNS + ", kept int")


def test_documents_made_of_frequent_lines_go(corpus):
    kept = {r.doc_id for r in keep_good(corpus).collect()}
    assert kept == {None, *range(60), *range(200, 300), *range(400, 430)}
    assert {r.doc_id for r in judge_documents(corpus.drop("kept")).collect() if r.kept} == kept
    assert keep_good(corpus).columns == corpus.columns


def test_lines_of_a_repeated_block_are_frequent(spark):
    """Invented pages: a header of six lines and one own line, on a large and a small host."""
    header = [" ".join(f"header{i}x{k}" for k in range(9)) for i in range(6)]
    rows = [(n, "\n".join([*header, f"own line {n}"]), "small" if n < 12 else "large") for n in range(120)]
    judged = judge_documents(spark.createDataFrame(rows, COLUMNS), with_text=True).collect()
    assert {(r.doc_id, r.clean_text, r.kept) for r in judged} == {(n, f"own line {n}", False) for n in range(120)}


def test_kept_texts_lose_their_frequent_lines(corpus):
    left = {r.doc_id: r.text for r in keep_good(corpus).collect()}
    assert all(left[n] == own_text(n) for n in range(60))
    assert all(left[n] == own_text(999) for n in range(200, 300)) and left[400] == own_text(1000)


def test_repeated_rows_share_the_verdict(spark, corpus):
    twice = corpus.union(corpus)
    assert keep_good(twice).count() == 2 * keep_good(corpus).count()


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], COLUMNS)).count() == 0
