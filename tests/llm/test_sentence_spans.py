"""Passages that repeat across and within documents."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from clipframe.llm import common
from clipframe.llm.sentence_spans import remove_repeated_passages, sentence_runs
from clipframe.session import new_run_dir


def prose(draw: random.Random, words: int, stops: float = 0.08) -> str:
    return " ".join(f"{draw.choice('abcdeé')}{draw.randrange(10**6)}" + "." * (draw.random() < stops) for _ in range(words))


@pytest.mark.parametrize("stops", [0.0, 0.08, 0.3])
def test_shared_passage_stays_once(spark, stops):
    draw = random.Random(6)
    passages = [prose(draw, 60, stops) for _ in range(30)]
    own = {n: (prose(draw, 80, stops), prose(draw, 50, stops)) for n in range(90)}
    texts = {n: f"{own[n][0]} {passages[n % 30]}\n{own[n][1]}" for n in own}
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()], "doc_id long, text string, spans_to_remove string")
    found = remove_repeated_passages(docs)
    assert found.columns == docs.columns
    left = {r.doc_id: r.text for r in found.collect()}
    assert all(left[n] == texts[n] for n in range(30))
    removed = [len(set(passages[n % 30].split()) - set(left[n].split())) for n in range(30, 90)]
    assert sum(removed) / len(removed) > 36 and min(removed) > 15
    for n in range(30, 90):
        assert set(own[n][0].split()) | set(own[n][1].split()) <= set(left[n].split())


def test_shared_passage_goes_to_its_last_word(spark):
    draw = random.Random(11)
    passages = [prose(draw, 51, 0) for _ in range(200)]
    own = {n: (prose(draw, 40, 0), prose(draw, 40, 0)) for n in range(400)}
    rows = [(n, f"{own[n][0]} {passages[n % 200]} {own[n][1]}") for n in own]
    left = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(left[n] == rows[n][1].split() for n in range(200))
    assert all(left[n] == " ".join(own[n]).split() for n in range(200, 400))


def test_repeats_within_a_text_and_odd_rows(spark):
    draw = random.Random(8)
    passage, copy = prose(draw, 90), prose(draw, 200)
    rows = [(1, f"{passage}\n{passage}\n{passage}"), (2, None), (3, ""), (None, passage), (4, "short text"), (5, copy), (6, copy), (7, "De. La. Le. " * 3), (5, copy)]
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in left}
    assert len(left) == len(rows) and len(texts[1]) < 1.5 * len(passage) and texts[1].startswith(passage)
    assert (texts[2], texts[3], texts[None], texts[4], texts[5], texts[7]) == (None, "", passage, "short text", copy, rows[7][1])
    assert texts[6].strip() == ""


def repeated_windows(texts: dict[int, list[str]], size: int) -> dict[int, set[int]]:
    """Positions of the words of each text that lie in a window of ``size`` words found earlier, overlaps aside."""
    first, found = {}, {n: set() for n in texts}
    for n in sorted(texts):
        for at in range(len(texts[n]) - size + 1):
            of, place = first.setdefault(tuple(texts[n][at : at + size]), (n, at))
            if of != n or at >= place + size:
                found[n].update(range(at, at + size))
    return found


@pytest.mark.parametrize("stops", [0.0, 0.1])
def test_removed_words_against_all_windows(spark, stops):
    draw = random.Random(21)
    texts = {}
    for n in range(150):
        shared = draw.choice(list(texts.values())) if texts else []
        start, size = draw.randrange(len(shared) + 1), draw.choice([10, 25, 40, 60, 120])
        texts[n] = [*prose(draw, 50, stops).split(), *shared[start : start + size], *prose(draw, 50, stops).split()]
    rows = [(n, " ".join(words)) for n, words in texts.items()]
    left = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    may_go, must_go = repeated_windows(texts, 20), repeated_windows(texts, 50)
    assert sum(map(len, must_go.values())) > 1000
    for n, words in texts.items():
        kept = set(left[n])  # all words of a text differ
        gone = {at for at, word in enumerate(words) if word not in kept}
        assert must_go[n] <= gone <= may_go[n]


def test_a_word_repeated_over_and_over_keeps_its_first_run(spark):
    rows = [(1, "echo " * 30), (2, "other " * 100)]
    left = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left[1] == ["echo"] * 30
    assert left[2] == ["other"] * 20


def test_texts_without_repeats_leave_little_on_disk(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(n, prose(draw, 300)) for n in range(400)]
    folders = []

    def new_folder(session, job):
        folders.append(Path(new_run_dir(session, job)))
        return str(folders[-1])

    monkeypatch.setattr(common, "new_run_dir", new_folder)
    left = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in left) == rows
    written = sum(f.stat().st_size for folder in folders for f in folder.rglob("*.parquet"))
    assert folders and written < sum(len(text) for _, text in rows) / 5


def test_runs_do_not_depend_on_what_stands_before():
    draw = random.Random(3)
    passage = prose(draw, 100)
    alone = set(sentence_runs(passage.encode(), 3, 20, 8)[0].tolist())
    within = set(sentence_runs(f"{prose(draw, 37)} {passage.replace(' ', '  ')}".encode(), 3, 20, 8)[0].tolist())
    assert len(alone - within) <= 1 < len(alone)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
