"""The whole run from documents to packed sequences on a small made-up corpus, and on tables with next to nothing."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key_id long"
SYLLABLES = {"aa": "the ing er on th and st re".split(), "bb": "ción os la que ar de ñu".split()}


def prose(draw: random.Random, lang: str, words: int) -> str:
    text = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 5))) + ("." if n % 9 == 8 else "") for n in range(words)]
    return " ".join(text)


@pytest.fixture
def run(spark, tmp_path):
    def run_over(rows: list[tuple]):
        spark.createDataFrame([(*row, len(row[1] or ""), 0) for row in rows], COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_over


def test_what_reaches_the_sequences(run):
    draw = random.Random(8)
    rows = [(n, prose(draw, lang, 120), lang, f"host{n % 3}") for n in range(80) for lang in [draw.choice([*SYLLABLES])]]
    passage = prose(draw, "aa", 60)
    rows += [
        (100, rows[0][1], rows[0][2], "host0"),  # an exact copy
        (101, rows[1][1] + " end", rows[1][2], "host1"),  # a near copy
        (102, f"{prose(draw, 'aa', 60)}. {passage}. {prose(draw, 'aa', 60)}", "aa", "host2"),
        (103, f"{prose(draw, 'aa', 60)}. {passage}. {prose(draw, 'aa', 60)}", "aa", "host2"),  # shares a passage
        (104, "漢字漢語" * 60, None, "host0"),  # a language that no label names
        (105, "the " * 200, "aa", "host0"),  # repeats itself
        (106, None, None, None), (107, "", "aa", "host1"), (108, " \n\t " * 50, "aa", None),
    ]
    pieces = run(rows)
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert {*range(80), 102, 103} - tokens.keys() == set()
    assert not {100, 104, 105, 106, 107, 108} & tokens.keys()
    assert tokens[103] < 0.8 * tokens[102]
    for doc, total in tokens.items():
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert [start for start, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) == total


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, " \n\t ", "aa", "host"), (2, " \n\t ", "aa", "host")]])
def test_nothing_to_pack(run, rows):
    assert run(rows) == []


def test_text_of_white_space_is_dropped_after_passages_are_cut(spark):
    rows = spark.createDataFrame([(1, " \n\t　"), (2, "word"), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_repeated_passages(spark, rows, "").collect()] == [2]
