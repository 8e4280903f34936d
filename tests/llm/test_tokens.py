"""Encoders, counters, the id store and packing against the tokenizer libraries."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clipframe.llm.byte_bpe import PATTERN, ByteBpe, RankQueue, encode_documents, parse_ranks
from clipframe.llm.id_store import read_id_store, write_id_store
from clipframe.llm.packing import best_fit_decreasing, pack_documents
from clipframe.llm.token_counts import TokenCounter, count_tokens
from clipframe.llm.tokens import TokenizerFile

#: Invented pieces of text that tokenizers split in unusual ways.
ODD = [" ", "  ", "\n", "\r\n", "\t", "\x1c", " ", "\x85", "　", "é", "ß", "日本", "'s", "'", "12", "½", "!!", "a", "B", "the", "ing",
       "\U0001f600", "́", "\x00", "_", "<|endoftext|>", "<|startoftext|>", "tion", "aaaa", "www", "--", "​"]
COLUMNS = "doc_id long, text string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice(["th", "er", "on", "ti", "a", "queue", "x", "ü", "."]) for _ in range(draw.randint(1, 6))) for _ in range(300)]
    found = [None, "", " ", "a" * 5000, " " * 700, "ab" * 1500 + " end", "\n\n\n x", "x \n"]
    found += ["".join(draw.choice(ODD) for _ in range(draw.randint(1, 30))) for _ in range(400)]
    found += ["".join(draw.choice([".", "\n", "ing", "é", "'s", ",", "B", " x", "½"]) for _ in range(draw.randint(1, 6))) for _ in range(2000)]
    found += [draw.choice([" ", "\t", "  ", " \n"]).join(draw.choices(words, k=draw.randint(1, 900))) for _ in range(60)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], COLUMNS)


def test_rank_queue_is_ordered():
    draw, queue = random.Random(1), RankQueue(50_000)
    entries = [(draw.randrange(5_000) * 10, draw.randrange(9)) for _ in range(3000)]
    for entry in entries:
        queue.push(*entry)
    found = []
    while bucket := queue.pop():
        found += [(bucket[0], position) for position in bucket[1]]
    assert found == sorted(entries)


def test_byte_bpe_equals_the_library_and_decodes(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = parse_ranks(file.read())
    pattern = PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:80]
        assert row.decoded == text.encode()


def test_byte_bpe_of_pieces_with_unordered_ranks():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"ab": 257, b"aa": 258, b"aaa": 259}
    library = tiktoken.Encoding("small", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    draw, own = random.Random(2), ByteBpe(ranks)
    pieces = [bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 12))) for _ in range(300)]
    for piece, ids in zip(pieces, own.encode_pieces(pieces), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(piece.decode())


def test_token_counts_equal_the_library(texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path) as file:
        counter = TokenCounter(json.load(file))
    for text in texts:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), text[:80]


@pytest.mark.parametrize("chunk", [7, 50, 1 << 20])
def test_count_tokens_over_a_table(docs, texts, chunk):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(docs, path, chunk).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows)) == expected


def test_long_texts_that_repeat_or_share_an_id(spark):
    rows = [(None, "one two three"), (None, "one two three"), (1, "one two three"), (1, "six seven eight"), (1, "a"), (2, None)]
    found = count_tokens(spark.createDataFrame(rows, COLUMNS), tokenizer_file("byte_bpe_50k.json"), chunk=4).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found) == [(0, 13, 3), (0, 13, 3), (1, 1, 1), (1, 13, 3), (1, 15, 3), (2, 0, 0)]


def test_text_of_over_a_million_characters(spark):
    path, text = tokenizer_file("byte_bpe_50k.json"), "\U0001f600x, two\n" * 150_000
    library = Tokenizer.from_file(path)
    (row,) = count_tokens(spark.createDataFrame([(1, text)], COLUMNS), path).collect()
    assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)


def test_empty_tables(docs):
    assert encode_documents(docs.limit(0), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert count_tokens(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_words_with_any_latin_letter_equal_the_library(name):
    path, draw = tokenizer_file(name), random.Random(3)
    letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
    ends = ["", "$$$", ",&&&", "#a", "*", "%5", "&<|endoftext|>", "'s", "\nÄb"]
    words = ["".join(draw.choices(letters, k=draw.randint(1, 6))) + draw.choice(ends) for _ in range(3000)]
    words += [f"{c}, {c}b {c}" for c in letters]
    library = Tokenizer.from_file(path)
    for word, ids in zip(words, TokenizerFile.read(path).encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_id_store_round_trip(spark, docs, texts, tmp_path, capsys):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    write_id_store(docs.repartition(5), str(tmp_path / "store"), path, end_id=1, block_docs=50)
    found = sorted(read_id_store(spark, str(tmp_path / "store")).collect())
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert sorted(read_id_store(spark, str(tmp_path / "store"), [3, 440]).collect()) == [found[3], found[440]]
    read_id_store(spark, str(tmp_path / "store"), [440]).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(first_id,440)" in plan and "GreaterThanOrEqual(last_id,440)" in plan
    assert read_id_store(spark, str(tmp_path / "store"), []).count() == 0


def test_id_store_of_few_and_repeated_rows(spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    for name, rows in {"none": [], "few": [(None, None), (4, "word"), (4, "word"), (-2, "")]}.items():
        write_id_store(spark.createDataFrame(rows, COLUMNS), str(tmp_path / name), path, end_id=1)
        found = read_id_store(spark, str(tmp_path / name)).select("doc_id", "start", "n_tokens").collect()
        assert sorted(map(tuple, found), key=lambda r: r[1]) == ([] if not rows else [(None, 0, 1), (-2, 1, 1), (4, 2, 2), (4, 4, 2)])


def test_packing_covers_every_id_once(spark, docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs.repartition(2), path, end_id=0, size=64).collect()
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.length, p.ids_crc32, p.doc_tokens) == (len(part), zlib.crc32(part.tobytes()), len(ids[p.doc_id]))
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) * 64 < 1.02 * sum(map(len, ids)) + 128


def test_best_fit_takes_the_tightest_window():
    window, offset, n = best_fit_decreasing(np.array([3, 6, 5, 4, 2]), 10)
    assert (window.tolist(), offset.tolist(), n) == ([1, 0, 1, 0, 1], [5, 0, 0, 6, 8], 2)


def test_packing_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], COLUMNS + "")
    path = tokenizer_file("byte_bpe_50k.json")
    assert sorted((p.doc_id or 0, p.doc_tokens) for p in pack_documents(rows, path, end_id=0).collect()) == [(0, 3), (1, 1), (1, 1)]
    assert pack_documents(rows.limit(0), path, end_id=0).count() == 0
