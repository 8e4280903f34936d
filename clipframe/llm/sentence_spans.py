"""Repeated passages: runs of sentences that stand in the corpus more than once.

Every run of consecutive sentences is hashed and looked up in the whole corpus.
Of each repeated run the first occurrence stays, by doc_id and then by place in
the text, and so do others that overlap it. What any later one covers is removed,
together with the words around it up to where it differs from the first one.

Sentences end at punctuation and line ends. Long ones are cut further after the
word with the smallest hash of each few words, so equal passages are cut alike
wherever they stand, even when the text around them has no punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import free_name, row_key, saved

#: Odd multiplier of the rolling hash and its inverse modulo 2^64.
_R = 0x9E3779B97F4A7C15
_R_INVERSE = pow(_R, -1, 1 << 64)
#: For each byte, whether a word that ends with it ends a sentence.
_ENDS = np.isin(np.arange(256), list(b".!?;:"))
_WHITE = b" \t\n\x0b\x0c\r"


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _range_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end) of ``values``, from one running sum."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * _powers(_R, len(values)), dtype=np.uint64)))
    mixed = (sums[end] - sums[start]) * _powers(_R_INVERSE, len(values) + 1)[start]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _smallest_nearby(values: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the smallest of some ``width`` consecutive ones."""
    if len(values) < width:
        return np.zeros(len(values), bool)
    edge = np.zeros(width - 1, np.uint64)
    return _over_windows(np.maximum, np.concatenate((edge, _over_windows(np.minimum, values, width), edge)), width) == values


def sentence_runs(text: bytes, sentences: int, least_words: int, cut: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every run of sentences in a UTF-8 text, in byte offsets.

    From each sentence the run goes on until it has ``sentences`` of them and
    ``least_words`` words; one more run reaches the text's end. Of any ``cut``
    consecutive words one at least ends a sentence: the one with the smallest
    hash, if none does by punctuation. White space doesn't count.
    """
    data = np.frombuffer(text, np.uint8)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate(([True], white, [True]))))
    start, end = edge[::2], edge[1::2]
    if len(start) < least_words:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    word = _range_hash(_byte_values()[data], start, end)
    closes = _ENDS[data[end - 1]]
    before_line_end = np.searchsorted(start, np.flatnonzero(data == 10)) - 1
    closes[before_line_end[(before_line_end >= 0) & (before_line_end < len(start) - 1)]] = True
    closes |= _smallest_nearby(np.where(closes, np.uint64(0), word | np.uint64(1)), cut)
    closes[-1] = True
    last = np.flatnonzero(closes)  # last word of each sentence
    first = np.concatenate(([0], last[:-1] + 1))
    enough = np.searchsorted(last, first + least_words - 1)
    to = np.maximum(np.arange(len(first)) + sentences - 1, enough)
    whole = to < len(first)
    first, upto = first[whole], last[to[whole]]
    if len(upto) and upto[-1] < last[-1]:  # one more run, so the text's end is covered too
        first, upto = np.append(first, first[-1]), np.append(upto, last[-1])
    return _range_hash(word, first, upto + 1), start[first], end[upto]


def _runs_of(docs: DataFrame, sentences: int, least_words: int, cut: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            for i, text in enumerate(batch.column(2).cast(pa.large_binary())):
                run, start, end = sentence_runs(text.as_py(), sentences, least_words, cut)
                columns = [np.full(len(run), ids[i]), np.full(len(run), hashes[i]), run.view(np.int64), start, end]
                for a in range(0, len(run), 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(c[a : a + (1 << 16)]) for c in columns], names)

    names = ["key_id", "key_text", "run", "first_byte", "end_byte"]
    keyed = docs.where("doc_id is not null and text is not null").select(*row_key(), F.col("text").cast("string"))
    return keyed.select(F.col("key_id").cast("long"), "key_text", "text").mapInArrow(find, ", ".join(f"{n} long" for n in names))


def _words_at(data: bytes, at: int, forward: bool, most: int) -> list[bytes]:
    """Up to ``most`` words after or before the byte ``at``, the nearest first."""
    size = 16 * most
    while True:
        found = (data[at : at + size] if forward else data[max(0, at - size) : at]).split()
        whole = size >= (len(data) - at if forward else at)
        if whole or len(found) > most:  # the farthest word may be cut off
            return found[:most] if forward else found[: -most - 1 : -1]
        size *= 2


def _extended(data: bytes, at: int, words: bytes, forward: bool) -> int:
    """``at`` moved over the words that ``data`` shares with ``words``, the nearest first."""
    for word in words.split():
        start = at
        if forward:
            while start < len(data) and data[start] in _WHITE:
                start += 1
            end = start + len(word)
            same = data[start:end] == word and (end == len(data) or data[end] in _WHITE)
        else:
            while start and data[start - 1] in _WHITE:
                start -= 1
            end = start - len(word)
            same = end >= 0 and data[end:start] == word and (end == 0 or data[end - 1] in _WHITE)
        if not same:
            break
        at = end
    return at


def _repeated_ranges(docs: DataFrame, sentences: int, least_words: int, cut: int) -> DataFrame:
    """One row per stretch of a document that repeated runs cover: key, byte range, and the first occurrences at its ends.

    A hash that occurs once is dropped before occurrences are compared. Rows
    that repeat exactly are one document.
    """
    # Found twice, not saved: a table of all runs takes as much disk as the texts.
    runs = _runs_of(docs, sentences, least_words, cut)
    often = saved(runs.groupBy("run").count().where("count > 1").select("run"), "repeated-runs")
    runs = saved(runs.join(often, "run", "left_semi"), "places-of-repeated-runs")
    place = F.struct("key_id", "key_text", "first_byte", "end_byte")
    # Saved, so that Spark can split the join where many documents share a run.
    firsts = saved(runs.groupBy("run").agg(F.min(place).alias("first")), "first-places")
    # A word repeated over and over forms runs that overlap their own first occurrence; those stay with it.
    same_text = (F.col("key_id") == F.col("first.key_id")) & (F.col("key_text") == F.col("first.key_text"))
    later = runs.join(firsts, "run").where(~same_text | (F.col("first_byte") >= F.col("first.end_byte")))
    spans = later.groupBy("key_id", "key_text").agg(F.array_sort(F.collect_set(F.struct("first_byte", "end_byte", "first"))).alias("spans"))
    # Runs that start later don't end earlier, so each stretch begins and ends where neighbours don't overlap.
    starts = F.filter("spans", lambda x, i: F.coalesce(F.get("spans", i - 1)["end_byte"] < x["first_byte"], F.lit(True)))
    ends = F.filter("spans", lambda x, i: F.coalesce(F.get("spans", i + 1)["first_byte"] > x["end_byte"], F.lit(True)))

    def end_of(run, byte: str, forward: bool):
        first = run["first"]
        return F.struct(first["key_id"].alias("of_id"), first["key_text"].alias("of_text"), first[byte].alias("at"), F.lit(forward).alias("forward"))

    stretch = F.zip_with(
        starts, ends,
        lambda a, b: F.struct(
            a["first_byte"].alias("first_byte"), b["end_byte"].alias("end_byte"),
            end_of(a, "first_byte", False).alias("before"), end_of(b, "end_byte", True).alias("after"),
        ),
    )
    return spans.select("key_id", "key_text", F.explode(stretch).alias("x")).select("key_id", "key_text", "x.*")


def repeated_spans(docs: DataFrame, sentences: int = 3, least_words: int = 20, cut: int = 8) -> DataFrame:
    """(key_id, key_text, spans) with the byte ranges to remove from each document that has any.

    With each range come the words that stand before and after its first
    occurrence, as many as can lie between a run and the end of a shared passage.
    """
    most = 3 * cut + least_words

    @F.arrow_udf("array<binary>")
    def words_at(texts: pa.Array, places: pa.Array) -> pa.Array:
        found = []
        for text, asked in zip(texts, places):
            data = text.as_py().encode()
            found.append(pa.array([b" ".join(_words_at(data, x["at"], x["forward"], most)) for x in asked.as_py()], pa.binary()))
        lengths = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.concat_arrays(found))

    ranges = saved(_repeated_ranges(docs, sentences, least_words, cut), "repeated-ranges")
    asked = ranges.select(F.explode(F.array("before", "after")).alias("x")).select("x.*").distinct()
    asked = saved(asked.groupBy("of_id", "of_text").agg(F.collect_list(F.struct("at", "forward")).alias("places")), "ends-of-first-places")
    match = (docs["doc_id"] == asked["of_id"]) & (F.xxhash64(docs["text"]) == asked["of_text"])
    found = docs.join(asked, match).select("of_id", "of_text", "places", words_at("text", "places").alias("words"))
    found = found.select("of_id", "of_text", F.explode(F.arrays_zip("places", "words")).alias("x"))
    found = saved(found.select(F.struct("of_id", "of_text", "x.places.at", "x.places.forward").alias("end"), "x.words").distinct(), "words-around-first-places")
    for side in ("before", "after"):
        ranges = ranges.join(found.select(F.col("end").alias(side), F.col("words").alias(f"words_{side}")), side)
    span = F.struct("first_byte", "end_byte", "words_before", "words_after")
    return ranges.groupBy("key_id", "key_text").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> Iterator[str | None]:
    """Texts without the given byte ranges, which are sorted and may overlap once extended."""
    for text, ranges in zip(texts, spans):
        text, ranges = text.as_py(), ranges.as_py()
        if not ranges:
            yield text
            continue
        data, parts, at = text.encode(), [], 0
        for r in ranges:
            parts.append(data[at : max(at, _extended(data, r["first_byte"], r["words_before"], False))])
            at = max(at, _extended(data, r["end_byte"], r["words_after"], True))
        yield b"".join([*parts, data[at:]]).decode()


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated runs of sentences removed from ``text``; all other columns and rows stay.

    Null texts stay null, and rows with a null doc_id or fewer words than a run
    stay as they are. Rows that repeat exactly are changed alike.
    """
    found = saved(repeated_spans(docs.select("doc_id", "text"), **options), "repeated-spans")
    name = free_name(docs, "spans_to_remove")
    found = found.withColumnRenamed("spans", name)

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(_without(texts, spans), pa.string())

    match = (docs["doc_id"] == found["key_id"]) & (F.xxhash64(docs["text"]) == found["key_text"])
    joined = docs.join(found, match, "left").select(*[docs[c] for c in docs.columns], found[name])
    cleaned = F.when(F.col(name).isNull(), F.col("text")).otherwise(remove_spans("text", name))
    return joined.withColumn("text", cleaned).select(*docs.columns)
