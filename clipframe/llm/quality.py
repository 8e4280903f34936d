"""Quality rules: statistics of single documents and the frequency of lines across documents.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import free_name, saved

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(of: Column) -> Column:
    """Number of words that lie in a run of ``WINDOW`` words found twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            ordered,
            lambda all_: F.filter(
                all_,
                lambda x, k: (x["h"] == F.get(all_, k - 1)["h"]) | (x["h"] == F.get(all_, k + 1)["h"]),
            ),
        )
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        gaps = _let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def joined(parts: Column, apart: int) -> Column:
        """Hash of each part with the one ``apart`` places later."""
        return F.zip_with(parts, F.slice(parts, apart + 1, F.size(parts)), lambda x, y: F.xxhash64(x, y))

    def count(hashes: Column) -> Column:
        eights = _let(joined(hashes, 1), lambda twos: _let(joined(twos, 2), lambda fours: joined(fours, 4)))
        runs = F.slice(eights, 1, F.size(hashes) - WINDOW + 1)
        return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))

    hashed = _let(F.transform(of, lambda word: F.xxhash64(word)), count)
    return F.when(F.size(of) <= WINDOW, F.lit(0).cast("long")).otherwise(hashed)


def document_statistics(docs: DataFrame, *also: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) per row, and the columns ``also``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    split = docs.select("doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines"), *also)
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        *also,
    )
    failed = too_poor(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed")
    return counted.select(*[c for c in counted.columns if c not in also], failed, *also)


def too_poor(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated runs."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def _line_hash(host: Column, line: Column) -> Column:
    """Hash of a line of ``host`` in lower case and with single spaces; null if it has no word."""
    plain = F.btrim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))
    return _let(plain, lambda x: F.when(x != "", F.xxhash64(host, x)))


def frequent_lines(docs: DataFrame, least_documents: int, share: float) -> DataFrame:
    """(host, lines) with the hashes of the lines that too many documents of a host (``source``) hold.

    Documents with the same lines are copies of one text and count as one; what
    to do with copies isn't decided here. The limit is ``share`` of the host's
    documents, but ``least_documents`` at least, or half of the documents where
    that is less. Two documents never make a line frequent: they may as well be
    two versions of one text.
    """
    hashes = F.filter(F.transform(F.split("text", "\n"), lambda x: _line_hash(F.col("source"), x)), lambda x: x.isNotNull())
    texts = saved(docs.where("text is not null").select(F.col("source").alias("host"), hashes.alias("lines")).distinct(), "distinct-documents")
    least = F.greatest(F.least(F.lit(float(least_documents)), F.col("count") / 2), F.lit(2.0))
    limits = texts.groupBy("host").count().select(F.col("host").alias("of"), F.greatest(F.col("count") * share, least).alias("most"))
    counted = texts.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").count().where("count > 2")
    often = counted.join(saved(limits, "host-limits"), F.col("host").eqNullSafe(F.col("of")) & (F.col("count") > F.col("most")))
    return saved(often.groupBy("host").agg(F.collect_set("line").alias("lines")), "frequent-lines")


def without_frequent_lines(docs: DataFrame, name: str, least_documents: int = 50, share: float = 0.01) -> DataFrame:
    """``docs`` and a column ``name``: the text without the frequent lines of its source."""
    host, lines = free_name(docs, "host_of_lines"), free_name(docs, "lines_to_remove")
    found = frequent_lines(docs.select("text", "source"), least_documents, share).toDF(host, lines)
    left = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains(lines, _line_hash(F.col("source"), x)), F.lit(False)))
    cleaned = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(found, docs["source"].eqNullSafe(found[host]), "left").select(*docs.columns, cleaned.alias(name))


def depleted(n_words: Column, n_left: Column, least_left: float) -> Column:
    """Whether under ``least_left`` of a text's words are left without its frequent lines."""
    return n_left < least_left * n_words


def judge_documents(docs: DataFrame, with_text: bool = False, least_left: float = 0.3, **limits) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, source).

    ``kept`` is false for texts that are too poor and for documents that
    frequent lines of their source make up almost wholly. Null and empty texts
    have no words and fail. The statistics are those of the whole text;
    ``with_text`` adds ``clean_text``, the text without its frequent lines.
    """
    cleaned = without_frequent_lines(docs.select("doc_id", "text", "source"), "clean_text", **limits)
    judged = document_statistics(cleaned, "clean_text")
    kept = ~F.col("base_failed") & ~depleted(F.col("n_words"), F.size(words(F.col("clean_text"))), least_left)
    return judged.select(*judged.columns[:-1], kept.alias("kept"), *["clean_text"] * with_text)


def keep_good(docs: DataFrame, least_left: float = 0.3, **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, their ``text`` without its frequent lines; other columns stay as they are."""
    name = free_name(docs, "clean_text")
    good = _let(words(F.col("text")), lambda w: ~too_poor(F.size(w), repeated_words(w)))
    whole = ~depleted(F.size(words(F.col("text"))), F.size(words(F.col(name))), least_left)
    cleaned = without_frequent_lines(docs, name, **limits).where(good).where(whole)
    return cleaned.select(*[F.col(name).alias(c) if c == "text" else c for c in docs.columns])
