"""Language identification with character language models.

One interpolated Kneser-Ney model of character 4-grams is fitted for each
language of the labelled documents. A text gets the language whose model codes
it in the fewest bits per character; a text that even the best model codes
much worse than known text of that language is rejected.

Four 16-bit code units fill a 64-bit integer, so a gram is its own hash without
collisions, and its suffixes (the lower orders) are its low bits. Models are
sorted arrays of these hashes with the bits they cost beside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.llm.common import saved, slices

ORDER = 4
UNKNOWN = "und"
PREDICTION = "lang_pred string, score double, bits_per_char double, rejected boolean"
#: Bits per character that a text of n characters may exceed the threshold by, divided by sqrt(n).
SHORT_TEXT_BITS = 4.0


@lru_cache(1)
def _fold() -> np.ndarray:
    """Code unit to lower-case letter; anything that isn't a letter becomes a space."""
    table = np.full(1 << 16, 32, np.uint16)
    for code in range(1 << 16):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """4-grams of all slices and, for each, the position of its slice in ``parts``."""
    raw = [part.encode("utf-16-le", "surrogatepass") for part in parts]
    pad = np.array([0, 0, 0, 32], np.uint16)  # a slice begins like a word, without context
    units = np.concatenate([x for r in raw for x in (pad, _fold()[np.frombuffer(r, np.uint16)])] + [pad[:1]])
    owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(r) // 2 + 4 for r in raw])
    space = units == 32
    keep = ~(space & np.concatenate(([False], space[:-1])))
    owner, units = owner[keep[:-1]], units[keep].astype(np.uint64)[:-1]
    gram = units[3:] | units[2:-1] << np.uint64(16) | units[1:-2] << np.uint64(32) | units[:-3] << np.uint64(48)
    inside = (units[3:] != 0) & (gram != 32)
    return gram[inside], owner[3:][inside]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (batch.slice(at, 1000) for batch in batches for at in range(0, len(batch), 1000)):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            for _, parts in slices(own, 1 << 19):
                gram, n = np.unique(_grams(parts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def gram_shares(labelled: DataFrame, least_share: float) -> DataFrame:
    """(lang, size, gram, share): what each gram has of its context, over all ``labelled`` (text, lang) rows.

    4-grams count their occurrences; shorter grams count the distinct grams,
    one character longer, that end in them (Kneser-Ney). The discount of a
    language and size and the total of a context come from all counts. Then
    grams with less than ``least_share`` of their language's and size's count
    are left out; what they had of their context goes to the shorter gram.
    """
    counts = (
        labelled.select("lang", "text").where("lang is not null and text is not null")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    level = saved(counts, "language-grams")
    every = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        level = level.groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n"))
        every = every.unionByName(level.withColumn("size", F.lit(size)))
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5)
    sizes = every.groupBy("lang", "size").agg(discount.alias("discount"), F.sum("n").alias("all"))
    # A context has at most as many grams as there are characters.
    context = Window.partitionBy("lang", "size", F.shiftrightunsigned("gram", 16))
    share = (F.col("n") - F.col("discount")) / F.sum("n").over(context)
    shares = every.join(sizes, ["lang", "size"]).withColumn("share", share)
    return shares.where(F.col("n") >= least_share * F.col("all")).select("lang", "size", "gram", "share")


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """A model for each language, and the rejection thresholds in bits per character.

    ``levels`` has, for each language and from size 1 up, the sorted grams with
    their bits and the sorted contexts with the bits of leaving them for a
    shorter one. Memory grows with the number of grams in all models together.
    """

    languages: list[str]
    levels: list[list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]
    alphabet: int
    thresholds: np.ndarray

    @classmethod
    def fit(cls, shares: pa.Table) -> LanguageModels:
        """Models from the rows of ``gram_shares``."""
        lang = shares["lang"].combine_chunks().dictionary_encode()
        found = [*lang.dictionary.to_pylist()]
        number, size = lang.indices.to_numpy(), shares["size"].to_numpy()
        grams, share = shares["gram"].to_numpy().view(np.uint64), shares["share"].to_numpy()
        models = cls(sorted(found), [], 1 + len(np.unique(grams[size == 1])), np.full(len(found), np.inf))
        for name in models.languages:
            levels: list[tuple[np.ndarray, ...]] = []
            models.levels.append(levels)
            for length in range(1, ORDER + 1):
                own = np.flatnonzero((number == found.index(name)) & (size == length))
                own = own[np.argsort(grams[own])]
                gram, part = grams[own], share[own]
                context, first, of = np.unique(gram >> np.uint64(16), return_index=True, return_inverse=True)
                left = np.maximum(1 - np.add.reduceat(part, first), 1e-9) if len(first) else part
                shorter = np.exp2(-models.bits(len(models.levels) - 1, gram).astype(np.float64))
                bits = -np.log2(part + left[of] * shorter)
                levels.append((gram, bits.astype(np.float32), context, -np.log2(left).astype(np.float32)))
        return models

    def bits(self, lang: int, gram: np.ndarray) -> np.ndarray:
        """Bits that the model of a language needs for the last character of each gram."""
        out, left = np.zeros(len(gram), np.float32), np.arange(len(gram))
        for size in range(len(self.levels[lang]), 0, -1):
            keys, bits, contexts, leaving = self.levels[lang][size - 1]
            short = gram[left] & np.uint64((1 << 16 * size) - 1)
            at, known = _find(keys, short)
            out[left[known]] += bits[at[known]]
            left, short = left[~known], short[~known]
            at, known = _find(contexts, short >> np.uint64(16))
            out[left[known]] += leaving[at[known]]
        out[left] += np.float32(np.log2(self.alphabet))
        return out

    def predict(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """The columns of ``PREDICTION`` for each text."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        letters = np.zeros(len(texts), bool)
        for owners, parts in slices([t or "" for t in texts]):
            gram, part = _grams(parts)
            text = np.asarray(owners)[part]
            kinds = np.unique(gram)
            kind = np.searchsorted(kinds, gram)
            length += np.bincount(text, minlength=len(texts))
            letters[text[gram & np.uint64(0xFFFF) != 32]] = True
            for lang in range(len(self.languages)):
                total[:, lang] += np.bincount(text, self.bits(lang, kinds)[kind], len(texts))
        for i in np.flatnonzero(~letters):  # letters outside the basic plane
            letters[i] = any(map(str.isalpha, texts[i] or ""))
        names = np.array([*self.languages, UNKNOWN], object)
        if not self.languages:
            return {"lang_pred": names[np.zeros(len(texts), int)], "score": np.zeros(len(texts)),
                    "bits_per_char": np.zeros(len(texts)), "rejected": ~letters}
        mean = total / np.maximum(length, 1)[:, None]
        best = mean.argmin(1)
        least = mean[np.arange(len(texts)), best]
        size = np.sqrt(np.maximum(length, 1))
        score = 1 / np.exp2((least[:, None] - mean) * size[:, None]).sum(1)
        far = (least - SHORT_TEXT_BITS / size > self.thresholds[best]) | (length == 0)
        return {"lang_pred": names[np.where(letters, best, len(self.languages))], "score": np.where(letters, score, 0.0),
                "bits_per_char": np.where(letters, least, 0.0), "rejected": far | ~letters}

    def predictor(self):
        """The models as a function from a text column to a struct of ``PREDICTION``."""

        @F.arrow_udf(PREDICTION)
        def language(texts: pa.Array) -> pa.Array:
            parts = [self.predict(texts.slice(at, 1000).to_pylist()) for at in range(0, max(len(texts), 1), 1000)]
            kinds = {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_char": pa.float64(), "rejected": pa.bool_()}
            return pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in parts]), t) for k, t in kinds.items()], list(kinds))

        return language


def fit_language_models(
    labelled: DataFrame, least_share: float = 1e-8, calibration: Column | None = None, slack_bits: float = 0.5
) -> LanguageModels:
    """Fit models on the (text, lang) rows of ``labelled``.

    All rows count. Grams rarer than ``least_share`` of a language's characters
    are coded through shorter ones, which bounds a model by 1 / ``least_share``.
    Rows where ``calibration`` holds (by default an eighth, by a hash of the
    text) don't enter the counts. The threshold of a language is what 99.9 % of
    its calibration rows stay under, plus ``slack_bits``; a language without
    such rows never rejects.
    """
    if calibration is None:
        calibration = F.crc32(F.col("text")) % 8 == 0
    labelled = labelled.where("lang is not null and text is not null")
    models = LanguageModels.fit(gram_shares(labelled.where(~calibration), least_share).toArrow())
    if not models.languages:
        return models
    found = labelled.where(calibration).select("lang", models.predictor()("text").alias("p"), F.length("text").alias("n"))
    excess = F.col("p.bits_per_char") - SHORT_TEXT_BITS / F.sqrt(F.greatest("n", F.lit(1)))
    limits = found.where("p.lang_pred = lang").groupBy("lang").agg(F.percentile_approx(excess, 0.999, 1000).alias("bits"))
    for lang, bits in limits.collect():  # a row for each language
        models.thresholds[models.languages.index(lang)] = bits + slack_bits
    return models


def identify_languages(docs: DataFrame, learn_from: Column, **options) -> DataFrame:
    """``docs`` (doc_id, text, lang) as doc_id with the columns of ``PREDICTION``.

    Models are fitted on the rows where ``learn_from`` holds and ``lang`` isn't
    null. A text that is null or has no letter is 'und' with score 0 and counts
    as rejected. So does a text whose letters all lie outside the basic plane, which no model knows. Without any labelled row every text is 'und', and only those
    without a letter are rejected. Repeated rows are each predicted; ties go to
    the language first in alphabetical order.
    """
    models = fit_language_models(docs.where(learn_from), **options)
    return docs.select("doc_id", models.predictor()("text").alias("p")).select("doc_id", "p.*")


def keep_identified(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose language is identified; all columns stay as they are."""
    models = fit_language_models(docs.select("text", "lang"), **options)
    return docs.where(~models.predictor()("text")["rejected"])
