"""Token counts from a BPE tokenizer compiled into a finite-state transducer.

The transducer reads a piece (one match of the split pattern) byte by byte. Its
state knows, for every place where a token could still begin, the last token
before that place; this settles how the next byte changes the tokenization.
Each transition carries the number of tokens it adds. States are made when a
text first needs them and then only looked up.

Very long texts are read in chunks, which Spark spreads over its tasks. What a
chunk does to the count before it depends on its head alone, up to the first
place where a piece must begin. A running sum over a text's chunks finds the
open ends that belong together, and these are counted in turn.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.llm.byte_bpe import PATTERN
from clipframe.llm.tokens import ByWord

_NEVER = 1 << 60


def byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Transducer:
    """Deterministic transducer that counts the tokens of a piece.

    At most ``most`` transitions are remembered; then it starts afresh.
    """

    def __init__(self, vocabulary: Iterable[str], merges: Sequence[tuple[str, str]], most: int = 600_000):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.parts = {left + right: (left, right, i) for i, (left, right) in reversed([*enumerate(merges)])}
        self.vocabulary = {t for t in vocabulary if len(t) == 1}
        for at, (left, right) in enumerate(merges):  # tokens whose own text is tokenized as them
            if left in self.vocabulary and right in self.vocabulary and self.stay_apart(left, right, at):
                self.vocabulary.add(left + right)
        self.begins = {t[:n] for t in self.vocabulary for n in range(1, len(t))}
        self.most = most
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, int] = {("", ((0, "", 0),)): 0}
        self.descriptions = [("", ((0, "", 0),))]
        self.next: list[dict[str, tuple[int, int]]] = [{}]
        self.transitions = 0

    def _edge(self, token: str, side: int, until: int) -> list[tuple[str, int]]:
        """Tokens that stand at the left (0) or right (1) edge of ``token`` as it is merged, and until which rank."""
        out = []
        while token:
            out.append((token, until))
            left, right, until = self.parts.get(token, ("", "", 0))
            token = (left, right)[side]
        return out

    def stay_apart(self, left: str, right: str, until: int = _NEVER) -> bool:
        """Whether nothing is merged across the border of two adjacent tokens before rank ``until``."""
        starts = self._edge(right, 0, until)
        for a, a_until in self._edge(left, 1, until):
            for b, b_until in starts:
                if (at := self.rank.get((a, b), _NEVER)) < a_until and at <= b_until:
                    return False
        return True

    def _step(self, state: int, letter: str) -> tuple[int, int]:
        """Make the transition from ``state`` with ``letter``.

        A state is the text since the first place where a token could still
        begin, and for each such place its offset, the last token before it and
        the number of tokens up to there, counted from the state's end.
        """
        text, places = self.descriptions[state]
        text += letter
        for offset, before, count in places:
            token = text[offset:]
            if token in self.vocabulary and (not before or self.stay_apart(before, token)):
                break
        added = count + 1
        open_places = [(o, b, c - added) for o, b, c in places if text[o:] in self.begins] + [(len(text), token, 0)]
        first = open_places[0][0]
        description = text[first:], tuple((o - first, b, c) for o, b, c in open_places)
        if description not in self.states:
            self.states[description] = len(self.next)
            self.descriptions.append(description)
            self.next.append({})
        self.next[state][letter] = self.states[description], added
        self.transitions += 1
        return self.next[state][letter]

    def count(self, piece: str) -> int:
        """Number of tokens of a piece, given in byte letters."""
        if self.transitions > self.most:
            self._restart()
        state = total = 0
        for letter in piece:
            state, added = self.next[state].get(letter) or self._step(state, letter)
            total += added
        return total


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE file of the tokenizers library."""

    #: Where a piece must begin: at white space that follows something else.
    BORDER = r"(?<=\P{White_Space})\p{White_Space}"

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        transducer, split, letters = Transducer(model["vocab"], merges), regex.compile(PATTERN).findall, byte_letters()
        self.by_word = ByWord(lambda text: sum(transducer.count("".join([letters[b] for b in p.encode()])) for p in split(text)), sum)
        self.first, self.last = regex.compile(self.BORDER).search, regex.compile("(?r)" + self.BORDER).search
        special = "|".join(regex.escape(t["content"]) for t in tokenizer["added_tokens"])
        self.special = regex.compile(special) if special else None

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string counts as that token, null as empty."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        return len(parts) - 1 + sum(map(self.by_word, parts))

    def ends(self, chunk: str) -> list[dict]:
        """The ends of a chunk that its neighbours complete, and the number of tokens between them.

        Only the second end begins a piece. A chunk in which no piece is sure to
        begin has one end, which is all of it.
        """
        first = self.first(chunk)
        if not first:
            return [{"begins": 0, "text": chunk, "inside": 0}]
        begin, end = first.start(), self.last(chunk).start()
        return [{"begins": 0, "text": chunk[:begin], "inside": 0}, {"begins": 1, "text": chunk[end:], "inside": self.count(chunk[begin:end])}]


@lru_cache(2)
def _loaded(data: bytes) -> TokenCounter:
    return TokenCounter(json.loads(data))


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = 1 << 20) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text).

    Null and empty texts have no bytes and no tokens; repeated rows are each
    counted; an empty table gives an empty one. Texts of over ``chunk``
    characters are counted in chunks by many tasks. The strings of special
    tokens must not hold white space.
    """
    with open(tokenizer, "rb") as file:
        data = file.read()

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _loaded(data)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    @F.arrow_udf("array<struct<begins: int, text: string, inside: long>>")
    def ends(chunks: pa.Array) -> pa.Array:
        counter = _loaded(data)
        kind = pa.struct({"begins": pa.int32(), "text": pa.string(), "inside": pa.int64()})
        return pa.array([counter.ends(text.as_py()) for text in chunks], pa.list_(kind))

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.where(~is_long).select("doc_id", "n_bytes", tokens("text").alias("n_tokens"))

    key = ["doc_id", "n_bytes", "hash", "copies"]  # rows that repeat are counted once, then listed again
    parts = F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}+"), F.lit(0))).alias("at", "part")
    chunks = rows.where(is_long).select("doc_id", "n_bytes", F.xxhash64("text").alias("hash"), parts)
    chunks = chunks.groupBy("doc_id", "n_bytes", "hash", "at").agg(F.first("part").alias("part"), F.count("*").alias("copies"))
    found = chunks.select(*key, "at", F.posexplode(ends("part")).alias("side", "end")).select(*key, "at", "side", "end.*")
    seam = F.sum("begins").over(Window.partitionBy(*key).orderBy("at", "side"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "side", "text")))
    seams = found.withColumn("seam", seam).groupBy(*key, "seam").agg(F.array_join(in_order["text"], "").alias("text"), F.sum("inside").alias("inside"))
    whole = seams.select(*key, (F.col("inside") + tokens("text")).alias("n")).groupBy(*key).agg(F.sum("n").alias("n_tokens"))
    each = F.explode(F.sequence(F.lit(1), "copies"))
    return short.unionByName(whole.select("doc_id", "n_bytes", "n_tokens", each).drop("col"))
