"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in few.
The search maps a fingerprint to its number of set bits in each of 32 segments
of two bits. The Manhattan distance of two such count vectors never exceeds
the number of differing bits, so linked fingerprints are near each other there.
With the segments dealt into groups, a distance of r leaves all but r groups
unchanged: a pair within range meets in a cell of at least one of the grids
that leave r groups out. Pairs that meet are verified on the bits themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import free_name, saved
from clipframe.llm.components import connected_components

_WHITE = b" \t\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int, seed: int = 42, block: int = 1 << 16) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, block):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), seed) for i in range(start, min(n, start + block))],
            "<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs`` (doc_id, text); null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def segment_counts(bits: Column) -> Column:
    """Number of set bits (0 to 2) in each two-bit segment, packed in the same two bits."""
    other, low = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    two, one = bits.bitwiseAND(other).bitwiseAND(low), bits.bitwiseXOR(other).bitwiseAND(low)
    return F.shiftleft(two, 1).bitwiseOR(one)


def _cells(counts: Column, distance: int, groups: int) -> Column:
    """The grid cells of a count vector: one for each choice of groups that may differ."""
    masks = [0] * groups
    for segment in range(32):
        masks[segment % groups] |= 3 << 2 * segment
    cells = []
    for number, kept in enumerate(combinations(masks, groups - distance)):
        mask = sum(kept)
        cells.append(F.struct(F.lit(number).alias("grid"), counts.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("cell")))
    return F.array(*cells)


def near_links(prints: DataFrame, distance: int, groups: int = 5, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (fingerprint, node) within ``distance`` bits.

    ``fingerprint`` is distinct. Cells of up to ``crowded`` members are joined
    pair by pair. In fuller cells the number of pairs would explode, so their
    members are linked through common neighbours instead: two fingerprints
    within ``distance`` bits share a value that is half that distance from
    both, rounded up for one of them. Both ways find every link.
    """
    cells = saved(
        prints.select("fingerprint", "node", F.explode(_cells(segment_counts(F.col("fingerprint")), distance, groups)).alias("at"))
        .select("fingerprint", "node", "at.grid", "at.cell"),
        "simhash-cells",
    )
    sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(cells.join(sizes, ["grid", "cell"]), "simhash-shared-cells")
    few = shared.where(F.col("members") <= crowded).drop("members")
    left, right = few.alias("l"), few.alias("r")
    pairs = (
        left.join(right, ["grid", "cell"])
        .where("l.fingerprint < r.fingerprint")
        .where(F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance)
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    )
    dense = shared.where(F.col("members") > crowded).select("fingerprint", "node").distinct()
    return pairs.union(_links_by_midpoint(dense, distance)).distinct()


def _flips(most: int) -> list[int]:
    """All 64-bit masks with up to ``most`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]
    return [m - (m >> 63 << 64) for m in masks]


def _links_by_midpoint(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all ``prints`` within ``distance`` bits, without forming pairs.

    Two fingerprints are that near exactly if some value lies within half the
    distance (rounded down) of one and the rest of it of the other. All that
    reach a value are linked to the smallest node on its other side.
    """
    near, far = distance // 2, distance - distance // 2

    def reached(most: int) -> DataFrame:
        middles = F.transform(F.array(*map(F.lit, _flips(most))), lambda m: m.bitwiseXOR(F.col("fingerprint")))
        return prints.select("node", F.explode(middles).alias("middle"))

    def to_smallest(points: DataFrame, others: DataFrame) -> DataFrame:
        hubs = others.groupBy("middle").agg(F.min("node").alias("hub"))
        return points.join(hubs, "middle").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    links = to_smallest(reached(far), reached(near))
    return links if near == far else links.union(to_smallest(reached(near), reached(far)))


def near_duplicate_components(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, itself
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Rows with a null doc_id link nothing and have a null component,
    unless their fingerprint also belongs to documents with an id. Repeated
    rows are kept and share their component. An empty table gives an empty one.
    """
    prints = saved(fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    links = near_links(nodes.where("node is not null"), distance)
    # A doc_id that comes with several texts joins what each of them is linked to.
    several = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("l"), F.max("fingerprint").alias("h")).where("l <> h")
    same_id = prints.join(several, "doc_id", "left_semi").join(nodes, "fingerprint")
    links = links.union(same_id.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    roots = connected_components(links)
    found = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest doc_id.

    All columns stay as they are. Rows with a null doc_id stay. Of rows that
    share a kept doc_id, one stays.
    """
    found = saved(near_duplicate_components(docs.select("doc_id", "text"), shingle, distance), "simhash-components")
    name = free_name(docs, "dropped_id")
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")
    ids = found.where("doc_id = component_id")
    if ids.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))
