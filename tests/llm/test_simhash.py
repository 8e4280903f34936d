"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from clipframe.llm.components import connected_components
from clipframe.llm.simhash import fingerprint, keep_one_of_each, near_duplicate_components, near_links

COLUMNS = "doc_id long, text string"


def roots(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_fingerprint_by_definition():
    text = "The  CAT\tsat é on the cat Sat É"
    words = ["the", "cat", "sat", "é", "on", "the", "cat", "sat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(7)]
    assert fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert fingerprint(text.encode(), 3, block=2) == fingerprint(text.encode(), 3)
    assert fingerprint(b"Two words", 3) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("crowded", [2, 64])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_what_brute_force_connects(spark, distance, crowded):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for near in [*prints][:30]:
        for _ in range(6):
            near ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(near)
    prints = dict(enumerate(sorted(prints)))
    expected = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= distance}
    table = spark.createDataFrame([(p - (p >> 63 << 64), n) for n, p in prints.items()], "fingerprint long, node long")
    links = {(min(l), max(l)) for l in map(tuple, near_links(table, distance, crowded=crowded).collect())}
    assert links <= expected
    assert roots(prints, links) == roots(prints, expected)
    assert crowded == 2 or links == expected


def test_components(spark):
    draw = random.Random(9)
    chain = [(n, n + 1) for n in range(60)]
    hub = [(100, n) for n in range(101, 160)]
    links = chain + hub + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(70)] + [(5, 5), (None, 3), (7, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    known = [l for l in links if None not in l]
    assert found == {n: r for n, r in roots({n for l in known for n in l}, known).items() if n != r}


def test_documents(spark):
    words = [f"w{n}" for n in range(300)]
    near = " ".join(["x", *words[1:]])
    rows = [(9, " ".join(words)), (4, " ".join(words)), (7, " ".join(words).upper()), (5, "another text of its own"), (1, None), (2, ""), (None, "no id here"), (5, "another text of its own")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], COLUMNS + ", component_id int")
    found = {(r.doc_id, r.component_id) for r in near_duplicate_components(docs, 3, 2).collect()}
    assert found == {(9, 4), (4, 4), (7, 4), (5, 5), (1, 1), (2, 1), (None, None)}
    assert near != rows[0][1]
    kept = keep_one_of_each(docs, 3, 2)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5] and kept.columns == docs.columns
    assert near_duplicate_components(docs.limit(0), 3, 2).count() == 0
