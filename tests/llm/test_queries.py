"""The corpus reports on a small study of made-up rows: held-out split, digests, limits and fingerprints."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import pytest
import tiktoken
from tokenizers import Tokenizer

from clipframe.llm import queries
from clipframe.llm.byte_bpe import PATTERN, parse_ranks

TEXTS = ["the end\tof  it", None, "", "word " * 600, "one two three four", "One two THREE four", "naïve 漢字"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text, "en", "host", 0) for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    vectors = [(n, [float(n % 7), float(n % 5), 1.0] + [0.0] * 61, 0) for n in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([(1, "the end")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_token_digests(spark, root):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = parse_ranks(file.read())
    pattern = PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: tuple(r)[1:] for r in queries.document_token_digests(spark, root).collect()}
    for n, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[n] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_token_counts_and_limit(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: (r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, root).collect()}
    counts = [len(library.encode(text or "", add_special_tokens=False).ids) for text in TEXTS]
    assert found == {n: (count, count > 512) for n, count in enumerate(counts)} and found[3][1]


def test_held_out_documents(spark, root):
    found = {r.doc_id: (r.held_out, r.lang_pred) for r in queries.document_languages(spark, root).collect()}
    assert found == {n: (crc32(str(n).encode()) % 4 == 2, "en" if text else "und") for n, text in enumerate(TEXTS)}


def test_fingerprints_of_texts_that_differ_in_case(spark, root):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, root).collect()}
    assert found[4] == found[5] and found[5][1] == 4 and len(found[4][0]) == 16
    assert found[1] == found[2] == ("0" * 16, 1)


def test_reports_on_vectors(spark, root):
    near = queries.nearest_vectors(spark, root).collect()
    assert sorted({r.query_id for r in near}) == [0, 50, 100] and len(near) == 15
    assert [r.vec_id for r in sorted(near)[:3]] == [35, 70, 105]  # copies of the first vector, in order
    clusters = queries.vector_clusters(spark, root).collect()
    assert len(clusters) == 120 and {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    assert len({(r.cluster, r.cluster_inertia, r.centroid_sha256) for r in clusters}) == len({r.cluster for r in clusters})


def test_resampled_documents(spark, root):
    found = queries.resampled_documents(spark, root).collect()
    assert len(found) == len(TEXTS) and all(r.rank is None for r in found)  # a tenth of one long document is none
