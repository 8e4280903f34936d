"""One function of (spark, tables folder) for each corpus operator, over its whole table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.llm.byte_bpe import encode_documents
from clipframe.llm.centroids import cluster_vectors, first_centroids, whole_vectors
from clipframe.llm.common import read_corpus_table
from clipframe.llm.graph_search import finite_vectors, nearest_neighbours
from clipframe.llm.id_store import read_id_store, write_id_store
from clipframe.llm.importance import resample
from clipframe.llm.language_id import identify_languages
from clipframe.llm.packing import pack_documents
from clipframe.llm.quality import judge_documents
from clipframe.llm.sentence_spans import remove_repeated_passages
from clipframe.llm.simhash import near_duplicate_components
from clipframe.llm.token_counts import count_tokens
from clipframe.llm.topk_search import scaled_vectors, top_k
from clipframe.llm.url_rules import judge_urls
from clipframe.session import new_run_dir

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth vector."""
    vectors = scaled_vectors(read_corpus_table(spark, root, "embeddings", "vec_id", "embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is held out of the fitting."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_char", "rejected")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the given rules or by mined ones."""
    return judge_urls(read_corpus_table(spark, root, "pages", "page_id", "url"), URL_RULES)


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    found = encode_documents(docs, _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds 512."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    return count_tokens(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir)).withColumn("over_limit", F.col("n_tokens") > 512)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document, and its text without frequent lines."""
    return judge_documents(read_corpus_table(spark, root, "documents", "doc_id", "text", "source"), with_text=True)


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a new store and describe what is read back from it."""
    path = new_run_dir(spark, "token-ids")
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    write_id_store(docs, path, _tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return read_id_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    return pack_documents(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), end_id=0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place in the corpus already has."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    before = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    cleaned = remove_repeated_passages(before)
    return cleaned.select("doc_id", "text", (F.col("n_bytes") - F.octet_length("text")).alias("removed_bytes"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(read_corpus_table(spark, root, "documents", "doc_id", "text"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the five nearest other vectors, by cosine, of every fiftieth vector."""
    vectors = finite_vectors(read_corpus_table(spark, root, "embeddings", "vec_id", "embedding"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector of 64 components among 40, with the inertia and a digest of each cluster's centroid."""
    vectors = whole_vectors(read_corpus_table(spark, root, "embeddings", "vec_id", "embedding"), width=64)
    found, centroids = cluster_vectors(vectors, first_centroids(vectors, 40, seed=2), rounds=5)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    digests = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    clusters = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    described = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, with ranks for the tenth of them that is drawn."""
    docs = read_corpus_table(spark, root, "documents", "doc_id", "text")
    return resample(docs, read_corpus_table(spark, root, "benchmark", "text"), percent=10, seed=2024)
