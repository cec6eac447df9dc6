"""The operators applied to the tables of a corpus folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``embeddings.parquet``, and returns one result over the whole table. Vocabulary
files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    chunk_dedup,
    decontamination,
    language_mixture,
    lexical_search,
    license_scan,
    page_wrappers,
    permutation_index,
    secret_scan,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
    tree_encoding,
)
from orderlake.llm.training_rows import held_out
from orderlake.sources.storage import warehouse_root

MODEL_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the item and its edits."""
    items = _table(spark, folder, "benchmark")
    return decontamination.find_leaks(_table(spark, folder, "documents"), items)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    model = language_mixture.fit(docs.filter(~held_out()))
    found = language_mixture.detect_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    found = page_wrappers.extract_articles(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that another document keeps."""
    return chunk_dedup.find_repeats(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Toxicity model of the labelled documents outside the held-out fold."""
    return toxicity.fit(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    flagged = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", flagged)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    encoded = tree_encoding.encode_texts(_table(spark, folder, "documents"), ranks)
    decoded = tree_encoding.decode_tokens(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document mentions."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    found = permutation_index.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    return found.select(F.col("query_id").cast("long").alias("query_id"), "rank", F.col("vec_id").cast("long").alias("vec_id"), "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MODEL_TOKENS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places in each document that look like credentials, scanned with a new ledger."""
    ledger = f"{warehouse_root(spark)}/secret-ledger-{uuid.uuid4().hex}"
    return secret_scan.summarize(secret_scan.scan_secrets(_table(spark, folder, "documents"), ledger))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from one another, and the words that set them apart."""
    return source_divergence.audit_sources(_table(spark, folder, "documents"))
