"""Cleaning a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept, with all their columns,
and decides on whole texts. ``run`` stores the result of every stage as Parquet in
a new folder inside the session's shared checkpoint folder and reads it again for
the next, so a lost executor never sets a run back further than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import chunk_dedup, decontamination, queries, simhash, toxicity, tree_encoding
from orderlake.sources.storage import warehouse_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    score = toxicity.scorer(queries.toxicity_model(spark, folder))
    return docs.filter(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in 2 bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return chunk_dedup.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return tree_encoding.encode_texts(docs, queries.vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the stored token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{warehouse_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
