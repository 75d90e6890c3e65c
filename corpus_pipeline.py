"""From raw documents to training tokens, in five stages.

Each stage reads the documents that the one before it kept, and its result is
written as Parquet before the next one starts.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm import bpe, decontaminate, quality, simhash, substrings
from sigframe.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates.

    Rows that repeat that doc_id are copies of one document, of which one
    stays.  Documents with a null doc_id name no group and all stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return named.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(named.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once; n_chars follows the text."""
    cut = substrings.remove_repeated_windows(docs, words=35)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents left, with the byte-level tokenizer in TOKENIZER_DIR."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
