"""From raw documents to packed training sequences.

Bad documents go first, then exact and near copies, then passages that earlier documents
hold; what remains is packed. Every stage is written as Parquet to shared storage and the
next one reads it from there, so a lost executor repeats one stage at most. That is also
why stages can tell rows apart by their place in a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import exact_dedup, jobs, packing, preference, simhash, substring_dedup
from vitrine.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose text isn't predicted to be bad."""
    return preference.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return exact_dedup.drop_copies(docs, in_files=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, in_files=True)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that earlier ones hold."""
    return substring_dedup.remove_repeats(docs, in_files=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_BPE), jobs.BYTE_BPE_END)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("substring dedup", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
