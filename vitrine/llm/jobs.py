"""Corpus jobs over a folder of tables; each takes ``(spark, base_dir)`` and returns a DataFrame.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (boosted_rules, bpe, exact_dedup, fill_in_middle, license_scan, main_text, packing, preference,
                         simhash, substring_dedup, token_files, warc, whitening)
from vitrine.session import run_dir

WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 2
BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.json", 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read them back."""
    folder = run_dir(spark, "page_archive")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.archive_pages(_table(spark, base_dir, "pages"), folder, now)
    return warc.read_pages(spark, folder)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages that an earlier document holds, and the characters that went."""
    cleaned = substring_dedup.clean_texts(_table(spark, base_dir, "documents"), in_files=True)
    return cleaned.select("row.doc_id", "text", (F.length("row.text") - F.length("text")).alias("removed_chars"))


def token_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back and sum them up."""
    folder = run_dir(spark, "token_corpus")
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_file(WORD_BPE), WORD_BPE_END)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(BYTE_BPE), BYTE_BPE_END)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by fixed limits and boosted trees."""
    judged = boosted_rules.judge(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents and give digests of both."""
    coded = bpe.encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_file(WORD_BPE))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    return exact_dedup.find_copies(_table(spark, base_dir, "documents"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the licences that documents name."""
    return license_scan.find_licenses(_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents by close fingerprints."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the quality of all documents."""
    return preference.score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def middle_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and give digests of the new and the restored text."""
    return fill_in_middle.rearrange(_table(spark, base_dir, "documents")).drop("output")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whitening.whiten(_table(spark, base_dir, "embeddings"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.extract_main_text(_table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
