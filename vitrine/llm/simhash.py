"""Near-duplicate search on SimHash fingerprints with a covering family of bit masks.

For a radius r, every bit position gets a label of r + 1 bits. Each non-zero vector v of
r + 1 bits gives a mask: the positions whose label has an odd number of bits in common
with v. The labels of at most r differing positions can't span all r + 1 dimensions, so
some v has an even overlap with each of them, and its mask leaves out all differing bits.
Every pair within the radius therefore agrees under one of the 2^(r+1) - 1 masks, without
exception, and each mask still compares half of the bits.

Only distinct fingerprints enter the tables, so copies cost nothing. Large buckets are cut
into blocks that meet two at a time in tasks of bounded size, and a task reports a tree of
links for each cluster instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import by_text_size
from vitrine.llm.components import connected_components, local_components
from vitrine.llm.row_keys import first_of_each, keyed_rows, keyed_texts
from vitrine.session import run_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
BLOCK_ROWS = 4_096
_BATCH_ROWS = 65_536
_OPEN_LINKS = 4_000_000


def simhash(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text, A-Z in lower case; 0 for a text without words."""
    words = text.encode().lower().split()  # of bytes: these rules know ASCII alone
    if not words:
        return 0
    if len(words) < words_per_shingle:
        words = [b" ".join(words)]
        words_per_shingle = 1
    shingles = zip(*(words[i:] for i in range(words_per_shingle)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), _BATCH_ROWS):
        part = hashes[first:first + _BATCH_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def covering_masks(radius: int) -> list[int]:
    """Masks as signed 64-bit integers; any two fingerprints within ``radius`` agree under one."""
    labels = np.arange(BITS) % (1 << (radius + 1))
    compared = [np.bitwise_count(labels & v) % 2 == 1 for v in range(1, 1 << (radius + 1))]
    return [int(np.packbits(mask, bitorder="little").view("<i8")[0]) for mask in compared]


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row; a null text counts as empty."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            values = np.array([simhash(t, words_per_shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(hash_texts, "doc_id long, fingerprint long")


def _close_pairs(groups: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between items of one group within ``radius``, as a tree for each cluster.

    Items of a group are neighbours; each is compared with the next one, the one after
    that, and so on, for all groups at once.
    """
    size, step = len(groups), 1
    left, right, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    at = np.arange(size)
    while len(at := at[at + step < size]) and len(at := at[groups[at] == groups[at + step]]):
        close = at[np.bitwise_count(values[at] ^ values[at + step]) <= radius]
        left.append(close)
        right.append(close + step)
        waiting += len(close)
        if waiting > _OPEN_LINKS:
            root = local_components(size, np.concatenate(left), np.concatenate(right))
            joined = np.flatnonzero(root != np.arange(size))
            left, right, waiting = [root[joined]], [joined], 0
        step += 1
    root = local_components(size, np.concatenate(left), np.concatenate(right))
    joined = np.flatnonzero(root != np.arange(size))
    return root[joined], joined


def close_links(prints: DataFrame, radius: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges ``a, b`` that connect all ``prints (node, fingerprint)`` within ``radius`` bits.

    ``fingerprint`` is distinct. The edges need not name each close pair, but two nodes are
    connected by them exactly if a chain of close pairs connects them.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
                     for i, m in enumerate(covering_masks(radius))])
    bucket = ["mask", "kept"]
    filed = (prints.select("node", "fingerprint", F.explode(keys).alias("key"))
             .select("node", "fingerprint", "key.*"))
    # Nearly all buckets hold one fingerprint. With the others stored, Spark can tell whether
    # their list is small enough to spare the fingerprints a shuffle.
    spark, folder = prints.sparkSession, run_dir(prints.sparkSession, "simhash_buckets")
    filed.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1").write.parquet(folder)
    filed = filed.join(spark.read.parquet(folder), bucket)
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    filed = (filed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
             .withColumn("group", F.xxhash64(*bucket, "first", "second")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            groups, nodes = table.column("group").to_numpy(), table.column("node").to_numpy()
            a, b = _close_pairs(groups, table.column("fingerprint").to_numpy().view(np.uint64), radius)
            return pa.record_batch([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < _BATCH_ROWS:
                continue
            table = pa.Table.from_batches(held)
            groups = table.column("group").to_numpy()
            whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
            if whole:
                yield found(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield found(pa.Table.from_batches(held))

    return (filed.select("group", "node", "fingerprint").repartition("group").sortWithinPartitions("group")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints are linked when at most ``max_distance`` bits differ; ``component_id`` is
    the smallest ``doc_id`` that links reach, the document itself included. ``fingerprint``
    is signed. Other columns of ``docs`` are ignored. A null text counts as empty, and
    texts without words are linked like any others. Rows that repeat a ``doc_id`` each get
    a row; a null ``doc_id`` is returned with the component of its fingerprint.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, words_per_shingle).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # A repeated doc_id may stand for several fingerprints, so the fingerprint itself is the node.
    links = close_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), max_distance)
    linked = connected_components(links).toDF("fingerprint", "component")
    owners = distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = owners.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(owners.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE, in_files: bool = False) -> DataFrame:
    """``docs`` with all its columns, of each group of near-duplicates only one row.

    The smallest ``doc_id`` stays; a row without one only if no other of its group has one.
    ``in_files``: see ``keyed_rows``.
    """
    rows = keyed_rows(docs, "simhash_rows", in_files)
    near = near_duplicates(keyed_texts(rows), words_per_shingle, max_distance)
    return first_of_each(rows, near.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")),
                         "simhash_copies")
