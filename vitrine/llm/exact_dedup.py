"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts are equal when they are the same after every run of white space became one space.
Instead of shuffling the corpus by its text:

1. every partition sorts the fingerprints of its texts, cuts them into one range per
   owner and sends each range as a Golomb-coded list;
2. an owner answers each list with a bitmap of the fingerprints that another list holds
   too;
3. only documents under such a bit, and copies within one list, are suspects. Their
   texts are grouped byte by byte, which clears those that merely share a fingerprint.

The number of owners follows ``spark.sql.shuffle.partitions``. Copies collapse within
each partition, in the lists as in the groups of texts, so a text that a third of all
rows hold costs one entry for each partition.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.row_keys import first_of_each, keyed_rows, keyed_texts
from vitrine.session import run_dir

FINGERPRINT_BITS = 48
LIST_ROWS = 1_000_000  # a partition with more rows sends several lists for each owner
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_HEAD = struct.Struct("<QBQ")  # values, bits of a remainder, bytes of the unary part

# The same result in SQL, as a cross-check.
EXACT_DEDUP_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM texts WINDOW g AS (PARTITION BY text_sha256)
"""


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending distinct unsigned integers as Golomb-coded gaps, the divisor a power of two."""
    if not len(values):
        return _HEAD.pack(0, 0, 0)
    values = values.astype(np.uint64)
    gaps = np.diff(values, prepend=np.uint64(0))
    gaps[1:] -= np.uint64(1)
    bits = max(0, int(np.log2(max(1.0, 0.69 * float(gaps.mean())))))
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    unary = np.packbits(unary).tobytes()
    rest = (gaps[:, None] >> np.arange(bits, dtype=np.uint64)).astype(np.uint8) & 1
    return _HEAD.pack(len(values), bits, len(unary)) + unary + np.packbits(rest.ravel()).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    count, bits, size = _HEAD.unpack_from(data)
    unary = np.unpackbits(np.frombuffer(data, np.uint8, size, _HEAD.size))
    quotients = np.diff(np.flatnonzero(unary)[:count], prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(data, np.uint8, offset=_HEAD.size + size), count=count * bits)
    gaps = quotients.astype(np.uint64) << np.uint64(bits)
    for i, column in enumerate(rest.reshape(count, bits).T):
        gaps |= column.astype(np.uint64) << np.uint64(i)
    gaps[1:] += np.uint64(1)
    return np.cumsum(gaps, dtype=np.uint64)


def _lists(docs: DataFrame, owners: int) -> DataFrame:
    """One row per partition and owner: the coded fingerprints, and the rows behind them.

    ``ids`` and ``hashes`` (32 bytes each) are in order of fingerprint; ``places`` names
    each row's fingerprint by its place in the list.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        lists = 0

        def send() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            raw = np.frombuffer(b"".join(table.column("sha").to_pylist()), np.uint8).reshape(-1, 32)
            prints = raw[:, :8].copy().view(">u8").ravel().astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
            order = np.argsort(prints, kind="stable")
            prints, raw, ids = prints[order], raw[order], table.column("doc_id").take(pa.array(order))
            owner = (prints * np.uint64(owners)) >> np.uint64(FINGERPRINT_BITS)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                values, places = np.unique(prints[a:b], return_inverse=True)
                yield pa.record_batch(
                    [pa.array([f"{TaskContext.get().partitionId()}-{lists}"]), pa.array([int(owner[a])], pa.int32()),
                     pa.array([golomb_encode(values)]), pa.array([places.tolist()], pa.list_(pa.int32())),
                     pa.array([ids[a:b].to_pylist()], pa.list_(pa.int64())), pa.array([raw[a:b].tobytes()])],
                    ["list", "owner", "coded", "places", "ids", "hashes"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= LIST_ROWS:
                yield from send()
                held, lists = [], lists + 1
        if sum(b.num_rows for b in held):
            yield from send()

    hashed = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("sha"))
    return hashed.mapInArrow(
        code, "list string, owner int, coded binary, places array<int>, ids array<long>, hashes binary")


def _answer(lists: pa.Table) -> pa.Table:
    """An owner's reply: for each list, a bit for every fingerprint that another list holds."""
    decoded = [golomb_decode(x) for x in lists.column("coded").to_pylist()]
    every = np.sort(np.concatenate(decoded))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in decoded]
    return pa.table({"list": lists.column("list"), "owner": lists.column("owner"), "bitmap": pa.array(bitmaps)})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows behind the lists, each with its hash and whether it is a suspect."""
    for batch in batches:
        for row in batch.to_pylist():
            places = np.array(row["places"])
            shared = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8))[places] == 1
            suspect = shared | (np.bincount(places)[places] > 1)
            hashes = row["hashes"].hex()
            yield pa.record_batch(
                [pa.array(row["ids"], pa.int64()), pa.array([hashes[i:i + 64] for i in range(0, len(hashes), 64)]),
                 pa.array(suspect)], ["doc_id", "text_sha256", "suspect"])


def find_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored, whatever
    their names. A null text counts as empty. Of equal texts the smallest ``doc_id``
    stays; rows that repeat it are the same document and stay with it. A row without
    ``doc_id`` stays only if no equal text has one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"))
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "exact_dedup")
    # Lists and answers must agree on which rows a partition held, so both are stored.
    _lists(docs, owners).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    answers = (lists.select("list", "owner", "coded").groupBy("owner")
               .applyInArrow(_answer, "list string, owner int, bitmap binary"))
    (lists.drop("coded").join(answers, ["list", "owner"])
     .mapInArrow(_rows, "doc_id long, text_sha256 string, suspect boolean").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")

    suspects = rows.where("suspect").select(F.col("doc_id").alias("suspect_id"))
    groups = (docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
              .groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    grouped = rows.where("suspect").join(groups, "text_sha256", "left")
    alone = rows.where("NOT suspect").select("text_sha256", "doc_id", "suspect", F.lit(None).cast("long"),
                                             F.lit(None).cast("long"))
    return grouped.union(alone).select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").isNull()
         | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """``docs`` with all its columns, of equal texts only one row.

    The smallest ``doc_id`` stays, and one row of those that repeat it. A row without
    ``doc_id`` stays only if no equal text has one. ``in_files``: see ``keyed_rows``.
    """
    rows = keyed_rows(docs, "exact_dedup_rows", in_files)
    copies = find_copies(keyed_texts(rows)).where("group_size > 1")
    return first_of_each(rows, copies.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")),
                         "exact_dedup_copies")
