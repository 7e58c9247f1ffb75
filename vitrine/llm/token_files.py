"""Token-id files: the ids of a corpus, ready for random access by training jobs.

A dataset is a folder with

- ``dictionary-<sha256>``: a zstandard dictionary trained on serialized id arrays;
- ``part-*.ids``: documents in ascending ``doc_id`` order, each compressed on its own
  with the shared dictionary, so that a short document costs one small read;
- ``manifest/``: Parquet, one row per file with its order, documents and tokens.

A file holds the magic bytes, the 32-byte hash of its dictionary, the frames, an index
(Arrow IPC: doc_id, start, offset, size) and a tail with the index's place and the magic
bytes again. ``start`` counts the ids before a document within its file; the manifest
gives the ids before the file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm import storage
from vitrine.llm.batches import by_text_size
from vitrine.llm.words import ID_BYTES, word_encoder

MAGIC = b"TOKENIDS"
HASH_BYTES = 32
TAIL = struct.Struct("<QQ8s")  # index offset, index size, magic
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("offset", pa.int64()), ("size", pa.int64())])
LEVEL = 3
# The dictionary learns from this many documents of at most this many bytes, picked by hash.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1_000, 16_384
DICTIONARY_BYTES = 65_536


def _ids(encoder, texts: list[str], end_id: int) -> list[bytes]:
    end = end_id.to_bytes(ID_BYTES, "little")
    return [ids + end for ids in encoder.encode(texts)]


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int) -> bytes:
    """A zstandard dictionary from the id arrays of a bounded, hash-picked sample.

    Too few or too uniform samples can't train one; their plain bytes then serve as the
    dictionary. An empty table gives an empty dictionary.
    """
    hashes = [F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")]
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("text", *hashes)
    # Only hashes are sorted; texts are fetched for the few that were picked. Repeated rows count once.
    picked = short.select("id_hash", "text_hash").distinct().orderBy("id_hash", "text_hash").limit(SAMPLE_DOCUMENTS)
    sample = short.join(F.broadcast(picked), ["id_hash", "text_hash"], "left_semi").select("text").distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            ids = _ids(word_encoder(tokenizer_file), batch.column("text").to_pylist(), end_id)
            yield pa.record_batch([pa.array(ids, pa.binary())], ["ids"])

    arrays = [bytes(row.ids) for row in sample.mapInArrow(encode, "ids binary").collect()]
    if not arrays:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class _FileWriter:
    """One token-id file; the index is kept in memory until the end."""

    def __init__(self, folder: str, part: int, dictionary: bytes):
        self.name = storage.attempt_name(part, ".ids")
        self.out = storage.create(folder, self.name)
        shared = _dictionary(dictionary)
        if shared:
            shared.precompute_compress(level=LEVEL)  # once per file, not once per document
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        self.index: list[tuple[int | None, int, int, int]] = []
        self.tokens = 0
        self.offset = self._put(MAGIC + hashlib.sha256(dictionary).digest())

    def _put(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        size = self._put(self.compressor.compress(ids))
        self.index.append((doc_id, self.tokens, self.offset, size))
        self.tokens += len(ids) // ID_BYTES
        self.offset += size

    def close(self) -> None:
        columns = zip(*self.index) if self.index else [[]] * len(INDEX)
        table = pa.table([pa.array(c, f.type) for c, f in zip(columns, INDEX)], schema=INDEX)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, INDEX) as ipc:
            ipc.write_table(table)
        size = self._put(sink.getvalue().to_pybytes())
        self._put(TAIL.pack(self.offset, size, MAGIC))
        self.out.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode whole texts and write them to a new dataset in ``folder``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A null
    text counts as empty and holds the end id alone. Rows with a null ``doc_id`` come
    first; rows that share one lie side by side, ordered by text. An empty table gives a
    dataset without files. Only the texts are shuffled, once, into ranges of ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_file, end_id)
    storage.write_bytes(folder, f"dictionary-{hashlib.sha256(dictionary).hexdigest()}", dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out = TaskContext.get().partitionId(), None
        for batch in by_text_size(batches):
            if out is None:
                out = _FileWriter(folder, part, dictionary)
            encoded = _ids(word_encoder(tokenizer_file), batch.column("text").to_pylist(), end_id)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                out.add(doc_id, ids)
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([part]), pa.array([out.name]), pa.array([len(out.index)]),
                                   pa.array([out.tokens])], ["part", "file", "documents", "tokens"])

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part long, file string, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))


@lru_cache(maxsize=4)
def _stored_dictionary(folder: str, digest: str) -> zstandard.ZstdDecompressor:
    data = storage.read_bytes(f"{folder}/dictionary-{digest}")
    if hashlib.sha256(data).hexdigest() != digest:
        raise ValueError(f"dictionary-{digest} in {folder} is damaged")
    return zstandard.ZstdDecompressor(dict_data=_dictionary(data))


class TokenFile:
    """One token-id file opened for reading; ``ids(i)`` reads only document ``i``."""

    def __init__(self, folder: str, name: str):
        self.source = storage.open_file(f"{folder}/{name}")
        head = self.source.read_at(len(MAGIC) + HASH_BYTES, 0)
        at, size, magic = TAIL.unpack(self.source.read_at(TAIL.size, self.source.size() - TAIL.size))
        if head[:len(MAGIC)] != MAGIC or magic != MAGIC:
            raise ValueError(f"{name} is not a complete token-id file")
        self.decompressor = _stored_dictionary(folder, head[len(MAGIC):].hex())
        self.index = pa.ipc.open_file(pa.BufferReader(self.source.read_at(size, at))).read_all()

    def ids(self, i: int) -> bytes:
        row = self.index.slice(i, 1).to_pylist()[0]
        return self.decompressor.decompress(self.source.read_at(row["size"], row["offset"]))

    def batches(self, documents: int = 256) -> Iterator[tuple[pa.Table, list[bytes]]]:
        """All documents in order, with one read for each batch."""
        for first in range(0, self.index.num_rows, documents):
            rows = self.index.slice(first, documents)
            at, sizes = rows.column("offset")[0].as_py(), rows.column("size").to_pylist()
            data, frames = memoryview(self.source.read_at(sum(sizes), at)), []
            for size in sizes:
                frames.append(self.decompressor.decompress(data[:size]))
                data = data[size:]
            yield rows, frames


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a dataset: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one in the dataset; ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file: the running sum is over files, not documents.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for rows, ids in TokenFile(folder, row["file"]).batches():
                    yield pa.record_batch(
                        [rows.column("doc_id").combine_chunks(),
                         pa.array([row["base"] + s for s in rows.column("start").to_pylist()], pa.int64()),
                         pa.array([len(x) // ID_BYTES for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
