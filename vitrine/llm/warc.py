"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

``register(spark)`` makes the format known to a session. Reading plans groups of
whole files as partitions, up to ``partition_bytes`` each. Of every record only the headers
are parsed at first: filters on the record type and other header columns are applied there,
and the block of an unwanted record is skipped by its ``Content-Length``. A schema without
``payload`` columns (``.schema("record_id string, warc_type string")``) skips all blocks.

Writing gives one file per task and lists the finished ones in ``_files``; readers follow
that list, or take every ``.warc`` and ``.warc.gz`` file where there is none.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)

from vitrine.llm import storage

PARTITION_BYTES = 128 << 20
LISTING = "_files"
BATCH_RECORDS, BATCH_BYTES = 1_000, 16 << 20
_GZIP_LEVEL = 1
_PAGE_URN = "urn:page:"
_PRINTABLE = "".join(chr(c) for c in range(0x21, 0x7F))

SCHEMA = T.StructType([
    T.StructField("warc_type", T.StringType()), T.StructField("record_id", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("warc_date", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("payload", T.BinaryType()), T.StructField("payload_intact", T.BooleanType()),
])
# Header columns and the record headers they come from; filters on them are pushed down.
HEADER_COLUMNS = {"warc_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
                  "warc_date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(name: str, headers: dict[str, str]) -> str | None:
    value = headers.get(HEADER_COLUMNS[name])
    if value is not None and name in ("record_id", "refers_to"):
        return value.strip("<>")
    return value.removeprefix("sha1:") if value is not None and name == "payload_digest" else value


def read_head(stream) -> dict[str, str] | None:
    """The named headers of the next record, in lower case; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    headers: dict[str, str] = {}
    name = None
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t") and name:  # a folded line goes on with the last value
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _skip(stream, size: int) -> None:
    if stream.seekable() and not isinstance(stream, gzip.GzipFile):
        stream.seek(size, 1)
        return
    while size > 0 and (got := len(stream.read(min(size, 1 << 20)))):
        size -= got


def _payload(block: bytes, headers: dict[str, str]) -> bytes:
    """What the record is about: of an HTTP message its body, else the whole block."""
    if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    needs_payload = {"payload", "payload_bytes", "payload_intact"}

    def __init__(self, options: dict[str, str], schema: T.StructType):
        self.path = options["path"].rstrip("/")
        self.limit = int(options.get("partition_bytes", PARTITION_BYTES))
        self.schema = schema
        self.wanted: list[tuple[str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            plain = isinstance(f, (EqualTo, In, StringStartsWith)) and len(f.attribute) == 1
            if plain and f.attribute[0] in HEADER_COLUMNS:
                test = f.value if not isinstance(f, StringStartsWith) else re.compile(re.escape(f.value))
                self.wanted.append((f.attribute[0], (test,) if isinstance(f, EqualTo) else test))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        files = storage.list_files(self.path, (".warc", ".warc.gz"))
        if storage.exists(f"{self.path}/{LISTING}"):
            listed = set(json.loads(storage.read_bytes(f"{self.path}/{LISTING}")))
            files = [f for f in files if f[0] in listed]
        parts: list[Files] = []
        held = 0
        for name, size in files:
            if not parts or held + size > self.limit:
                parts.append(Files([]))
                held = 0
            parts[-1].paths.append(f"{self.path}/{name}")
            held += size
        return parts or [Files([])]

    def _passes(self, headers: dict[str, str]) -> bool:
        for name, test in self.wanted:
            value = _header_value(name, headers)
            if value is None or not (test.match(value) if isinstance(test, re.Pattern) else value in test):
                return False
        return True

    def _records(self, path: str) -> Iterator[dict]:
        with storage.open_file(path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            while (headers := read_head(stream)) is not None:
                size = int(headers.get("content-length", 0))
                if not self._passes(headers):
                    _skip(stream, size)
                    continue
                row = {name: _header_value(name, headers) for name in HEADER_COLUMNS}
                row |= {"headers": list(headers.items()), "payload": None, "payload_bytes": None, "payload_intact": None}
                whole = headers.get("warc-payload-length")  # a revisit names the length of what it doesn't repeat
                if row["warc_type"] == "revisit" or self.needs_payload.isdisjoint(self.schema.names):
                    _skip(stream, size)
                    row["payload_bytes"] = int(whole) if whole is not None else None
                else:
                    payload = _payload(stream.read(size), headers)
                    row |= {"payload": payload, "payload_bytes": len(payload)}
                    if "payload_intact" in self.schema.names and row["payload_digest"] is not None:
                        row["payload_intact"] = payload_digest(payload) == row["payload_digest"]
                yield row

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, rows, held = to_arrow_schema(self.schema), [], 0
        for path in partition.paths:
            for row in self._records(path):
                rows.append({name: row[name] for name in schema.names})
                held += len(row["payload"] or b"")
                if len(rows) >= BATCH_RECORDS or held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id, target_uri, warc_date, refers_to, payload``.

    A row with ``refers_to`` becomes a revisit: its payload is described by digest and
    length, not repeated. Any other row becomes a response.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.packed = options.get("compression", "gzip") == "gzip"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        out, name = None, None
        for batch in iterator:
            if out is None and batch.num_rows:
                name = storage.attempt_name(TaskContext.get().partitionId(), ".warc.gz" if self.packed else ".warc")
                out = storage.create(self.path, name)
            for row in batch.to_pylist():
                record = _record(row)
                out.write(gzip.compress(record, _GZIP_LEVEL, mtime=0) if self.packed else record)
        if out is not None:
            out.close()
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        names = sorted(m.name for m in messages if m is not None and m.name)
        storage.write_bytes(self.path, LISTING, json.dumps(names).encode())


def _uri(url: str | None) -> str | None:
    """A URL fit for a header line: anything but printable ASCII is percent-encoded."""
    return None if url is None else quote(url, safe=_PRINTABLE)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": row["warc_date"], "WARC-Target-URI": _uri(row["target_uri"]),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Payload-Length": str(len(payload)),
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        head["WARC-Refers-To"] = f"<{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class WarcSource(DataSource):
    """Options: ``path``, ``partition_bytes`` when reading, ``compression`` (gzip or none) when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> T.StructType:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known, and let filters reach Python data sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str, warc_date: str, revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id, url, html``) to a new archive in ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    ``page_id`` is stored and the others refer to it; smaller payloads are stored each time.
    A null html counts as empty, a null url leaves its header out, other columns are ignored.
    Rows that repeat a ``page_id`` are each archived; one without it is stored as a response.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    newest = (pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("newest"), F.count("*").alias("copies")).where("copies > 1"))
    register(pages.sparkSession)

    def urn(column: str) -> Column:
        return F.concat(F.lit(_PAGE_URN), F.coalesce(F.col(column).cast("string"), F.lit("unnumbered")))

    (pages.join(newest.drop("copies"), "digest", "left")
     .select(urn("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.lit(warc_date).alias("warc_date"),
             F.when(F.col("page_id") < F.col("newest"), urn("newest")).alias("refers_to"), "payload")
     .write.format("warc").mode("append").save(folder))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The archived pages: ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload_intact``.

    Digest and length describe the full payload, of revisits too. ``payload_intact`` tells
    whether a stored payload still has its digest; it is null where none is stored.
    """
    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    register(spark)
    # The payloads are checked at the source and stay out of the schema, so none travels to the JVM.
    records = spark.read.format("warc").schema(T.StructType([f for f in SCHEMA if f.name != "payload"])).load(folder)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("warc_type").alias("record_type"), number("refers_to").alias("refers_to"),
                          "payload_intact")
