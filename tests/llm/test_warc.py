"""WARC archives written and read back."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from vitrine.llm import storage, warc
from vitrine.session import run_dir

SCHEMA = "html string, page_id long, url string, digest string, newest string"
PAGES = [("<p>é</p>\r\n\r\nWARC/1.1\r\n", 1, "http://a/ü?q=1\r\nX: y", "x", "y"), ("same", 2, "http://a", "x", "y"),
         ("same", 5, None, "x", "y"), ("same", 3, "http://b", "x", "y"), (None, 6, "http://c", "x", "y"),
         ("", 7, "http://d", "x", "y"), ("x" * 300_000, 8, "http://e", None, None), ("lone", None, "u", None, None)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 1])
def test_pages_come_back_and_copies_are_revisits(spark, least):
    folder = run_dir(spark, "warc_test")
    warc.archive_pages(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder, "2025-01-01T00:00:00Z", least)
    out = {r.page_id: r for r in warc.read_pages(spark, folder).collect()}
    assert len(out) == len(PAGES)
    for html, page_id, *_ in PAGES:
        row = out[page_id]
        newest = {2: 5, 3: 5, 6: 7 if least == 0 else None}.get(page_id)
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), digest(html))
        assert (row.record_type, row.refers_to) == ("revisit" if newest else "response", newest)
        assert row.payload_intact == (None if newest else True)


def test_filters_and_schema_skip_payloads(spark):
    folder = run_dir(spark, "warc_test")
    warc.archive_pages(spark.createDataFrame(PAGES, SCHEMA), folder, "2025-01-01T00:00:00Z")
    records = spark.read.format("warc").load(folder)
    assert records.where("warc_type = 'revisit'").count() == 3
    assert records.where(F.col("record_id").isin("urn:page:1", "urn:page:8")).count() == 2
    assert records.where("target_uri LIKE 'http://a%'").count() == 2
    assert spark.read.format("warc").schema("warc_type string").load(folder).count() == len(PAGES)

    reader = warc.WarcReader({"path": folder}, warc.SCHEMA)
    from pyspark.sql.datasource import EqualTo, GreaterThan
    left = list(reader.pushFilters([EqualTo(("warc_type",), "revisit"), GreaterThan(("payload_bytes",), 3)]))
    assert left == [GreaterThan(("payload_bytes",), 3)]


def test_plain_archives_of_other_writers(spark):
    folder = run_dir(spark, "warc_test")
    record = (b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:%d>\r\nWARC-Target-URI: http://a\r\n /folded\r\n"
              b"Content-Length: 5\r\n\r\nhello\r\n\r\n")
    storage.write_bytes(folder, "a.warc", record % (b"warcinfo", 1) + record % (b"resource", 2))
    storage.write_bytes(folder, "notes.txt", b"ignored")
    warc.register(spark)
    rows = spark.read.format("warc").load(folder).where("warc_type = 'resource'").collect()
    assert [(r.record_id, bytes(r.payload), r.target_uri) for r in rows] == [("urn:uuid:2", b"hello", "http://a /folded")]


def test_no_pages(spark):
    folder = run_dir(spark, "warc_test")
    warc.archive_pages(spark.createDataFrame([], SCHEMA), folder, "2025-01-01T00:00:00Z")
    assert warc.read_pages(spark, folder).count() == 0
