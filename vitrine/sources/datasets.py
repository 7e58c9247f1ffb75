"""Versioned datasets on shared storage.

A job never deletes or overwrites an existing output. Each run writes a new
version folder ``<dataset>/v=<UTC time>-<id>/`` and the newest committed
version (one holding ``_SUCCESS``) is the current dataset. Publishing a new
version therefore replaces the previous output for every reader in one step,
keeps older versions for rollback, and a failed or half-written run is never
read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

VERSION_PREFIX = "v="

# CSV written with a header and values kept exactly: Spark's writer trims
# leading and trailing spaces unless told not to.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly in ``folder``; none if it doesn't exist."""
    fs, root = _fs(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def new_version_path(dataset_dir: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{dataset_dir.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, dataset_dir: str) -> list[str]:
    """Committed version folders of a dataset, oldest first."""
    fs, root = _fs(spark, dataset_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(status.getPath().toString())
    return sorted(out)


def latest_version(spark: SparkSession, dataset_dir: str) -> str:
    versions = committed_versions(spark, dataset_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {dataset_dir}")
    return versions[-1]


def publish(dataset_dir: str, write: Callable[[str], None]) -> str:
    """Write a new version with ``write(path)`` and return its path."""
    path = new_version_path(dataset_dir)
    write(path)
    return path


def publish_parquet(df: DataFrame, dataset_dir: str, partition_by: list[str] | None = None) -> str:
    def write(path: str) -> None:
        writer: DataFrameWriter = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return publish(dataset_dir, write)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI; a path without a scheme is local."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri)


def publish_folders(df: DataFrame, dataset_dir: str, key: str) -> str:
    """Publish ``df`` as Parquet with one ``key=value`` folder for each value of an integer column.

    For very many small folders: Spark's own writer spends tens of milliseconds on each. Rows
    are dealt by ``key``, and a task writes its folders one after another. Files are named by
    partition and appear when complete, so a repeated task replaces its own files.
    """
    def write_to(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (system, root), task = resolve(path), TaskContext.get()
            name = f"part-{task.partitionId():05d}.parquet"
            hidden = f".{name}.{task.taskAttemptId()}"
            value, writer, files = None, None, 0

            def close() -> None:
                if writer:
                    writer.close()
                    system.move(f"{root}/{key}={value}/{hidden}", f"{root}/{key}={value}/{name}")

            for batch in batches:
                keys, rows = batch.column(key), batch.drop_columns([key])
                runs = pc.run_end_encode(keys)
                start = 0
                for end, found in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                    if writer is None or found != value:
                        close()
                        value, files = found, files + 1
                        system.create_dir(f"{root}/{key}={value}")
                        writer = pq.ParquetWriter(f"{root}/{key}={value}/{hidden}", rows.schema, filesystem=system)
                    writer.write_batch(rows.slice(start, end - start))
                    start = end
            close()
            yield pa.record_batch([pa.array([files], pa.int64())], ["files"])
        return write

    def publish_all(path: str) -> None:
        dealt = df.hint("rebalance", key).sortWithinPartitions(key)
        dealt.mapInArrow(write_to(path), "files long").agg({"files": "sum"}).collect()
        system, root = resolve(path)
        system.create_dir(root)
        system.open_output_stream(f"{root}/_SUCCESS").close()

    return publish(dataset_dir, publish_all)
