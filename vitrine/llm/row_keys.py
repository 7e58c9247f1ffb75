"""Rows under unique keys, for operators that must tell rows apart whatever their ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import run_dir

_FILE_ROWS = 1 << 40  # more rows than any file holds


def keyed_rows(docs: DataFrame, job: str, in_files: bool = False) -> DataFrame:
    """``row_key, row``: each row as one value, so that no column of its own can clash with others.

    A key must be the same at every reading. With ``in_files``, ``docs`` is a table as read
    from files, perhaps filtered: its rows are numbered by their file and place there.
    Any other rows are stored once more, with their keys.
    """
    spark = docs.sparkSession
    if not in_files:
        folder = run_dir(spark, job)
        docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")).write.parquet(folder)
        return spark.read.parquet(folder)
    # As many names as there are files, which the driver lists for every scan. Spark knows the
    # size of an Arrow table, so it needn't shuffle the rows for a short list.
    names = [r[0] for r in docs.select("_metadata.file_path").distinct().orderBy("file_path").collect()]
    files = spark.createDataFrame(pa.table({"file_number": pa.array(range(len(names)), pa.int64()),
                                            "file_path": pa.array(names, pa.string())}))
    placed = docs.select(F.struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index")
    return placed.join(files, "file_path").select(
        (F.col("file_number") * F.lit(_FILE_ROWS) + F.col("row_index")).alias("row_key"), "row")


def keyed_texts(rows: DataFrame) -> DataFrame:
    """``doc_id, text`` with the row's key in place of its id."""
    return rows.select(F.col("row_key").alias("doc_id"), F.col("row.text").alias("text"))


def first_of_each(rows: DataFrame, groups: DataFrame, job: str) -> DataFrame:
    """``rows`` without their keys, of each group in ``groups (row_key, group)`` only one.

    The row of smallest ``doc_id`` stays; a null one comes last. Only the keys of rows that go
    are joined with the rows. Either side of small size is stored before its join, so Spark can
    spare the other a shuffle, in which a large group would meet in one task.
    """
    ids = rows.select("row_key", F.col("row.doc_id").cast("long").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row_key")
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, job)
    (ids.join(groups, "row_key").groupBy("group").agg(F.min(order)["row_key"].alias("first"), F.count("*").alias("size"))
     .where("size > 1").write.parquet(f"{folder}/first"))
    others = groups.join(spark.read.parquet(f"{folder}/first"), "group").where("row_key <> first")
    others.select("row_key").write.parquet(f"{folder}/others")
    return rows.join(spark.read.parquet(f"{folder}/others"), "row_key", "left_anti").select("row.*")
