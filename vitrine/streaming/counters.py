"""Data metrics of the topic stream: one stored row for each micro-batch.

A batch is published as a version of its own dataset. If it runs again after a failure, it
holds the same records and publishes the same row, and readers take one version of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.decode import decode_messages
from vitrine.sources.datasets import latest_version, list_folders, publish_parquet

COUNTERS_SCHEMA = ("batch_id bigint, received bigint, accepted bigint, rejected bigint, last_error string, "
                   "error_topic string, error_partition int, error_offset bigint")


def batch_counters(records: DataFrame, batch_id: int) -> DataFrame:
    """One row of counts for a batch, with its last rejected record; no row for no records."""
    bad = F.col("reject_reason").isNotNull()
    place = F.struct("arrival_ts", "topic", "partition", "offset")
    last = F.max(F.when(bad, F.struct(place.alias("at"), F.col("reject_reason").alias("why"))))
    counted = decode_messages(records).agg(
        F.count("*").alias("received"), F.count_if(~bad).alias("accepted"), F.count_if(bad).alias("rejected"),
        last.alias("last"))
    return counted.where("received > 0").select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "received", "accepted", "rejected",
        F.col("last.why").alias("last_error"), F.col("last.at.topic").alias("error_topic"),
        F.col("last.at.partition").alias("error_partition"), F.col("last.at.offset").alias("error_offset"))


def publish_batch(records: DataFrame, batch_id: int, out_dir: str) -> None:
    publish_parquet(batch_counters(records, batch_id), f"{out_dir}/batch-{batch_id}")


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all batches."""
    versions = [latest_version(spark, folder) for folder in list_folders(spark, out_dir)]
    if not versions:
        return spark.createDataFrame([], COUNTERS_SCHEMA)
    return spark.read.schema(COUNTERS_SCHEMA).parquet(*versions)
