"""Count records by minute as they stream in, and keep those that come after their minute closed.

A minute closes once the stream has seen an event more than ``wait`` later than its end, and
its count then stands. Spark's own windows drop later records without a word. Here each is
written to a table of its own, so that published counts can be corrected.

The watermark alone tells late records from others, so no state is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vitrine.functions.times import floor_time
from vitrine.operators.decode import accepted, decode_messages

WAIT = "10 minutes"
MINUTE_MICROS = 60_000_000
# ``late`` parts the two tables: counts of records in time, and each late record by its place in the topic.
RECORDS_SCHEMA = "minute timestamp, records bigint, topic string, partition int, offset bigint, late boolean"


def split_late(records: DataFrame, wait: str = WAIT) -> DataFrame:
    """Per micro-batch and minute the count of records in time, and one row for each late record."""
    columns = ["minute", "records", "topic", "partition", "offset", "late"]

    def split(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closed = state.getCurrentWatermarkMs() * 1_000
        for rows in parts:
            rows["late"] = rows["minute"] + MINUTE_MICROS <= closed
            yield rows[rows["late"]].assign(records=1)[columns]
            counts = rows[~rows["late"]].groupby("minute").size().reset_index(name="records")
            yield counts.assign(topic=None, partition=None, offset=None, late=False)[columns]

    events = (accepted(decode_messages(records)).withWatermark("event_ts", wait)
              .select("topic", "partition", "offset", "event_ts",
                      F.unix_micros(floor_time(F.col("event_ts"), 60)).alias("minute")))
    # Python takes a group at a time, and an hour makes larger groups than a minute.
    return (events.withColumn("hour", F.expr(f"minute div {60 * MINUTE_MICROS}")).groupBy("hour")
            .applyInPandasWithState(split, RECORDS_SCHEMA.replace("timestamp", "bigint"), "unused int", "append",
                                    GroupStateTimeout.NoTimeout)
            .withColumn("minute", F.timestamp_micros("minute")))


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``window_start, on_time, late, total``: one row per minute with records."""
    rows = spark.read.schema(RECORDS_SCHEMA).parquet(out_dir)
    counts = rows.groupBy(F.col("minute").alias("window_start")).agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("records"))).alias("on_time"),
        F.sum(F.when(F.col("late"), F.col("records")).otherwise(0)).alias("late"))
    return counts.withColumn("total", F.col("on_time") + F.col("late"))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """``minute, topic, partition, offset`` of every late record."""
    rows = spark.read.schema(RECORDS_SCHEMA).parquet(out_dir).where("late")
    return rows.select("minute", "topic", "partition", "offset")
