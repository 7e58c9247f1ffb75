"""Publish events to the topic as keyed JSON.

Records are ``key`` (the customer number as text) and ``value`` (one compact
JSON object, nulls written as ``null``). With Kafka connection options the
records go to the broker through Spark's Kafka sink; otherwise they are
written as a table with the topic's record columns, which the file-based
topic source reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TO_JSON_OPTIONS = {"ignoreNullFields": "false"}


def stamped_activity_events(accepted: DataFrame, eligible: DataFrame) -> DataFrame:
    """Activity events of eligible customers, stamped with that customer's profile."""
    activity = accepted.where(F.col("shape") == "activity")
    pool = eligible.select(F.col("customerNumber").alias("customer_id"),
                           F.col("city").alias("c_city"), F.col("country").alias("c_country"),
                           F.col("creditLimit").alias("c_limit"))
    joined = activity.join(pool, "customer_id")
    value = F.to_json(F.struct(
        F.col("event_id"), F.col("event_time"), F.col("event_type"),
        F.col("customer_id").alias("customer_number"), F.col("c_city").alias("city"),
        F.col("c_country").alias("country"), F.col("c_limit").alias("credit_limit"),
        F.variant_get(F.col("doc"), "$.browse_history", "variant").alias("browse_history"),
    ), TO_JSON_OPTIONS)
    return joined.select("partition", "offset", F.col("customer_id").cast("string").alias("key"),
                         value.alias("value"))


def keyed_records(records: DataFrame, topic: str) -> DataFrame:
    """Records in the topic's wire shape: binary key and value plus the topic name."""
    return records.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))


def publish_to_kafka(records: DataFrame, topic: str, bootstrap_servers: str,
                     options: dict[str, str] | None = None) -> None:
    """Write records to a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    writer = keyed_records(records, topic).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
