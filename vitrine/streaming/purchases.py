"""Hourly purchases per customer country, kept current from the topic stream.

Purchases are first counted per hour and customer (a stateful aggregation in
append mode, so a busy account is one row per hour), joined to the customer
snapshot taken when the run starts, then summed per hour and country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.times import HOUR_SECONDS
from vitrine.streaming.sources import after_watermark
from vitrine.streaming.window_metrics import LATENESS, decoded_stream

PURCHASES_SCHEMA = "hour_start timestamp, country string, purchases bigint"


def hourly_purchases_stream(records: DataFrame, customers: DataFrame,
                            lateness: str = LATENESS) -> DataFrame:
    events = decoded_stream(records, lateness).where(
        after_watermark(F.col("event_type") == "purchase", "event_ts"))
    per_customer = events.groupBy(
        F.window("event_ts", f"{HOUR_SECONDS} seconds").alias("w"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    snapshot = customers.select(F.col("customerNumber").alias("customer_id"), "country")
    joined = per_customer.join(snapshot, "customer_id", "left")
    return joined.groupBy("w", "country").agg(F.sum("n").cast("bigint").alias("purchases")).select(
        F.col("w.start").alias("hour_start"), "country", "purchases")
