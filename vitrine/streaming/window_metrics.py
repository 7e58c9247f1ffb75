"""Continuous window metrics from the topic.

Decode → watermark on event time → aggregate by ``(window, viewed product or
null)`` → by ``(window, group of products)`` → by window, all in append mode, so
each window is emitted exactly once, after the watermark passes its end. Products
are dealt to groups by hash. Each group passes on its top products only, so no
state row lists all products of a window. The file sink's commit log makes the
output exactly-once across restarts; minutes without records are filled in when
the output is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.functions.times import MINUTE_SECONDS, add_seconds, parse_iso_utc, utc_format
from vitrine.operators import metrics as M
from vitrine.operators.decode import accepted, decode_messages
from vitrine.sources.datasets import CSV_WRITE_OPTIONS
from vitrine.streaming.sources import drop_marker

LATENESS = "6 hours"
# A window's last state row holds the top products of so many groups.
PRODUCT_GROUPS = 256
METRICS_SCHEMA = ("window_start string, window_end string, total_events bigint, "
                  "product_view bigint, add_to_cart bigint, purchase bigint, "
                  "top_product string, top_5_products string")


def decoded_stream(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Accepted events with a watermark on event time; the end-of-input marker
    moves the watermark and is then dropped."""
    return drop_marker(accepted(with_topic_counters(decode_messages(records)))
                       .withWatermark("event_ts", lateness), "event_ts")


def with_topic_counters(decoded: DataFrame) -> DataFrame:
    """Attach per-micro-batch data metrics: records, rejected records and the last arrival.

    They appear under ``observedMetrics`` in the query's progress reports.
    """
    return decoded.observe(
        "topic_records", F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.max("arrival_ts").alias("last_arrival"))


def window_metrics_stream(records: DataFrame, step_seconds: int = MINUTE_SECONDS,
                          top_n: int = M.TOP_N, lateness: str = LATENESS) -> DataFrame:
    """The metrics rows of closed windows, as a streaming DataFrame (append mode)."""
    events = decoded_stream(records, lateness)
    view_code = F.when(M.is_view(), F.col("product_code"))
    stage = (events.withColumn("view_code", view_code)
             .groupBy(F.window("event_ts", f"{step_seconds} seconds").alias("w"), "view_code")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.count_if(F.col("event_type") == "product_view").alias("product_view"),
                  F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart"),
                  F.count_if(F.col("event_type") == "purchase").alias("purchase"),
                  F.min(M.topic_order()).alias("first_seen")))
    entry = F.when(F.col("view_code").isNotNull(), F.struct(
        (-F.col("events")).alias("neg"), F.col("first_seen"), F.col("view_code").alias("code"),
        F.col("events").alias("views")))

    def totals() -> list[Column]:
        return [F.sum(c).alias(c) for c in ("events", "product_view", "add_to_cart", "purchase")]

    def best(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, top_n).alias("top")

    group = F.pmod(F.xxhash64("view_code"), F.lit(PRODUCT_GROUPS)).alias("product_group")
    per_group = stage.groupBy("w", group).agg(*totals(), best(F.collect_list(entry)))
    per_window = per_group.groupBy("w").agg(*totals(), best(F.flatten(F.collect_list("top")))).withColumnRenamed(
        "events", "total_events")
    start = F.col("w.start")
    return per_window.select(
        utc_format(start, M.LABEL_PATTERN).alias("window_start"),
        utc_format(add_seconds(start, step_seconds), M.LABEL_PATTERN).alias("window_end"),
        *[F.col(c).cast("bigint").alias(c) for c in ("total_events", "product_view", "add_to_cart", "purchase")],
        F.coalesce(F.get(F.col("top"), 0)["code"], F.lit("")).alias("top_product"),
        M.top_list_text(F.col("top")).alias("top_5_products"))


def metrics_csv_writer(metrics: DataFrame) -> DataStreamWriter:
    """A writer that appends closed windows to CSV files with a header, exactly once."""
    return (metrics.writeStream.format("csv").options(**CSV_WRITE_OPTIONS).option("emptyValue", "")
            .outputMode("append"))


def read_metrics_csv(spark: SparkSession, out_dir: str, step_seconds: int = MINUTE_SECONDS,
                     fill_gaps: bool = True) -> DataFrame:
    """Read the emitted rows back, adding zero rows for windows without records."""
    rows = (spark.read.schema(METRICS_SCHEMA).option("header", True).option("multiLine", True).csv(out_dir)
            .na.fill("", ["top_product", "top_5_products"]))
    if not fill_gaps:
        return rows
    rows = rows.withColumn("ts", parse_iso_utc(F.regexp_replace("window_start", " ", "T")))
    grid = M.window_grid(rows.select(F.col("ts").alias("window_start")), step_seconds)
    filled = grid.join(rows.withColumnRenamed("window_start", "label").withColumnRenamed(
        "ts", "window_start"), "window_start", "left")
    return filled.select(
        utc_format(F.col("window_start"), M.LABEL_PATTERN).alias("window_start"),
        utc_format(add_seconds(F.col("window_start"), step_seconds), M.LABEL_PATTERN).alias("window_end"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_events", "product_view", "add_to_cart", "purchase")],
        F.coalesce("top_product", F.lit("")).alias("top_product"),
        F.coalesce("top_5_products", F.lit("")).alias("top_5_products"))
