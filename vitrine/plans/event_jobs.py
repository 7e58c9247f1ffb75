"""Batch jobs over the event topic: decoding, data-quality counts and window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import decode as D
from vitrine.operators import metrics as M
from vitrine.operators import quality as Q
from vitrine.session import shared_dir
from vitrine.sources.datasets import CSV_WRITE_OPTIONS, publish, publish_parquet
from vitrine.sources.tables import Source, Tables


def decoded_events(spark: SparkSession, source: Source) -> DataFrame:
    """Accepted topic records with all decoded fields."""
    return D.accepted(D.decode_messages(Tables(spark, source).topic_messages))


def minute_counts(spark: SparkSession, source: Source, time_col: str = "event_ts") -> DataFrame:
    """Events per minute, type and viewed product.

    A source with a table ``minute_counts``, as ``stream_jobs.run_minute_counts`` keeps it,
    gives its rows. Otherwise the topic is decoded and counted once, and the counts are stored
    for the branches of a report.
    """
    if not isinstance(source, str) and "minute_counts" in source and time_col == "event_ts":
        return source["minute_counts"]
    shared_dir(spark)
    return M.minute_counts(decoded_events(spark, source), time_col).checkpoint(eager=True)


def message_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Accepted records as typed events; the rejected ones are published as ``message_rejects``."""
    publish_parquet(decode_rejects(spark, source), f"{shared_dir(spark)}/vitrine/message_rejects")
    return D.message_decode(Tables(spark, source).topic_messages)


def decode_rejects(spark: SparkSession, source: Source) -> DataFrame:
    return D.rejected(D.decode_messages(Tables(spark, source).topic_messages))


def schema_conformance_report(spark: SparkSession, source: Source) -> DataFrame:
    return Q.schema_conformance(decoded_events(spark, source))


def topic_health_counts(spark: SparkSession, source: Source) -> DataFrame:
    return Q.topic_health(D.decode_messages(Tables(spark, source).topic_messages))


def late_arrival_counts(spark: SparkSession, source: Source) -> DataFrame:
    return Q.late_arrivals(decoded_events(spark, source))


def _write_metrics_csv(spark: SparkSession, metrics: DataFrame, name: str,
                       out_dir: str | None) -> DataFrame:
    """Publish metrics rows as CSV with one header line and read them back.

    One row per window is small (bounded by the time span, not by traffic), so
    the rows are gathered into one file after a shuffle that keeps the metrics
    computation itself parallel.
    """
    rows = metrics.select(*M.METRIC_COLUMNS)
    out = out_dir or f"{shared_dir(spark)}/vitrine/{name}"
    path = publish(out, lambda p: rows.repartition(1).write.options(**CSV_WRITE_OPTIONS)
                   .option("emptyValue", "").csv(p))
    return (spark.read.schema(rows.schema).option("header", True).option("multiLine", True).csv(path)
            .na.fill("", ["top_product", "top_5_products"]))


def shop_window_metrics(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Per-minute metrics by event time, saved as one CSV."""
    return _write_metrics_csv(spark, M.window_metrics(minute_counts(spark, source)),
                              "shop_window_metrics", out_dir)


def shop_hourly_metrics(spark: SparkSession, source: Source) -> DataFrame:
    return M.window_metrics(minute_counts(spark, source), step_seconds=M.HOUR).select(
        *M.METRIC_COLUMNS)


def shop_arrival_window_metrics(spark: SparkSession, source: Source) -> DataFrame:
    return M.window_metrics(minute_counts(spark, source, "arrival_ts")).select(
        *M.METRIC_COLUMNS)


def event_type_minute_counts(spark: SparkSession, source: Source) -> DataFrame:
    return M.event_type_minute_counts(minute_counts(spark, source))


def product_minute_views(spark: SparkSession, source: Source) -> DataFrame:
    return M.product_window_views(minute_counts(spark, source))


def window_top_products(spark: SparkSession, source: Source) -> DataFrame:
    return M.window_top_products(minute_counts(spark, source))


def event_type_ranking(spark: SparkSession, source: Source) -> DataFrame:
    return M.event_type_ranking(minute_counts(spark, source))


def shop_window_report(spark: SparkSession, source: Source) -> DataFrame:
    return M.window_report(minute_counts(spark, source))


def weekly_top_products(spark: SparkSession, source: Source) -> DataFrame:
    return M.weekly_top_products(minute_counts(spark, source))
