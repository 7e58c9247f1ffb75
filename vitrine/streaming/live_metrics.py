"""A per-minute metrics table kept current from the stream, open minutes included.

The first aggregation (per window and viewed product) runs in update mode, so
every micro-batch delivers the full current counts of the keys it touched.
``foreachBatch`` merges them into a per-product stage table and recomputes the
metrics of the days it touched. Each batch publishes one version of both tables
that holds only those days, and readers take the newest version of every day. A
replayed batch finds its version already committed and changes nothing, so the
merge is idempotent. Older versions are kept for readers in flight and rollback.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.times import MINUTE_SECONDS, add_seconds, utc_format
from vitrine.operators import metrics as M
from vitrine.sources.datasets import committed_versions, list_folders
from vitrine.streaming.window_metrics import LATENESS, METRICS_SCHEMA, decoded_stream

UPDATES = "updates"
STAGE = "stage"
TABLE = "metrics"


def stage_updates(records: DataFrame, step_seconds: int = MINUTE_SECONDS,
                  lateness: str = LATENESS) -> DataFrame:
    """Current counts per ``(window, viewed product or null)``, for update mode."""
    events = decoded_stream(records, lateness)
    return (events.withColumn("view_code", F.when(M.is_view(), F.col("product_code")))
            .groupBy(F.window("event_ts", f"{step_seconds} seconds").alias("w"), "view_code")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "product_view").alias("product_view"),
                 F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchase"),
                 F.min(M.topic_order()).alias("first_seen"))
            .select(F.col("w.start").alias("window_start"), "view_code", "events", "product_view",
                    "add_to_cart", "purchase", "first_seen"))


def _version(root: str, name: str, batch_id: int) -> str:
    """A fresh attempt folder for one batch; an interrupted attempt is simply never committed."""
    return f"{root.rstrip('/')}/{name}/v={batch_id:012d}.{uuid.uuid4().hex[:8]}"


def _committed(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """Batch number and folder of each committed version, oldest first."""
    folders = committed_versions(spark, f"{root.rstrip('/')}/{name}")
    return [(int(f.rsplit("v=", 1)[1].split(".")[0]), f) for f in folders]


def _days(spark: SparkSession, root: str, name: str, before: int | None = None) -> dict[str, str]:
    """The newest folder of each day, by its date."""
    return {folder.rsplit("day=", 1)[1]: folder
            for batch, version in _committed(spark, root, name) if before is None or batch < before
            for folder in list_folders(spark, version)}


def merge_batch(spark: SparkSession, root: str, updates: DataFrame, batch_id: int,
                step_seconds: int = MINUTE_SECONDS) -> None:
    """Merge one micro-batch of stage updates into the touched days of both tables."""
    if any(v == batch_id for v, _ in _committed(spark, root, TABLE)):
        return  # replayed batch: already merged
    day = F.date_format("window_start", "yyyy-MM-dd").alias("day")
    stage_done = [p for v, p in _committed(spark, root, STAGE) if v == batch_id]
    if not stage_done:
        # The batch's updates are written once, so every later step reads durable files.
        path = _version(root, UPDATES, batch_id)
        updates.write.parquet(path)
        stage = updates = spark.read.schema(updates.schema).parquet(path)
        stored = _days(spark, root, STAGE, before=batch_id)
        touched = [stored[r.day] for r in updates.select(day).distinct().collect() if r.day in stored]
        if touched:
            old = spark.read.schema(updates.schema).parquet(*touched)
            keys = updates.select("window_start", "view_code")
            kept = old.join(keys, [old["window_start"] == keys["window_start"],
                                   old["view_code"].eqNullSafe(keys["view_code"])], "left_anti")
            stage = kept.unionByName(updates)
        stage_done = [_version(root, STAGE, batch_id)]
        stage.select("*", day).write.partitionBy("day").parquet(stage_done[0])
    stage = spark.read.schema(updates.schema).parquet(stage_done[0])
    _metrics_for(stage, step_seconds).select("*", day).write.partitionBy("day").parquet(
        _version(root, TABLE, batch_id))


def _metrics_for(stage: DataFrame, step_seconds: int) -> DataFrame:
    """Metrics rows (keyed by the window start timestamp) from stage rows."""
    totals = stage.groupBy("window_start").agg(
        F.sum("events").alias("total_events"), F.sum("product_view").alias("product_view"),
        F.sum("add_to_cart").alias("add_to_cart"), F.sum("purchase").alias("purchase"))
    top = (M.rank_top(stage.where(F.col("view_code").isNotNull()), "window_start", "events", "first_seen")
           .groupBy("window_start").agg(F.sort_array(F.collect_list(F.struct(
               F.col("rank"), F.col("view_code").alias("code"), F.col("events").alias("views")))).alias("top")))
    rows = totals.join(top, "window_start", "left")
    return rows.select(
        F.col("window_start"),
        utc_format(add_seconds(F.col("window_start"), step_seconds), M.LABEL_PATTERN).alias("window_end"),
        *[F.col(c).cast("bigint").alias(c) for c in ("total_events", "product_view", "add_to_cart", "purchase")],
        F.coalesce(F.get(F.col("top"), 0)["code"], F.lit("")).alias("top_product"),
        M.top_list_text(F.col("top")).alias("top_5_products"))


def read_live_table(spark: SparkSession, root: str) -> DataFrame:
    """The current metrics table with ``window_start`` as text, like the batch metrics."""
    days = _days(spark, root, TABLE)
    if not days:
        return spark.createDataFrame([], METRICS_SCHEMA)
    t = spark.read.parquet(*days.values())
    return t.select(utc_format(F.col("window_start"), M.LABEL_PATTERN).alias("window_start"),
                    *[c for c in t.columns if c != "window_start"])
