"""Global positions of rows in sorted order, computed in parallel.

``row_number()`` over an unpartitioned window would pull the whole table into
one task. Instead the table is range-partitioned on the sort key, each
partition numbers its rows locally, and a prefix sum over the per-partition
counts (one row per partition, so its size is bounded by the partition count)
turns local numbers into global ones. The numbered table is checkpointed to
the shared folder so that a lost executor cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def with_positions(df: DataFrame, order_cols: list[str], out_col: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the 0-based position of each row in ascending ``order_cols``."""
    spark = df.sparkSession
    shared_dir(spark)  # checkpoints go to the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    local = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_local"))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_start") + F.col("_local"))
            .drop("_part", "_local", "_start"))
