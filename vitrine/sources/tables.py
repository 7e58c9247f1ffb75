"""Declared schemas of the shop's raw tables and readers bound to them.

Schemas are declared, never inferred: a file that drifts from the declared
types fails at read time instead of silently changing a job's output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_CUSTOMERS = _schema(
    ("customerNumber", T.LongType()), ("customerName", T.StringType()),
    ("contactLastName", T.StringType()), ("contactFirstName", T.StringType()),
    ("phone", T.StringType()), ("addressLine1", T.StringType()),
    ("addressLine2", T.StringType()), ("city", T.StringType()), ("state", T.StringType()),
    ("postalCode", T.StringType()), ("country", T.StringType()),
    ("salesRepEmployeeNumber", T.LongType()), ("creditLimit", _D),
)

SHOP_PRODUCTS = _schema(
    ("productCode", T.StringType()), ("productName", T.StringType()),
    ("productLine", T.StringType()), ("productScale", T.StringType()),
    ("productVendor", T.StringType()), ("productDescription", T.StringType()),
    ("quantityInStock", T.ShortType()), ("buyPrice", _D), ("MSRP", _D),
)

PRODUCT_RATINGS = _schema(
    ("customerNumber", T.LongType()), ("productCode", T.StringType()),
    ("productRating", T.StringType()),
)

ORDER_HEADERS = _schema(
    ("orderNumber", T.LongType()), ("orderDate", T.DateType()),
    ("requiredDate", T.DateType()), ("shippedDate", T.DateType()),
    ("status", T.StringType()), ("comments", T.StringType()),
    ("customerNumber", T.LongType()),
)

ORDER_LINES = _schema(
    ("orderNumber", T.LongType()), ("productCode", T.StringType()),
    ("quantityOrdered", T.IntegerType()), ("priceEach", _D),
    ("orderLineNumber", T.ShortType()),
)

VECTOR_ROWS = _schema(
    ("source_file", T.StringType()), ("line_number", T.LongType()),
    ("id", T.StringType()), ("embedding", T.StringType()),
)

TOPIC_MESSAGES = _schema(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", T.StringType()),
    ("partition", T.IntegerType()), ("offset", T.LongType()),
    ("timestamp", T.TimestampType()), ("timestampType", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "product_ratings": PRODUCT_RATINGS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "item_vector_rows": VECTOR_ROWS,
    "user_vector_rows": VECTOR_ROWS,
    "topic_messages": TOPIC_MESSAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A few large row groups limit a file scan to a few tasks; CPU-heavy
    per-record work after it (JSON decoding) would then use only those cores.
    Inputs already split into enough partitions are returned unchanged, so a
    large input never pays an extra shuffle.

    The columns pass through a guard on ``spark_partition_id()``, which is
    non-deterministic, so the optimizer keeps later filters above the
    shuffle; otherwise it would push them, and the decoding they need, below
    it onto the few undivided partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    guard = F.spark_partition_id() >= 0
    return df.repartition(cores).select(*[F.when(guard, F.col(c)).alias(c) for c in df.columns])


# Where a job finds its tables: in a folder of Parquet files, or as DataFrames by table name.
Source = str | Mapping[str, DataFrame]


class Tables:
    """Lazy accessor for the raw tables of a source.

    DataFrames may come from any reader (a database, CSV files): columns are taken by name
    and cast to the declared types, further ones are left out.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if not isinstance(self.source, str):
            return self.source[name].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
        df = read_table(self.spark, self.source, name)
        return spread(df) if name == "topic_messages" else df


def read_embedding_csv(spark: SparkSession, path: str) -> DataFrame:
    """Embedding CSV files as ``source_file, line_number, id, embedding`` rows.

    Columns are bound by header name. Line numbers count from the header
    (line 1); they are computed in parallel from each row's file, block and
    position within its block, so a large file is never read by one task.
    """
    from vitrine.operators.ordinal import with_positions

    rows = (spark.read.option("header", True).csv(path)
            .select(F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row"), "id", "embedding"))
    numbered = with_positions(rows, ["source_file", "_block", "_row"], "_pos")
    first = numbered.groupBy("source_file").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "source_file").select(
        "source_file", (F.col("_pos") - F.col("_first") + 2).alias("line_number"), "id", "embedding")
