"""Relational sources over JDBC and object-store settings.

A large table is read in parallel key ranges: ``partitionColumn`` with
``lowerBound``/``upperBound`` taken from the table's own ``min``/``max``
(one small query), so the stride matches the data and no row falls outside
the ranges (Spark keeps out-of-range rows in the first and last partitions
anyway). Credentials come from arguments or configuration, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000


def jdbc_options(url: str, *, table: str | None = None, query: str | None = None,
                 user: str | None = None, password: str | None = None,
                 driver: str | None = None, fetch_size: int = DEFAULT_FETCH_SIZE,
                 extra: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for one table or one query (exactly one of them)."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            opts[key] = value
    opts.update(extra or {})
    return opts


def range_options(column: str, lower: int, upper: int, partitions: int) -> dict[str, str]:
    """Options that split a read into ``partitions`` ranges of ``column``."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(partitions)}


def read_jdbc(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def read_jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A whole table in one partition (small dimension tables)."""
    return read_jdbc(spark, jdbc_options(url, table=table, **kwargs))


def read_jdbc_query(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """The rows of a projecting or filtering query run in the source database."""
    return read_jdbc(spark, jdbc_options(url, query=query, **kwargs))


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     **kwargs) -> DataFrame:
    """A table read in ``partitions`` parallel ranges of an integer ``column``.

    The bounds are the column's minimum and maximum, read first with one query.
    """
    bounds = read_jdbc_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                             **kwargs).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc_table(spark, url, table, **kwargs)
    options = jdbc_options(url, table=table, **kwargs)
    options.update(range_options(column, int(bounds["lo"]), int(bounds["hi"]), partitions))
    return read_jdbc(spark, options)


# The shop's tables in its database, each with the integer column that splits it into ranges.
SHOP_TABLES = {
    "shop_customers": ("customers", "customerNumber"),
    "shop_products": ("products", None),
    "product_ratings": ("ratings", "customerNumber"),
    "order_headers": ("orders", "orderNumber"),
    "order_lines": ("orderdetails", "orderNumber"),
}


def shop_tables(spark: SparkSession, url: str, names: list[str], partitions: int = 8,
                **kwargs) -> dict[str, DataFrame]:
    """The named tables of the shop's database, as a source that every job takes."""
    def read(name: str) -> DataFrame:
        table, column = SHOP_TABLES[name]
        if column is None:
            return read_jdbc_table(spark, url, table, **kwargs)
        return read_jdbc_ranges(spark, url, table, column, partitions, **kwargs)
    return {name: read(name) for name in names}


def object_store_conf(endpoint: str, access_key: str, secret_key: str,
                      path_style: bool = True, ssl: bool = False) -> dict[str, str]:
    """Session settings for an S3-compatible store reached through ``s3a://`` paths."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
