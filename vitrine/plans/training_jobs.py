"""Batch jobs over the relational extract: training set, profile, customer pool, catalog.

Every job takes the Spark session and the source of the raw tables, files or a database;
outputs are published as new versions under the shared folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import training as TR
from vitrine.session import shared_dir
from vitrine.sources.datasets import publish_folders, publish_parquet
from vitrine.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published Parquet version with the schema it was written with."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def training_set_etl(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Build the training set and publish it partitioned by customer.

    Input and output row counts are gathered during the single write pass
    (``observe``) and logged with the output schema.
    """
    shared = shared_dir(spark)
    t = Tables(spark, source)
    ratings, r_obs = TR.observed_counts(t.product_ratings, "product_ratings")
    products, p_obs = TR.observed_counts(t.shop_products, "shop_products")
    customers, c_obs = TR.observed_counts(t.shop_customers, "shop_customers")
    train, o_obs = TR.observed_counts(TR.training_set(ratings, products, customers), "training_set")
    out = out_dir or f"{shared}/vitrine/training_set"
    # Joined once, for the partitioned files and the returned rows: reading back one folder
    # per customer takes longer than writing them.
    train = train.checkpoint(eager=True)
    path = publish_folders(train, out, "customerNumber")
    log.info("training set written to %s; rows in: ratings=%s products=%s customers=%s; "
             "rows out: %s; schema: %s", path, r_obs.get.get("rows"), p_obs.get.get("rows"),
             c_obs.get.get("rows"), o_obs.get.get("rows"), train.schema.simpleString())
    return train


def training_set_bucketed(spark: SparkSession, source: Source, buckets: int = TR.DEFAULT_BUCKETS,
                          out_dir: str | None = None) -> DataFrame:
    """The training set in ``buckets`` hash folders of customers; customerNumber stays in the files."""
    t = Tables(spark, source)
    train = TR.bucketed_training_set(
        TR.training_set(t.product_ratings, t.shop_products, t.shop_customers), buckets)
    out = out_dir or f"{shared_dir(spark)}/vitrine/training_set_bucketed"
    path = publish_parquet(TR.for_partitioned_write(train, "bucket"), out, partition_by=["bucket"])
    return _read_back(spark, path, train)


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Row counts of the training inputs and output; fails first if a pool table is empty."""
    t = Tables(spark, source)
    TR.require_rows(t.shop_customers, "shop_customers")
    TR.require_rows(t.shop_products, "shop_products")
    parts = [("shop_customers", t.shop_customers), ("shop_products", t.shop_products),
             ("product_ratings", t.product_ratings),
             ("training_set", TR.training_set(t.product_ratings, t.shop_products, t.shop_customers))]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def eligible_customers(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    TR.require_rows(t.shop_products, "shop_products")
    pool = TR.eligible_customers(t.shop_customers)
    TR.require_rows(pool, "the eligible customer pool")
    return pool


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    return TR.product_catalog(Tables(spark, source).shop_products)
