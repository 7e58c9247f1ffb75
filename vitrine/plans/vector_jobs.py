"""Jobs over the embedding extracts: refresh, coverage, export and exact recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import embeddings as E
from vitrine.operators import neighbours as N
from vitrine.operators import training as TR
from vitrine.operators import users as U
from vitrine.session import shared_dir
from vitrine.sources.datasets import CSV_WRITE_OPTIONS, publish, publish_parquet
from vitrine.sources.tables import Source, Tables

log = logging.getLogger(__name__)
TOP_K = 5


def item_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """The refreshed item vector table, materialised once in the shared folder."""
    shared_dir(spark)
    return E.item_vectors(Tables(spark, source).item_vector_rows).checkpoint(eager=True)


def user_vectors(spark: SparkSession, source: Source) -> DataFrame:
    shared_dir(spark)
    return E.user_vectors(Tables(spark, source).user_vector_rows).checkpoint(eager=True)


def _refresh(spark: SparkSession, rows: DataFrame, validated: DataFrame, name: str,
             out_dir: str | None) -> DataFrame:
    """Validate every row, publish quarantine and table versions, report counts."""
    validated, obs = TR.observed_counts(validated, f"{name}_input")
    validated = validated.checkpoint(eager=True)  # validation runs once, before any publishing
    table, t_obs = TR.observed_counts(E.last_vector_per_id(validated), f"{name}_loaded")
    rejects, q_obs = TR.observed_counts(E.quarantine(validated), f"{name}_rejected")
    root = out_dir or f"{shared_dir(spark)}/vitrine/{name}"
    reject_path = publish_parquet(rejects, f"{root}/quarantine")
    path = publish_parquet(table, f"{root}/table")
    log.info("%s: %s input rows, %s loaded ids, %s rejected rows (quarantine %s); table %s",
             name, obs.get.get("rows"), t_obs.get.get("rows"), q_obs.get.get("rows"),
             reject_path, path)
    return spark.read.schema(table.schema).parquet(path)


def item_vector_refresh(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    rows = Tables(spark, source).item_vector_rows
    shared_dir(spark)
    return _refresh(spark, rows, E.validate_item_rows(rows), "item_vectors", out_dir)


def user_vector_refresh(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    rows = Tables(spark, source).user_vector_rows
    shared_dir(spark)
    return _refresh(spark, rows, E.validate_user_rows(rows), "user_vectors", out_dir)


def vector_coverage(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return E.vector_coverage(t.shop_products, t.shop_customers,
                             E.item_vectors(t.item_vector_rows), E.user_vectors(t.user_vector_rows))


def vector_csv_export(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Write the item vectors as CSV files with an ``id,embedding`` header; return the lines."""
    lines = E.vector_csv_lines(E.item_vectors(Tables(spark, source).item_vector_rows))
    root = out_dir or f"{shared_dir(spark)}/vitrine/item_vector_csv"
    path = publish(root, lambda p: lines.write.options(**CSV_WRITE_OPTIONS).csv(p))
    return spark.read.schema(lines.schema).option("header", True).option("multiLine", True).csv(path)


def similar_items(spark: SparkSession, source: Source, k: int = TOP_K) -> DataFrame:
    items = item_vectors(spark, source).select(F.col("id"), F.col("embedding").alias("vec"))
    top = N.nearest(items.withColumnRenamed("id", "qid"), items.withColumnRenamed("id", "iid"),
                    k, exclude_same_id=True)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("iid").alias("similar_id"),
                      "distance", "score")


def user_vector_topk(spark: SparkSession, source: Source, k: int = TOP_K) -> DataFrame:
    users = user_vectors(spark, source).select(F.col("id").alias("qid"), F.col("embedding").alias("vec"))
    items = item_vectors(spark, source).select(F.col("id").alias("iid"), F.col("embedding").alias("vec"))
    top = N.nearest(users, items, k)
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("item_id"),
                      "distance", "score")


def customer_assignment(spark: SparkSession, source: Source, users: DataFrame | None = None) -> DataFrame:
    customers = Tables(spark, source).shop_customers.select(
        F.col("customerNumber").alias("customer"), "city", "country",
        F.col("creditLimit").alias("limit"))
    users = users if users is not None else user_vectors(spark, source)
    return U.assign_user_vectors(customers, users).select(
        F.col("customer").alias("customerNumber"), "user_embedding_id", "method")


def user_vector_assignment(spark: SparkSession, source: Source) -> DataFrame:
    return customer_assignment(spark, source)


def user_recommendations(spark: SparkSession, source: Source, k: int = TOP_K) -> DataFrame:
    """Top ``k`` items per customer, computed once per distinct assigned user vector."""
    users = user_vectors(spark, source)
    assigned = customer_assignment(spark, source, users)
    items = item_vectors(spark, source).select(F.col("id").alias("iid"), F.col("embedding").alias("vec"))
    needed = (assigned.select(F.col("user_embedding_id").alias("qid")).distinct()
              .join(users.select(F.col("id").alias("qid"), F.col("embedding").alias("vec")), "qid"))
    top = N.nearest(needed, items, k)
    return assigned.join(top, assigned["user_embedding_id"] == top["qid"]).select(
        "customerNumber", "user_embedding_id", "rank", F.col("iid").alias("item_id"),
        "distance", "score")
