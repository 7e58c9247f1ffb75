"""Model-input jobs: customer feature encoding and learned vectors for the vector tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import features as FE
from vitrine.session import shared_dir
from vitrine.sources.datasets import CSV_WRITE_OPTIONS, publish
from vitrine.sources.tables import Source, Tables

log = logging.getLogger(__name__)


def customer_feature_encoding(spark: SparkSession, source: Source) -> DataFrame:
    return FE.customer_features(Tables(spark, source).shop_customers)


def als_embeddings(spark: SparkSession, source: Source, out_dir: str | None = None) -> DataFrame:
    """Learn customer and product vectors and export them as the loaders' CSV files."""
    shared_dir(spark)
    vectors, kept = FE.learn_vectors(Tables(spark, source).product_ratings)
    vectors = vectors.checkpoint(eager=True)
    root = out_dir or f"{shared_dir(spark)}/vitrine/als_embeddings"
    text = FE.vector_csv(vectors)
    for kind in ("user", "item"):
        rows = text.where(F.col("kind") == kind).select("id", "embedding")
        publish(f"{root}/{kind}", lambda p, rows=rows: rows.write.options(**CSV_WRITE_OPTIONS).csv(p))
    err = FE.prediction_error(vectors, kept).first()
    log.info("vectors learned: rmse %.4f against a mean-rating baseline of %.4f", err["rmse"],
             err["baseline_rmse"])
    return vectors
