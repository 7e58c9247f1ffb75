"""Exercise reports over the shop tables: votes, trips and review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import exercises as X
from vitrine.sources.tables import Source, Tables


def vote_share_winner(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return X.vote_shares(t.product_ratings, t.shop_products)


def trip_route_summary(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return X.trip_routes(t.order_headers, t.order_lines, t.shop_customers)


def review_label_summary(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return X.review_labels(t.product_ratings, t.shop_products)
