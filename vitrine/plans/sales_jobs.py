"""Dashboard jobs: sales roll-ups from orders and regional demand from purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sales as S
from vitrine.plans.event_jobs import decoded_events
from vitrine.session import shared_dir
from vitrine.sources.tables import Source, Tables


def sales_rollup_line_country(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return S.last_days_rollup(t.order_lines, t.order_headers, t.shop_products, t.shop_customers)


def daily_sales_by_line_country(spark: SparkSession, source: Source) -> DataFrame:
    t = Tables(spark, source)
    return S.daily_sales(t.order_lines, t.order_headers, t.shop_products, t.shop_customers)


def hourly_purchases_by_country(spark: SparkSession, source: Source) -> DataFrame:
    return S.hourly_purchases_by_country(decoded_events(spark, source),
                                         Tables(spark, source).shop_customers)


def regional_demand_rising(spark: SparkSession, source: Source) -> DataFrame:
    shared_dir(spark)
    # Stored, as the runs read the hourly counts more than once.
    return S.rising_runs(hourly_purchases_by_country(spark, source).checkpoint(eager=True))
