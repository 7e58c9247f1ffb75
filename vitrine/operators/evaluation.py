"""Judge recommendations by the purchases that followed, day by day, against best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.times import utc_date

BEST_SELLERS = 5
LOOK_BACK_DAYS = 7


def daily_purchases(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases of known customers, counted per UTC ``day``, ``customer`` and ``code``."""
    bought = accepted.where((F.col("event_type") == "purchase") & (F.col("product_code") != ""))
    counted = bought.groupBy(utc_date(F.col("event_ts")).alias("day"), F.col("customer_id").alias("customer"),
                             F.col("product_code").alias("code")).agg(F.count("*").alias("n"))
    return counted.join(customers.select(F.col("customerNumber").alias("customer")), "customer", "left_semi")


def best_sellers(per_code: DataFrame) -> DataFrame:
    """For each day the codes bought most on the seven dates before it (``day``, ``code``)."""
    ahead = F.sequence(F.date_add("day", 1), F.date_add("day", LOOK_BACK_DAYS))
    sold = per_code.select(F.explode(ahead).alias("day"), "code", "n").groupBy("day", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("day").orderBy(F.desc("n"), "code")
    return sold.withColumn("r", F.row_number().over(order)).where(F.col("r") <= BEST_SELLERS).select("day", "code")


def evaluate(purchases: DataFrame, recommended: DataFrame) -> DataFrame:
    """Per day the purchases that each customer's own items (``customerNumber``, ``item_id``)
    and the best sellers foresaw. ``purchases`` comes from ``daily_purchases``."""
    own = recommended.select(F.col("customerNumber").alias("customer"), F.col("item_id").alias("code"),
                             F.lit(True).alias("own"))
    per_code = purchases.join(own, ["customer", "code"], "left").groupBy("day", "code").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("hits"))
    top = best_sellers(purchases.groupBy("day", "code").agg(F.sum("n").alias("n")))
    per_day = per_code.join(top.withColumn("top", F.lit(True)), ["day", "code"], "left").groupBy("day").agg(
        F.sum("n").alias("purchases"), F.sum("hits").alias("personal_hits"),
        F.sum(F.when(F.col("top"), F.col("n")).otherwise(0)).alias("_popular"))
    judged = top.select("day", F.lit(True).alias("_judged")).distinct()
    rows = per_day.join(judged, "day", "left").withColumn("popular_hits", F.when(F.col("_judged"), F.col("_popular")))
    return rows.select("day", "purchases", "personal_hits", "popular_hits",
                       (F.col("personal_hits") / F.col("purchases")).alias("personal_hit_rate"),
                       (F.col("popular_hits") / F.col("purchases")).alias("popular_hit_rate"))
