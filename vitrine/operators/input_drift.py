"""How far the mix of purchased products and their buyers moves from month to month.

Order lines are reduced to counts per month, feature and value. Each count also serves the
month after it, so that one aggregation brings two months side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEXTS = ["city", "state", "postalCode", "country", "productLine", "productScale"]
NUMBERS = ["creditLimit", "quantityInStock", "buyPrice", "MSRP"]


def _value_counts(lines: DataFrame, headers: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    sold = (lines.join(headers.select("orderNumber", "customerNumber", "orderDate"), "orderNumber")
            .groupBy(F.trunc("orderDate", "month").alias("month"), "customerNumber", "productCode")
            .agg(F.count("*").alias("n"))
            .join(customers, "customerNumber").join(products, "productCode"))
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("decimal(12,2)")
    features = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).alias("text"), no_number.alias("number")) for c in TEXTS],
        *[F.struct(F.lit(c).alias("feature"), no_text.alias("text"), F.col(c).cast("decimal(12,2)").alias("number"))
          for c in NUMBERS])
    return sold.select("month", "n", F.inline(features)).groupBy("month", "feature", "text", "number").agg(
        F.sum("n").alias("n"))


def monthly_drift(lines: DataFrame, headers: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and feature: lines, nulls and the distance from the calendar month before.

    Texts: half the summed difference of the values' shares, null being a value. Numbers: the
    largest difference of the cumulative shares. Null without lines (numbers: values) to compare.
    """
    zero = F.lit(0).cast("bigint")
    months = F.array(F.struct(F.col("month"), F.col("n").alias("now"), zero.alias("before")),
                     F.struct(F.add_months("month", 1).alias("month"), zero.alias("now"), F.col("n").alias("before")))
    pairs = (_value_counts(lines, headers, products, customers)
             .select("feature", "text", "number", F.inline(months))
             .groupBy("month", "feature", "text", "number")
             .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    is_null = F.col("text").isNull() & F.col("number").isNull()
    totals = pairs.groupBy("month", "feature").agg(
        F.sum("now").alias("lines"), F.sum(F.when(is_null, F.col("now")).otherwise(0)).alias("nulls"),
        F.sum("before").alias("old_lines"), F.sum(F.when(is_null, F.col("before")).otherwise(0)).alias("old_nulls"))
    totals = totals.where("lines > 0")
    keys = ["month", "feature"]
    texts = pairs.where(F.col("feature").isin(TEXTS)).join(totals, keys).groupBy(*keys).agg(
        (F.sum(F.abs(F.try_divide("now", "lines") - F.try_divide("before", "old_lines"))) / 2).alias("distance"))
    # One row per different value: prices and limits, not lines.
    upto = Window.partitionBy(*keys).orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = (pairs.where(F.col("feature").isin(NUMBERS) & F.col("number").isNotNull())
               .select(*keys, F.sum("now").over(upto).alias("now"), F.sum("before").over(upto).alias("before"))
               .join(totals, keys).groupBy(*keys).agg(F.max(F.abs(
                   F.try_divide("now", F.col("lines") - F.col("nulls"))
                   - F.try_divide("before", F.col("old_lines") - F.col("old_nulls")))).alias("distance")))
    return totals.join(texts.unionByName(numbers), keys, "left").select(*keys, "lines", "nulls", "distance")
