"""Customers' orders and site activity as one row of features each.

Lines and events are first counted per customer and product, so a busy account is reduced
before any shuffle and meets the catalog once per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_favourite(per_product: DataFrame, products: DataFrame, weight: str, line: str, *totals) -> DataFrame:
    """Per customer the ``totals`` and the product line with the largest ``weight`` (ties: the first in order).

    Rows without a weight don't count towards a line, nor do products missing from the catalog.
    """
    catalog = products.select(F.col("productCode").alias("product_code"), "productLine")
    known = F.col("productLine").isNotNull() & F.col("_weight").isNotNull()
    sums = [F.sum(t).alias(t) for t in totals if t != "last_event"]
    last = [F.max("last_event").alias("last_event")] if "last_event" in totals else []
    per_line = (per_product.join(catalog, "product_code", "left").groupBy("customerNumber", "productLine")
                .agg(F.sum(weight).alias("_weight"), *sums, *last))
    best = F.min(F.when(known, F.struct((-F.col("_weight")).alias("w"), F.col("productLine").alias("line"))))
    return per_line.groupBy("customerNumber").agg(best["line"].alias(line), *sums, *last)


def order_features(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue, days since the last order and favourite line of each ordering customer."""
    newest = headers.select(F.max("orderDate")).scalar()
    counted = headers.groupBy("customerNumber").agg(
        F.count("*").alias("orders"), F.date_diff(newest, F.max("orderDate")).alias("days_since_order"))
    per_product = (lines.join(headers.select("orderNumber", "customerNumber"), "orderNumber")
                   .groupBy("customerNumber", F.col("productCode").alias("product_code"))
                   .agg(F.sum("quantityOrdered").alias("quantity"),
                        F.sum(F.col("quantityOrdered") * F.col("priceEach")).alias("revenue")))
    bought = _with_favourite(per_product, products, "quantity", "ordered_line", "revenue")
    return counted.join(bought, "customerNumber", "left")


def event_features(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Views, cart adds, purchases, favourite line and last event of each customer seen on the site."""
    def of_type(name: str):
        return F.count_if(F.col("event_type") == name)
    per_product = (accepted.where(F.col("customer_id").isNotNull())
                   .groupBy(F.col("customer_id").alias("customerNumber"), "product_code")
                   .agg(of_type("product_view").alias("views"), of_type("add_to_cart").alias("cart_adds"),
                        of_type("purchase").alias("purchases"), F.max("event_ts").alias("last_event"))
                   .withColumn("viewed", F.expr("nullif(views, 0)")))
    return _with_favourite(per_product, products, "viewed", "viewed_line",
                           "views", "cart_adds", "purchases", "last_event")


def behaviour_features(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer; counts and revenue are 0 for customers without orders or events."""
    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    rows = customers.select("customerNumber").join(orders, "customerNumber", "left").join(
        events, "customerNumber", "left")
    return rows.select(
        "customerNumber", count("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"), "days_since_order", "ordered_line",
        count("views"), count("cart_adds"), count("purchases"), "viewed_line", "last_event")


def behaviour_features_sql(decoded_ctes: str) -> str:
    """DuckDB statement of the same features, for cross-checks."""
    return "WITH " + decoded_ctes + """, bought AS (
  SELECT h.customerNumber, l.quantityOrdered AS q, l.priceEach AS p, s.productLine AS line
  FROM order_lines l JOIN order_headers h USING (orderNumber) LEFT JOIN shop_products s USING (productCode)
), ordered AS (
  SELECT customerNumber, line, row_number() OVER (PARTITION BY customerNumber ORDER BY sum(q) DESC, line) AS r
  FROM bought WHERE line IS NOT NULL GROUP BY customerNumber, line
), viewed AS (
  SELECT customer_id, productLine AS line,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, productLine) AS r
  FROM decoded JOIN shop_products ON productCode = product_code
  WHERE event_type = 'product_view' GROUP BY customer_id, productLine
), o AS (
  SELECT customerNumber, count(*) AS orders, max(orderDate) AS latest FROM order_headers GROUP BY ALL
), r AS (SELECT customerNumber, sum(q * p) AS revenue FROM bought GROUP BY ALL
), e AS (
  SELECT customer_id, count(*) FILTER (event_type = 'product_view') AS views,
         count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
         count(*) FILTER (event_type = 'purchase') AS purchases, max(event_ts) AS last_event
  FROM decoded GROUP BY ALL
)
SELECT c.customerNumber, coalesce(o.orders, 0) AS orders, CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST((SELECT max(orderDate) FROM order_headers) - o.latest AS INTEGER) AS days_since_order,
       ordered.line AS ordered_line, coalesce(e.views, 0) AS views, coalesce(e.cart_adds, 0) AS cart_adds,
       coalesce(e.purchases, 0) AS purchases, viewed.line AS viewed_line, e.last_event
FROM shop_customers c LEFT JOIN o USING (customerNumber) LEFT JOIN r USING (customerNumber)
LEFT JOIN ordered ON ordered.customerNumber = c.customerNumber AND ordered.r = 1
LEFT JOIN e ON e.customer_id = c.customerNumber
LEFT JOIN viewed ON viewed.customer_id = c.customerNumber AND viewed.r = 1"""
