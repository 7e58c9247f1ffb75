"""Sales and regional-demand aggregates for the marketing dashboards.

Order lines are joined to their order, product and customer with inner joins
(lines whose order, product or customer is missing drop out), then grouped.
Revenue stays decimal all the way, so sums are exact. Purchases per customer
are pre-aggregated per hour before the customer join, so a busy account sends
one row per hour into the join instead of all its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.times import HOUR_SECONDS, floor_time

ROLLUP_DAYS = 30


def sales_lines(lines: DataFrame, headers: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Order lines with date, product line, customer country and revenue."""
    l = lines.select("orderNumber", "productCode", "quantityOrdered", "priceEach")
    h = headers.select("orderNumber", "orderDate", "customerNumber")
    p = products.select("productCode", "productLine")
    c = customers.select("customerNumber", "country")
    return (l.join(h, "orderNumber").join(p, "productCode").join(c, "customerNumber")
            .withColumn("revenue", F.col("quantityOrdered") * F.col("priceEach")))


def _measures():
    return [F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("quantityOrdered").cast("bigint").alias("quantity"),
            F.countDistinct("orderNumber").alias("orders")]


def last_days_rollup(lines: DataFrame, headers: DataFrame, products: DataFrame,
                     customers: DataFrame, days: int = ROLLUP_DAYS) -> DataFrame:
    """Sales of the last ``days`` order dates by line and country, with subtotals and a total.

    The last date is read first, so the date range reaches the Parquet scan as
    a pushed-down filter.
    """
    last = headers.agg(F.max("orderDate")).first()[0]
    if last is None:
        return lines.sparkSession.createDataFrame(
            [], "level int, productLine string, country string, revenue decimal(38,2), "
                "quantity bigint, orders bigint")
    recent = headers.where((F.col("orderDate") >= F.date_sub(F.lit(last), days - 1))
                           & (F.col("orderDate") <= F.lit(last)))
    rows = sales_lines(lines, recent, products, customers)
    agg = rows.rollup("productLine", "country").agg(*_measures(), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "productLine", "country", "revenue",
                      "quantity", "orders")


def daily_sales(lines: DataFrame, headers: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    return (sales_lines(lines, headers, products, customers)
            .groupBy("orderDate", "productLine", "country").agg(*_measures()))


def hourly_purchases_by_country(decoded: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase events per UTC hour and customer country (null for unknown customers)."""
    per_customer = (decoded.where(F.col("event_type") == "purchase")
                    .withColumn("hour_start", floor_time(F.col("event_ts"), HOUR_SECONDS))
                    .groupBy("hour_start", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    c = customers.select(F.col("customerNumber").alias("customer_id"), "country")
    return (per_customer.join(c, "customer_id", "left")
            .groupBy("hour_start", "country").agg(F.sum("n").cast("bigint").alias("purchases")))


def rising_runs(hourly: DataFrame, min_run: int = 2) -> DataFrame:
    """Hours that end a run of at least ``min_run`` consecutive rises in a country's purchases.

    Each country's hours from its first to its last purchase hour are filled
    with zeros before comparing each hour with the one before.
    """
    counts = hourly.where(F.col("country").isNotNull())
    span = counts.groupBy("country").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    step = HOUR_SECONDS * 1_000_000
    hours = span.select("country", F.explode(F.sequence(
        F.unix_micros("lo"), F.unix_micros("hi"), F.lit(step))).alias("h")).select(
        "country", F.timestamp_micros("h").alias("hour_start"))
    filled = (hours.join(counts, ["country", "hour_start"], "left")
              .withColumn("purchases", F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint")))
    by_hour = Window.partitionBy("country").orderBy("hour_start")
    rises = filled.withColumn(
        "rise", F.coalesce(F.col("purchases") > F.lag("purchases").over(by_hour), F.lit(False)))
    islands = rises.withColumn(
        "island", F.sum(F.when(F.col("rise"), 0).otherwise(1)).over(
            by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.row_number().over(Window.partitionBy("country", "island").orderBy("hour_start")) - 1
    return (islands.withColumn("run_hours", run.cast("int"))
            .where(F.col("run_hours") >= min_run)
            .select("country", "hour_start", "purchases", "run_hours"))


_SALES_LINES = """sl AS (
  SELECT h.orderNumber, h.orderDate, p.productLine, c.country, l.quantityOrdered,
         l.quantityOrdered * l.priceEach AS revenue
  FROM order_lines l JOIN order_headers h ON h.orderNumber = l.orderNumber
  JOIN shop_products p ON p.productCode = l.productCode
  JOIN shop_customers c ON c.customerNumber = h.customerNumber
)"""

SALES_ROLLUP_SQL = "WITH " + _SALES_LINES + """, last AS (SELECT max(orderDate) AS e FROM order_headers),
recent AS (SELECT sl.* FROM sl, last WHERE sl.orderDate BETWEEN last.e - 29 AND last.e)
SELECT CAST(CASE grouping(productLine, country) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       productLine, country, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantityOrdered) AS BIGINT) AS quantity, count(DISTINCT orderNumber) AS orders
FROM recent GROUP BY ROLLUP (productLine, country)"""

DAILY_SALES_SQL = "WITH " + _SALES_LINES + """
SELECT orderDate, productLine, country, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantityOrdered) AS BIGINT) AS quantity, count(DISTINCT orderNumber) AS orders
FROM sl GROUP BY orderDate, productLine, country"""


def hourly_purchases_sql(decoded_ctes: str) -> str:
    return "WITH " + decoded_ctes + """, hourly AS (
  SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 3600000000) AS hour_start,
         c.country, count(*) AS purchases
  FROM decoded d LEFT JOIN shop_customers c ON c.customerNumber = d.customer_id
  WHERE d.event_type = 'purchase'
  GROUP BY 1, 2
)
SELECT hour_start, country, purchases FROM hourly"""


def regional_rising_sql(decoded_ctes: str) -> str:
    return hourly_purchases_sql(decoded_ctes).replace("SELECT hour_start, country, purchases FROM hourly", """, span AS (
  SELECT country, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly
  WHERE country IS NOT NULL GROUP BY country
), hours AS (
  SELECT country, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span
), filled AS (
  SELECT h.country, h.hour_start, coalesce(x.purchases, 0) AS purchases
  FROM hours h LEFT JOIN hourly x ON x.country = h.country AND x.hour_start = h.hour_start
), rises AS (
  SELECT *, coalesce(purchases > lag(purchases) OVER (PARTITION BY country ORDER BY hour_start), false) AS rise
  FROM filled
), islands AS (
  SELECT *, sum(CASE WHEN rise THEN 0 ELSE 1 END) OVER (PARTITION BY country ORDER BY hour_start
                                                        ROWS UNBOUNDED PRECEDING) AS island
  FROM rises
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY country, island ORDER BY hour_start) - 1 AS run_hours
  FROM islands
)
SELECT country, hour_start, CAST(purchases AS BIGINT) AS purchases, CAST(run_hours AS INTEGER) AS run_hours
FROM runs WHERE run_hours >= 2""")
