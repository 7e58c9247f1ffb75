"""Course-exercise style reports, set on the shop's own tables.

- Votes: a rating of 4 or 5 is a vote for the product; per product line the
  vote totals, each product's share of its line and the line's winner.
- Trips: a shipped order is a trip from the shop to the customer's country;
  after cleaning (shipped, not cancelled, shipping not before ordering), the
  trips, items carried and mean trip duration per route.
- Reviews: a rating is a review whose sentiment follows from its value
  (1-2 negative, 3 neutral, 4-5 positive) and whose topic is the product line;
  per topic the review counts, the sentiment breakdown and the topic's rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.training import rating_value


def vote_shares(ratings: DataFrame, products: DataFrame) -> DataFrame:
    votes = (ratings.where(rating_value(F.col("productRating")) >= 4)
             .join(products.select("productCode", "productLine"), "productCode")
             .groupBy("productLine", "productCode").agg(F.count(F.lit(1)).alias("votes")))
    line = Window.partitionBy("productLine")
    ranked = Window.partitionBy("productLine").orderBy(F.col("votes").desc(), F.col("productCode"))
    return votes.select(
        "productLine", "productCode", "votes",
        F.sum("votes").over(line).alias("line_votes"),
        (F.col("votes") / F.sum("votes").over(line)).alias("share"),
        (F.row_number().over(ranked) == 1).alias("winner"))


def trip_routes(headers: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    trips = headers.where(F.col("shippedDate").isNotNull() & (F.col("status") != "Cancelled")
                          & (F.col("shippedDate") >= F.col("orderDate")))
    items = lines.groupBy("orderNumber").agg(F.sum("quantityOrdered").cast("bigint").alias("items"))
    routes = (trips.join(items, "orderNumber")
              .join(customers.select("customerNumber", F.col("country").alias("route")), "customerNumber"))
    return routes.groupBy("route").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("items").alias("items"),
        F.avg(F.datediff("shippedDate", "orderDate").cast("double")).alias("mean_days"))


def review_labels(ratings: DataFrame, products: DataFrame) -> DataFrame:
    value = rating_value(F.col("productRating"))
    sentiment = (F.when(value.between(1, 2), "negative").when(value == 3, "neutral")
                 .when(value.between(4, 5), "positive"))
    reviews = (ratings.withColumn("sentiment", sentiment).where(F.col("sentiment").isNotNull())
               .join(products.select("productCode", F.col("productLine").alias("topic")), "productCode"))
    per_topic = reviews.groupBy("topic").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))
    order = Window.orderBy(F.col("reviews").desc(), F.col("topic"))
    return per_topic.select(
        "topic", "reviews", "positive", "neutral", "negative",
        (F.col("positive") / F.col("reviews")).alias("positive_share"),
        F.row_number().over(order).cast("int").alias("topic_rank"))


VOTE_SHARES_SQL = r"""
WITH votes AS (
  SELECT p.productLine, r.productCode, count(*) AS votes
  FROM product_ratings r JOIN shop_products p ON p.productCode = r.productCode
  WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(r.productRating, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) >= 4
    AND regexp_full_match(regexp_replace(r.productRating, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  GROUP BY 1, 2
)
SELECT productLine, productCode, votes, sum(votes) OVER (PARTITION BY productLine) AS line_votes,
       votes / sum(votes) OVER (PARTITION BY productLine) AS share,
       row_number() OVER (PARTITION BY productLine ORDER BY votes DESC, productCode) = 1 AS winner
FROM votes"""

TRIP_ROUTES_SQL = """
WITH items AS (SELECT orderNumber, CAST(sum(quantityOrdered) AS BIGINT) AS items FROM order_lines GROUP BY 1)
SELECT c.country AS route, count(*) AS trips, sum(i.items) AS items,
       avg(CAST(date_diff('day', h.orderDate, h.shippedDate) AS DOUBLE)) AS mean_days
FROM order_headers h JOIN items i ON i.orderNumber = h.orderNumber
JOIN shop_customers c ON c.customerNumber = h.customerNumber
WHERE h.shippedDate IS NOT NULL AND h.status <> 'Cancelled' AND h.shippedDate >= h.orderDate
GROUP BY c.country"""
