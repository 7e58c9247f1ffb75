"""Model inputs: customer feature encoding and learned customer/product vectors.

Country positions come from a count per distinct country text (one row per
country, so bounded by the number of countries), numbered in parallel. The
credit-limit mean and standard deviation are scalar subqueries. Vectors are
learned with MLlib's alternating least squares; its integer user and item
ids are dense positions numbered in parallel, never collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.vectors import vector_text
from vitrine.operators.ordinal import with_positions
from vitrine.operators.training import rating_value

RANK = 32


def customer_features(customers: DataFrame) -> DataFrame:
    """Country as an index and a one-hot vector, and the standardised credit limit."""
    counts = customers.groupBy("country").agg(F.count(F.lit(1)).alias("n")).withColumn("neg", -F.col("n"))
    positions = with_positions(counts, ["neg", "country"], "country_index")
    n_countries = counts.select(F.count(F.lit(1))).scalar()
    limit = F.col("creditLimit").cast("double")
    stats = customers.select(limit.alias("x")).where(F.col("x").isNotNull())
    mean = stats.select(F.avg("x")).scalar()
    std = stats.select(F.stddev_samp("x")).scalar()
    scaled = F.when(limit.isNull(), F.lit(None).cast("double")).when(
        F.coalesce(std, F.lit(0.0)) == 0, F.lit(0.0)).otherwise((limit - mean) / std)
    # Customers without a country share a position like those of any country.
    places = positions.select(F.col("country").alias("counted_country"), "country_index")
    joined = customers.join(places, F.col("country").eqNullSafe(F.col("counted_country"))).select(
        "customerNumber", F.col("country_index").cast("int").alias("country_index"),
        n_countries.alias("n_countries"), scaled.alias("credit_limit_scaled"))
    return joined.select(
        "customerNumber", "country_index",
        F.transform(F.sequence(F.lit(0), F.col("n_countries").cast("int") - 1),
                    lambda i: F.when(i == F.col("country_index"), 1.0).otherwise(0.0)).alias("country_onehot"),
        "credit_limit_scaled")


def kept_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings read as in the training set, keeping values 1 to 5."""
    r = ratings.select("customerNumber", "productCode",
                       rating_value(F.col("productRating")).alias("rating"))
    return r.where(F.col("rating").between(1, 5))


def learn_vectors(ratings: DataFrame, rank: int = RANK, max_iter: int = 15, reg: float = 0.05,
                  seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """``(vectors, kept)``: one ``kind, id, embedding`` row per rated customer and product."""
    kept = kept_ratings(ratings).checkpoint(eager=True)
    users = with_positions(kept.select("customerNumber").distinct(), ["customerNumber"], "u")
    items = with_positions(kept.select("productCode").distinct(), ["productCode"], "i")
    train = (kept.join(users, "customerNumber").join(items, "productCode")
             .select(F.col("u").cast("int").alias("u"), F.col("i").cast("int").alias("i"),
                     F.col("rating").cast("float").alias("rating")))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i",
                ratingCol="rating", seed=seed, nonnegative=False).fit(train)
    user_rows = model.userFactors.join(users, F.col("id") == F.col("u")).select(
        F.lit("user").alias("kind"), F.col("customerNumber").cast("string").alias("id"),
        F.col("features").cast("array<float>").alias("embedding"))
    item_rows = model.itemFactors.join(items, F.col("id") == F.col("i")).select(
        F.lit("item").alias("kind"), F.col("productCode").alias("id"),
        F.col("features").cast("array<float>").alias("embedding"))
    return user_rows.unionByName(item_rows), kept


def prediction_error(vectors: DataFrame, kept: DataFrame) -> DataFrame:
    """RMSE of dot-product predictions and of the mean-rating baseline over ``kept``."""
    u = vectors.where(F.col("kind") == "user").select(F.col("id").alias("customerNumber"),
                                                       F.col("embedding").alias("uv"))
    i = vectors.where(F.col("kind") == "item").select(F.col("id").alias("productCode"),
                                                       F.col("embedding").alias("iv"))
    mean = kept.select(F.avg("rating")).scalar()
    pred = F.aggregate(F.zip_with("uv", "iv", lambda a, b: a.cast("double") * b), F.lit(0.0),
                       lambda s, x: s + x)
    rows = kept.withColumn("customerNumber", F.col("customerNumber").cast("string")).join(
        u, "customerNumber").join(i, "productCode")
    return rows.agg(F.sqrt(F.avg((pred - F.col("rating")) ** 2)).alias("rmse"),
                    F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("baseline_rmse"))


def vector_csv(vectors: DataFrame) -> DataFrame:
    return vectors.select("kind", "id", vector_text(F.col("embedding")).alias("embedding"))


CUSTOMER_FEATURES_SQL = """
WITH counts AS (
  SELECT country, count(*) AS n FROM shop_customers GROUP BY country
), pos AS (
  SELECT country, CAST(row_number() OVER (ORDER BY n DESC, country NULLS FIRST) - 1 AS INTEGER) AS idx FROM counts
), stats AS (
  SELECT avg(CAST(creditLimit AS DOUBLE)) AS m, stddev_samp(CAST(creditLimit AS DOUBLE)) AS s
  FROM shop_customers WHERE creditLimit IS NOT NULL
)
SELECT c.customerNumber, p.idx AS country_index,
       list_transform(range((SELECT count(*) FROM counts)), lambda i: CASE WHEN i = p.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS country_onehot,
       CASE WHEN c.creditLimit IS NULL THEN NULL
            WHEN coalesce(stats.s, 0) = 0 THEN 0.0
            ELSE (CAST(c.creditLimit AS DOUBLE) - stats.m) / stats.s END AS credit_limit_scaled
FROM shop_customers c JOIN pos p ON p.country IS NOT DISTINCT FROM c.country, stats"""
