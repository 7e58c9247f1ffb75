"""Vectors of product descriptions: words hashed to counts, then their 32 main directions.

Products described in similar words get vectors that point the same way. The covariance
that the driver decomposes has a fixed size, whatever the number of products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, PCA, ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 32
WORD_BUCKETS = 1024
SMALL = 1e-6  # entries of unit vectors below this are rounding errors
WORD = r"[\p{L}\p{N}]+"


def description_vectors(products: DataFrame) -> DataFrame:
    """``id`` and ``embedding`` of each product; all zero for a description without words."""
    words = products.select(F.col("productCode").alias("id"), F.regexp_extract_all(
        F.lower(F.coalesce("productDescription", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS, binary=True).transform(words)
    rarity = IDF(inputCol="counts", outputCol="rarity").fit(counted).idf.toArray()
    model = Pipeline(stages=[
        # One more than its rarity, so that a word of every description still weighs something.
        ElementwiseProduct(inputCol="counts", outputCol="weighted", scalingVec=Vectors.dense(rarity + 1)),
        Normalizer(inputCol="weighted", outputCol="unit"),
        PCA(inputCol="unit", outputCol="main", k=DIMENSIONS),
    ]).fit(counted)
    vectors = model.transform(counted).select("id", vector_to_array("main", "float32").alias("main"),
                                              vector_to_array("unit", "float32").alias("unit"))
    # Among few or equal descriptions, one may lie across all main directions. Its word weights
    # are all positive, so their sums over every 32nd bucket aren't zero.
    sums = F.transform(F.sequence(F.lit(0), F.lit(DIMENSIONS - 1)), lambda i: F.aggregate(
        F.filter("unit", lambda _, place: place % DIMENSIONS == i), F.lit(0.0), lambda total, x: total + x).cast("float"))
    flat = F.forall("main", lambda x: F.abs(x) < SMALL)
    return vectors.select("id", F.when(flat, sums).otherwise(F.col("main")).alias("embedding"))
