"""Embedding refresh: validate CSV lines, keep the last vector per id, publish the table.

The refresh is a full replacement: the new table holds exactly the ids with a
valid line in the input, so ids absent from the files disappear. "Last" is
the highest ``(source_file, line_number)``; ``max_by`` picks it in one hash
aggregation with map-side combining, so repeated lines and repeated ids cost
no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.vectors import DIM, parse_vector_text, vector_text

ITEM_COLUMNS = ["id", "embedding", "source_file", "line_number"]


def _user_id(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("bigint"))


def validate_item_rows(rows: DataFrame, dim: int = DIM) -> DataFrame:
    """Every input row with its parsed vector and a ``reject_reason`` (null when valid)."""
    vec = parse_vector_text(F.col("embedding"), dim)
    return rows.select(
        "source_file", "line_number", F.col("id").alias("raw_id"), F.col("id"), "embedding",
        vec.alias("vector"),
    ).withColumn("reject_reason", F.when(F.col("raw_id").isNull(), "null_id")
                 .when(F.col("raw_id") == "", "empty_id")
                 .when(F.col("vector").isNull(), "bad_vector"))


def validate_user_rows(rows: DataFrame, dim: int = DIM) -> DataFrame:
    vec = parse_vector_text(F.col("embedding"), dim)
    return rows.select(
        "source_file", "line_number", F.col("id").alias("raw_id"), _user_id(F.col("id")).alias("id"),
        "embedding", vec.alias("vector"),
    ).withColumn("reject_reason", F.when(F.col("raw_id").isNull(), "null_id")
                 .when(F.col("id").isNull(), "bad_id")
                 .when(F.col("vector").isNull(), "bad_vector"))


def last_vector_per_id(validated: DataFrame) -> DataFrame:
    """One row per id: the valid row with the highest ``(source_file, line_number)``."""
    valid = validated.where(F.col("reject_reason").isNull())
    order = F.struct("source_file", "line_number")
    win = valid.groupBy("id").agg(
        F.max_by(F.struct(F.col("vector").alias("embedding"), "source_file", "line_number"),
                 order).alias("w"))
    return win.select("id", "w.embedding", "w.source_file", "w.line_number")


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid rows with their reason, as they came in."""
    return validated.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_number", F.col("raw_id").alias("id"), "embedding", "reject_reason")


def item_vectors(rows: DataFrame, dim: int = DIM) -> DataFrame:
    return last_vector_per_id(validate_item_rows(rows, dim))


def user_vectors(rows: DataFrame, dim: int = DIM) -> DataFrame:
    return last_vector_per_id(validate_user_rows(rows, dim))


def vector_coverage(products: DataFrame, customers: DataFrame, items: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Keys on one side without a match on the other, for products and customers."""
    codes = products.select(F.col("productCode").alias("id")).distinct()
    item_ids = items.select("id")
    numbers = customers.select(F.col("customerNumber").alias("id")).distinct()
    user_ids = users.select("id")

    def side(left: DataFrame, right: DataFrame, kind: str) -> DataFrame:
        return left.join(right, "id", "left_anti").select(
            F.lit(kind).alias("kind"), F.col("id").cast("string").alias("id"))

    return (side(codes, item_ids, "product_without_vector")
            .unionByName(side(item_ids, codes, "vector_without_product"))
            .unionByName(side(numbers, user_ids, "customer_without_vector"))
            .unionByName(side(user_ids, numbers, "vector_without_customer")))


def vector_csv_lines(items: DataFrame) -> DataFrame:
    """Id and embedding text in the loader's format."""
    return items.select("id", vector_text(F.col("embedding")).alias("embedding"))


_NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _validated_sql(table: str, id_expr: str, id_ok: str) -> str:
    return rf"""
v AS (
  SELECT source_file, line_number, {id_expr} AS id, {id_ok} AS id_ok,
         CASE WHEN regexp_full_match(embedding, '\s*\[{_NUM}(,{_NUM}){{31}}\]\s*')
              THEN list_transform(string_split(regexp_replace(embedding, '[\[\]\s]', '', 'g'), ','),
                                  lambda x: CAST(x AS FLOAT)) END AS vec
  FROM {table}
), ok AS (
  SELECT * FROM v WHERE id_ok AND vec IS NOT NULL
    AND list_bool_and(list_transform(vec, lambda x: NOT isinf(x) AND NOT isnan(x)))
), last AS (
  SELECT id, arg_max(vec, struct_pack(sf := source_file, ln := line_number)) AS embedding,
         max(struct_pack(sf := source_file, ln := line_number)) AS pos
  FROM ok GROUP BY id
)"""


ITEM_VECTORS_CTE = _validated_sql("item_vector_rows", "id", "id IS NOT NULL AND id <> ''").replace(
    "last AS", "item_vectors AS")
USER_VECTORS_CTE = _validated_sql(
    "user_vector_rows", r"TRY_CAST(CASE WHEN regexp_full_match(trim(id, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?\d+') THEN trim(id, ' ' || chr(9) || chr(10) || chr(13)) END AS BIGINT)",
    r"TRY_CAST(CASE WHEN regexp_full_match(trim(id, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?\d+') THEN trim(id, ' ' || chr(9) || chr(10) || chr(13)) END AS BIGINT) IS NOT NULL",
).replace("v AS (", "uv AS (").replace("FROM v WHERE", "FROM uv WHERE").replace(
    "ok AS (", "uok AS (").replace("FROM ok GROUP", "FROM uok GROUP").replace("last AS", "user_vectors AS")

ITEM_VECTOR_REFRESH_SQL = "WITH " + ITEM_VECTORS_CTE + """
SELECT id, embedding, pos.sf AS source_file, pos.ln AS line_number FROM item_vectors"""

USER_VECTOR_REFRESH_SQL = "WITH " + USER_VECTORS_CTE + """
SELECT id, embedding, pos.sf AS source_file, pos.ln AS line_number FROM user_vectors"""

VECTOR_COVERAGE_SQL = "WITH " + ITEM_VECTORS_CTE + ", " + USER_VECTORS_CTE + """
SELECT DISTINCT 'product_without_vector' AS kind, productCode AS id FROM shop_products
  WHERE productCode NOT IN (SELECT id FROM item_vectors)
UNION ALL SELECT 'vector_without_product', id FROM item_vectors
  WHERE id NOT IN (SELECT productCode FROM shop_products)
UNION ALL SELECT DISTINCT 'customer_without_vector', CAST(customerNumber AS VARCHAR) FROM shop_customers
  WHERE customerNumber NOT IN (SELECT id FROM user_vectors)
UNION ALL SELECT 'vector_without_customer', CAST(id AS VARCHAR) FROM user_vectors
  WHERE id NOT IN (SELECT customerNumber FROM shop_customers)"""
