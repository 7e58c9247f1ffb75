"""Decode raw topic records into typed events and rejects.

One superset schema serves both event shapes that share the topic: flat shop
events (one ``product_code``) and activity events (a customer profile and a
``browse_history``). A record is accepted when its value is valid UTF-8 and
one JSON object; anything else is kept as a reject with a reason, so that
accepted plus rejected records always add up to the input.

Works the same on a batch table and on a stream: it is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import json_fields as J
from vitrine.functions.times import parse_iso_utc

# Declared fields per shape and their JSON types; anything else is "extra".
SHOP_FIELDS = {
    "event_id": "string", "event_type": "string", "product_code": "string",
    "customer_id": "integer", "event_time": "time",
}
ACTIVITY_FIELDS = {
    "event_id": "string", "event_type": "string", "city": "string", "country": "string",
    "event_time": "time", "customer_number": "integer", "credit_limit": "number",
    "browse_history": "history",
}

# Output of message_decode, in order.
DECODED_COLUMNS = [
    "topic", "partition", "offset", "arrival_ts", "shape", "event_id", "event_type",
    "customer_id", "product_code", "event_time", "event_ts",
]

HISTORY_CODES = T.ArrayType(T.StringType())


# Fields read as text in one pass, and further ones that are read by their JSON type.
TEXT_FIELDS = ("event_id", "event_type", "product_code", "event_time", "city", "country", "customer_id",
               "customer_number")
TYPED_FIELDS = ("credit_limit", "creditlimit", "browse_history")


def _history_codes(history: Column) -> Column:
    """``browse_history`` entries' ``product_code`` when it is a string, else null per entry.

    Null when the history is missing, JSON null or not an array.
    """
    entries = F.try_variant_get(history, "$", "array<variant>")
    return F.transform(entries, lambda e: J.string_field(e, "product_code"))


def _once(value: Column) -> Column:
    """``value``, which filters read as it is instead of computing it themselves.

    Filters move below the projections they follow and take the expressions along, so a
    condition on parsed fields would parse each record many times. They stay above a
    projection that is non-deterministic, as ``spark_partition_id()`` is.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def _is_one_value(text: Column, wrapped: Column) -> Column:
    """Whether ``text`` holds one JSON value at most, with nothing after it.

    The parser ignores what follows a complete value, so ``wrapped`` is the text parsed inside
    brackets, which it must leave whole. Only a text that could close them itself is parsed
    again, inside braces.
    """
    closes = text.rlike(r"\}\s*\]") & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    several = F.variant_get(wrapped, "$[1]", "variant").isNotNull()
    return wrapped.isNotNull() & ~(several | closes)


def decode_messages(messages: DataFrame) -> DataFrame:
    """All records with a ``reject_reason`` (null when accepted) and the decoded fields.

    Extra columns beyond ``DECODED_COLUMNS``: ``key`` text, ``doc`` (the parsed
    variant), activity profile fields and ``history_codes``.

    Taking a text out of a variant costs more than parsing a short record, so the texts of all
    fields are read together and the variants only tell their types.
    """
    # Of a repeated key the last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JVM never compiles methods of over 8,000 bytes: such steps run faster without whole-stage code.
    messages.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    place = ["topic", "partition", "offset", "arrival_ts", "key_text"]
    text, wrapped = F.col("_text"), F.col("_wrapped")
    utf8 = F.is_valid_utf8(text)
    value = F.variant_get(wrapped, "$[0]", "variant")
    parsed = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("_text"),
    ).withColumn("_wrapped", _once(F.when(utf8, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))))
    is_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{")
    reason = (F.when(text.isNull(), "null_value")
              .when(~utf8, "invalid_utf8")
              .when(~_is_one_value(text, wrapped), "invalid_json")
              .when(~is_object, F.when(value.isNull(), "invalid_json").otherwise("not_object")))
    checked = parsed.select(*place, "_text", "_wrapped", _once(reason).alias("reject_reason"))
    good = F.col("reject_reason").isNull()
    types = ", ".join(f"{name}: variant" for name in TEXT_FIELDS + TYPED_FIELDS)
    texts = ", ".join(f"{name} string" for name in TEXT_FIELDS)
    read = checked.select(
        *place, "reject_reason", F.when(good, value).alias("doc"),
        _once(F.when(good, F.try_variant_get(wrapped, "$[0]", f"struct<{types}>"))).alias("_fields"),
        _once(F.when(good, F.from_json(text, texts))).alias("_texts"))

    def field(name: str) -> Column:
        return F.col("_fields")[name]

    def string(name: str) -> Column:
        return J.string_value(field(name), F.col("_texts")[name])

    def integer(name: str) -> Column:
        return J.integer_value(field(name), F.col("_texts")[name])

    decoded = read.select(
        *place, "reject_reason", "doc",
        F.when(field("customer_number").isNotNull() | field("browse_history").isNotNull(),
               "activity").otherwise("shop").alias("shape"),
        string("event_id").alias("event_id"),
        F.coalesce(string("event_type"), F.lit("unknown")).alias("event_type"),
        F.coalesce(integer("customer_id"), integer("customer_number")).alias("customer_id"),
        string("product_code").alias("product_code"),
        _once(string("event_time")).alias("event_time"),
        string("city").alias("city"),
        string("country").alias("country"),
        # ``creditlimit`` is an accepted spelling of the profile's limit.
        F.coalesce(J.number_value(field("credit_limit")), J.number_value(field("creditlimit"))).alias("credit_limit"),
        _history_codes(field("browse_history")).alias("history_codes"),
    ).withColumn("event_ts_parsed", _once(parse_iso_utc(F.col("event_time"))))
    return decoded.withColumn(
        "event_ts", F.coalesce(F.col("event_ts_parsed"), F.col("arrival_ts")))


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "arrival_ts", "reject_reason")


def message_decode(messages: DataFrame) -> DataFrame:
    """Accepted records as typed events, one row per record (retries included)."""
    return accepted(decode_messages(messages)).select(*DECODED_COLUMNS)


# Cross-check SQL (DuckDB dialect) of the decoding, as common table expressions
# ending in ``decoded``; the oracle of every query built on decoded events.
DECODED_CTES = r"""
msg AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival_ts,
         value, try(decode(value)) AS txt
  FROM topic_messages
), chk AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN txt IS NULL THEN 'invalid_utf8'
                 WHEN NOT coalesce(try(json_valid(txt)), false) THEN 'invalid_json'
                 WHEN try(json_type(txt)) <> 'OBJECT' THEN 'not_object' END AS reject_reason
  FROM msg
), typed AS (
  SELECT topic, "partition", "offset", arrival_ts, reject_reason,
         CASE WHEN reject_reason IS NULL THEN txt END AS doc
  FROM chk
), decoded_raw AS (
  SELECT *,
    CASE WHEN json_exists(doc, '$.customer_number') OR json_exists(doc, '$.browse_history')
         THEN 'activity' ELSE 'shop' END AS shape,
    CASE WHEN json_type(doc, '$.event_id') = 'VARCHAR' THEN json_extract_string(doc, '$.event_id') END AS event_id,
    coalesce(CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR'
                  THEN json_extract_string(doc, '$.event_type') END, 'unknown') AS event_type,
    coalesce(
      CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(doc, '$.customer_id') AS BIGINT)
           WHEN json_type(doc, '$.customer_id') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(doc, '$.customer_id'), '[0-9]+')
             THEN try_cast(json_extract_string(doc, '$.customer_id') AS BIGINT) END,
      CASE WHEN json_type(doc, '$.customer_number') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(doc, '$.customer_number') AS BIGINT)
           WHEN json_type(doc, '$.customer_number') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(doc, '$.customer_number'), '[0-9]+')
             THEN try_cast(json_extract_string(doc, '$.customer_number') AS BIGINT) END
    ) AS customer_id,
    CASE WHEN json_type(doc, '$.product_code') = 'VARCHAR' THEN json_extract_string(doc, '$.product_code') END AS product_code,
    CASE WHEN json_type(doc, '$.event_time') = 'VARCHAR' THEN json_extract_string(doc, '$.event_time') END AS event_time
  FROM typed
), decoded_all AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$')
                                              THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)) END,
      arrival_ts) AS event_ts
  FROM decoded_raw
), decoded AS (
  SELECT * FROM decoded_all WHERE reject_reason IS NULL
)"""

MESSAGE_DECODE_SQL = "WITH " + DECODED_CTES + """
SELECT topic, "partition", "offset", arrival_ts, shape, event_id, event_type,
       customer_id, product_code, event_time, event_ts
FROM decoded"""
