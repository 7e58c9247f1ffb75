"""Data-quality metrics of the event topic: field conformance, partition health, lateness.

All three are single-pass aggregations with map-side combining; none of them
groups by a key that a hot customer or product could skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import json_fields as J
from vitrine.functions.times import HOUR_SECONDS, floor_time, parse_iso_utc
from vitrine.operators.decode import ACTIVITY_FIELDS, SHOP_FIELDS

FIELDS_BY_SHAPE = {"shop": SHOP_FIELDS, "activity": ACTIVITY_FIELDS}
LATE_AFTER_SECONDS = 60


def _valid(doc: Column, name: str, declared: str) -> Column:
    t = J.kind(doc, name)
    if declared == "string":
        return t == "STRING"
    if declared == "integer":
        return t.isin(*J.INTEGER_TYPES)
    if declared == "number":
        return J.is_number_type(t)
    if declared == "time":
        return (t == "STRING") & parse_iso_utc(F.variant_get(doc, J.path(name), "string")).isNotNull()
    if declared == "history":
        entries = F.try_variant_get(doc, J.path(name), "array<variant>")
        return t.startswith("ARRAY") & F.forall(
            entries, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT")
                                          & (J.kind(e, "product_code") == "STRING"), F.lit(False)))
    raise ValueError(declared)


def schema_conformance(decoded: DataFrame) -> DataFrame:
    """Per shape and declared field: records, missing, nulls, mistyped and valid counts.

    A ``_extra`` row per shape counts records holding keys outside the declared set.
    """
    doc = F.col("doc")
    all_fields = {**SHOP_FIELDS, **ACTIVITY_FIELDS}
    aggs = [F.count(F.lit(1)).alias("records")]
    for name, declared in all_fields.items():
        t = J.kind(doc, name)
        aggs += [F.count_if(t.isNull()).alias(f"{name}__missing"),
                 F.count_if(t == "VOID").alias(f"{name}__nulls"),
                 F.count_if(_valid(doc, name, declared)).alias(f"{name}__valid")]
    keys = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
    for shape, fields in FIELDS_BY_SHAPE.items():
        declared_keys = F.array(*[F.lit(k) for k in fields])
        aggs.append(F.count_if((F.col("shape") == shape)
                               & (F.size(F.array_except(keys, declared_keys)) > 0))
                    .alias(f"{shape}__extra"))
    per_shape = decoded.groupBy("shape").agg(*aggs)
    rows = []
    for shape, fields in FIELDS_BY_SHAPE.items():
        for name in fields:
            missing, nulls, valid = (F.col(f"{name}__{s}") for s in ("missing", "nulls", "valid"))
            rows.append(F.when(F.col("shape") == shape, F.struct(
                F.lit(name).alias("field"), missing.alias("missing"), nulls.alias("nulls"),
                (F.col("records") - missing - nulls - valid).alias("mistyped"))))
        rows.append(F.when(F.col("shape") == shape, F.struct(
            F.lit("_extra").alias("field"), F.lit(0).cast("bigint").alias("missing"),
            F.lit(0).cast("bigint").alias("nulls"), F.col(f"{shape}__extra").alias("mistyped"))))
    exploded = per_shape.select("shape", "records", F.explode(F.array(*rows)).alias("r")).where(
        F.col("r").isNotNull())
    return exploded.select(
        "shape", F.col("r.field").alias("field"), "records", F.col("r.missing").alias("missing"),
        F.col("r.nulls").alias("nulls"), F.col("r.mistyped").alias("mistyped"),
        (F.col("records") - F.col("r.missing") - F.col("r.nulls") - F.col("r.mistyped")).alias("valid"))


def topic_health(all_records: DataFrame) -> DataFrame:
    """Per topic partition: received, accepted, rejected, null keys, arrival span, last offset."""
    return all_records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("key_text").isNull()).alias("null_keys"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
        F.max("offset").alias("last_offset"))


def late_arrivals(decoded: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event hour: events with a parsed time, how many arrived late, and the largest delay."""
    timed = decoded.where(F.col("event_ts_parsed").isNotNull())
    delay = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    agg = (timed.withColumn("hour_start", floor_time(F.col("event_ts"), HOUR_SECONDS))
           .groupBy("hour_start")
           .agg(F.count(F.lit(1)).alias("events"),
                F.count_if(delay > late_after_seconds * 1_000_000).alias("late_events"),
                (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds")))
    return agg.withColumn("late_share", F.col("late_events") / F.col("events"))


def _conformance_sql() -> str:
    parts = []
    for shape, fields in FIELDS_BY_SHAPE.items():
        for name, declared in fields.items():
            jt = f"json_type(doc, '$.\"{name}\"')"
            if declared == "string":
                valid = f"{jt} = 'VARCHAR'"
            elif declared == "integer":
                valid = f"{jt} IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(doc, '$.\"{name}\"') AS BIGINT) IS NOT NULL"
            elif declared == "number":
                valid = f"{jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
            elif declared == "time":
                valid = (f"{jt} = 'VARCHAR' AND event_ts_ok")
            else:
                valid = (f"{jt} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                         f"CAST(json_extract(doc, '$.\"{name}\"') AS JSON[]), "
                         f"lambda e: coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.product_code') = 'VARCHAR', false))), true)")
            parts.append(f"""SELECT '{shape}' AS shape, '{name}' AS field, count(*) AS records,
  count(*) FILTER (WHERE {jt} IS NULL) AS missing, count(*) FILTER (WHERE {jt} = 'NULL') AS nulls,
  count(*) FILTER (WHERE {valid}) AS valid FROM d WHERE shape = '{shape}'""")
        declared_list = ", ".join(f"'{k}'" for k in fields)
        parts.append(f"""SELECT '{shape}', '_extra', count(*), 0, 0,
  count(*) - count(*) FILTER (WHERE len(list_filter(json_keys(doc), lambda k: k NOT IN ({declared_list}))) > 0)
  FROM d WHERE shape = '{shape}'""")
    return " UNION ALL ".join(parts)


def schema_conformance_sql(decoded_ctes: str) -> str:
    return ("WITH " + decoded_ctes + """, d AS (
  SELECT *, (event_time IS NOT NULL AND regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?')
             AND try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\\d{2}:\\d{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) IS NOT NULL) AS event_ts_ok
  FROM decoded
), c AS (""" + _conformance_sql() + """)
SELECT shape, field, records, missing, nulls, records - missing - nulls - valid AS mistyped, valid FROM c
WHERE records > 0""")


def topic_health_sql(decoded_ctes: str) -> str:
    return "WITH " + decoded_ctes + """, k AS (
  SELECT topic, "partition", "offset", key IS NULL AS null_key FROM topic_messages
)
SELECT a.topic, a."partition", count(*) AS records,
       count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE k.null_key) AS null_keys,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, max(a."offset") AS last_offset
FROM decoded_all a JOIN k USING (topic, "partition", "offset")
GROUP BY a.topic, a."partition\""""


def late_arrival_sql(decoded_ctes: str) -> str:
    return "WITH " + decoded_ctes + """, t AS (
  SELECT *, make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 3600000000) AS hour_start,
         epoch_us(arrival_ts) - epoch_us(event_ts) AS delay
  FROM decoded
  WHERE event_time IS NOT NULL
    AND regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?')
    AND try_cast(CASE WHEN regexp_matches(event_time, '(Z|[+-]\\d{2}:\\d{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) IS NOT NULL
)
SELECT hour_start, count(*) AS events, count(*) FILTER (WHERE delay > 60000000) AS late_events,
       max(delay) / 1000000.0 AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 60000000) / count(*) AS late_share
FROM t GROUP BY hour_start"""
