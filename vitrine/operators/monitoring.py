"""Reports over enriched events: text summaries, daily drift, multi-seed picks, catalog misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.vectors import is_zero_vector
from vitrine.operators import neighbours as N
from vitrine.operators.enrichment import valid_codes


def _listed(items: Column, scored: bool = False) -> Column:
    """``1) first; 2) second``, with ``scored`` each followed by its score where it has one."""
    def entry(item: Column, place: Column) -> Column:
        score = F.format_number(item["score"], 3) if scored else F.lit(None).cast("string")
        return F.concat_ws(" ", F.concat(place + 1, F.lit(")")),
                           F.coalesce(item["product_name"], item["product_code"]), score)
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, entry), "; ")).otherwise("none")


def recommendation_summary(enriched: DataFrame) -> DataFrame:
    """What each enriched event led to, in three short lines for a person who checks the results.

    ``browsed`` lists the visitor's history, ``suggested`` the items for the visitor and
    ``close to <product>`` those like the chosen one; suggestions carry their scores.
    """
    chosen = F.col("similar_items.selected_product")
    text = F.concat_ws(
        "\n", F.concat(F.lit("browsed: "), _listed(F.col("browse_history_enriched"))),
        F.concat(F.lit("suggested: "), _listed(F.col("recommended_items"), scored=True)),
        F.concat(F.lit("close to "), F.coalesce(chosen["product_name"], chosen["product_code"]), F.lit(": "),
                 _listed(F.col("similar_items.items"), scored=True)))
    return enriched.select("partition", "offset", "event_id", "object_key", text.alias("summary"))


def recommendation_drift(visits: DataFrame, top: DataFrame) -> DataFrame:
    """Per UTC day: volume, mean rank-1 score, distinct items and total-variation distance
    of the recommended-item mix from the previous calendar day.

    ``visits`` has the number of ``events`` per ``day`` and ``user_embedding_id``, ``top`` the
    ranked items of those users (``qid``, ``rank``, ``iid``, ``score``).
    """
    shown = visits.join(top.withColumnRenamed("qid", "user_embedding_id"), "user_embedding_id")
    first = shown.where("rank = 1").groupBy("day").agg(
        (F.sum(F.col("score") * F.col("events")) / F.sum("events")).alias("mean_top_score"))
    per_day = visits.groupBy("day").agg(F.sum("events").alias("events")).join(first, "day", "left")
    slots = shown.groupBy("day", F.col("iid").alias("code")).agg(F.sum("events").alias("n"))
    shares = slots.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))
    distinct_items = slots.groupBy("day").agg(F.count(F.lit(1)).alias("distinct_items"))
    prev = shares.select(F.date_add("day", 1).alias("day"), "code", F.col("share").alias("prev_share"))
    diff = (shares.select("day", "code", "share").join(prev, ["day", "code"], "full_outer")
            .groupBy("day").agg((F.sum(F.abs(F.coalesce("share", F.lit(0.0))
                                             - F.coalesce("prev_share", F.lit(0.0)))) / 2).alias("tv")))
    prev_days = per_day.select(F.date_add("day", 1).alias("day"), F.lit(True).alias("has_prev"))
    return (per_day.join(distinct_items, "day", "left").join(diff, "day", "left")
            .join(prev_days, "day", "left")
            .select("day", "events", "mean_top_score",
                    F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
                    F.when(F.col("has_prev"), F.col("tv")).alias("tv_distance")))


def multi_seed_recommendations(enriched_codes: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` items per event by smallest distance to any of its browsed items.

    ``enriched_codes`` has ``partition``, ``offset`` and ``codes`` (the valid
    history codes). Each distinct seed item's ``k + S - 1`` nearest other items
    are computed once, where ``S`` is the most seeds any event has; that many
    always contains the event's top ``k`` once its other seeds are removed.
    """
    N.check_k(k)
    vec = items.where(~is_zero_vector(F.col("embedding"))).select("id", "embedding")
    seeds = (enriched_codes.select("partition", "offset", F.explode(F.array_distinct("codes")).alias("id"))
             .join(vec.select("id"), "id"))
    max_seeds = seeds.groupBy("partition", "offset").count().agg(F.max("count")).first()[0] or 1
    depth = k + max_seeds - 1
    distinct = seeds.select(F.col("id").alias("qid")).distinct().join(
        vec.select(F.col("id").alias("qid"), F.col("embedding").alias("vec")), "qid")
    lists = N.nearest_any(distinct, vec.select(F.col("id").alias("iid"), F.col("embedding").alias("vec")),
                          depth, exclude_same_id=True)
    cand = (seeds.join(lists.withColumnRenamed("qid", "id"), "id")
            .join(seeds.select("partition", "offset", F.col("id").alias("iid"), F.lit(1).alias("_seed")),
                  ["partition", "offset", "iid"], "left")
            .where(F.col("_seed").isNull())
            .groupBy("partition", "offset", "iid").agg(F.min("distance").alias("distance")))
    order = Window.partitionBy("partition", "offset").orderBy("distance", "iid")
    return (cand.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("partition", "offset", F.col("rank").cast("int").alias("rank"),
                    F.col("iid").alias("item_id"), "distance",
                    (F.lit(1.0) / (F.lit(1.0) + F.col("distance"))).alias("score")))


def catalog_misses(accepted: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Codes seen in shop events, browse histories or vector ids that no product has."""
    shop = F.when(F.col("shape") == "shop", valid_codes(F.array("product_code")))
    # Both lists of an event together, so that the topic is decoded once.
    lists = [F.struct(F.lit(source).alias("source"), codes.alias("codes"))
             for source, codes in (("shop_event", shop), ("browse_history", valid_codes(F.col("history_codes"))))]
    events = accepted.select(F.inline(F.array(*lists))).select("source", F.explode("codes").alias("code"))
    vec = items.select(F.lit("item_vector").alias("source"), F.col("id").alias("code"))
    seen = (events.unionByName(vec)
            .groupBy("source", "code").agg(F.count(F.lit(1)).alias("occurrences")))
    codes = products.select(F.col("productCode").alias("code"))
    return seen.join(codes, "code", "left_anti").select("source", "code", "occurrences")


def _top_items_sql(k: int) -> str:
    from vitrine.operators.neighbours import _NORMED, _USER_NORMED, distance_sql
    return _NORMED + _USER_NORMED + f""", upairs AS (
  SELECT u.id AS user_id, i.id AS item_id, {distance_sql('u', 'i')} AS distance
  FROM unz u, inz i WHERE u.id IN (SELECT user_embedding_id FROM usable)
), utop AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, item_id) AS rk FROM upairs
  QUALIFY rk <= {k}
)"""


def drift_sql(enrichment_ctes: str, k: int = 5) -> str:
    return "WITH " + enrichment_ctes + _top_items_sql(k) + """, ev AS (
  SELECT "partition", "offset", CAST(event_ts AS DATE) AS day, user_embedding_id FROM usable
), slots AS (
  SELECT ev.day, t.item_id, t.rk, 1 / (1 + t.distance) AS score
  FROM ev JOIN utop t ON t.user_id = ev.user_embedding_id
), per_day AS (
  SELECT ev.day, count(*) AS events,
         avg((SELECT 1 / (1 + t.distance) FROM utop t WHERE t.user_id = ev.user_embedding_id AND t.rk = 1)) AS mean_top_score
  FROM ev GROUP BY ev.day
), counts AS (
  SELECT day, item_id, count(*) AS n FROM slots GROUP BY day, item_id
), shares AS (
  SELECT day, item_id, n / sum(n) OVER (PARTITION BY day) AS share FROM counts
), tv AS (
  SELECT coalesce(a.day, b.day + 1) AS day,
         sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS tv
  FROM shares a FULL OUTER JOIN shares b ON b.day + 1 = a.day AND a.item_id = b.item_id
  GROUP BY 1
)
SELECT p.day, p.events, p.mean_top_score,
       (SELECT count(DISTINCT item_id) FROM slots s WHERE s.day = p.day) AS distinct_items,
       CASE WHEN EXISTS (SELECT 1 FROM per_day q WHERE q.day = p.day - 1) THEN tv.tv END AS tv_distance
FROM per_day p LEFT JOIN tv ON tv.day = p.day"""


def multi_seed_sql(enrichment_ctes: str, k: int = 5) -> str:
    from vitrine.operators.neighbours import _NORMED, distance_sql
    return "WITH " + enrichment_ctes + _NORMED + f""", seeds AS (
  SELECT DISTINCT u."partition", u."offset", c.code
  FROM usable u, unnest(u.codes) AS c(code) WHERE c.code IN (SELECT id FROM inz)
), cand AS (
  SELECT s."partition", s."offset", i.id AS item_id, min({distance_sql('v', 'i')}) AS distance
  FROM seeds s JOIN inz v ON v.id = s.code JOIN inz i ON true
  WHERE NOT EXISTS (SELECT 1 FROM usable u2, unnest(u2.codes) AS c2(code)
                    WHERE u2."partition" = s."partition" AND u2."offset" = s."offset" AND c2.code = i.id)
  GROUP BY 1, 2, 3
)
SELECT "partition", "offset", CAST(row_number() OVER (PARTITION BY "partition", "offset" ORDER BY distance, item_id) AS INTEGER) AS rank,
       item_id, distance, 1 / (1 + distance) AS score
FROM cand QUALIFY rank <= {k}"""


def catalog_miss_sql(decoded_ctes: str, vectors_ctes: str) -> str:
    from vitrine.operators.enrichment import enrichment_ctes
    return "WITH " + enrichment_ctes(decoded_ctes, vectors_ctes) + """, seen AS (
  SELECT 'shop_event' AS source, product_code AS code FROM decoded
  WHERE shape = 'shop' AND product_code IS NOT NULL AND product_code <> ''
  UNION ALL SELECT 'browse_history', c.code FROM staged s, unnest(s.codes) AS c(code)
  WHERE s.reject_reason IS NULL
  UNION ALL SELECT 'item_vector', id FROM item_vectors
)
SELECT source, code, count(*) AS occurrences FROM seen
WHERE code NOT IN (SELECT productCode FROM shop_products) GROUP BY source, code"""
