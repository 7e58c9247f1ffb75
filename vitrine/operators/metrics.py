"""Windowed activity metrics over decoded events.

Every report starts from ``minute_counts``: events per minute, type and viewed product. Counts
of different records add up, so they can be stored and extended by new records only. Longer
windows are sums of minutes, so a window's length is a multiple of 60 seconds. Rankings use
``row_number`` filtered to the top ``n``, which Spark plans as a ``WindowGroupLimit`` that
keeps only ``n`` rows per window before the shuffle. Ties between products or event types go
to the one seen first in topic order, ``(arrival_ts, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.times import add_seconds, floor_time, utc_date, utc_format

MINUTE = 60
HOUR = 3600
DAY = 86400
TOP_N = 5
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"

METRIC_COLUMNS = ["window_start", "window_end", "total_events", "product_view",
                  "add_to_cart", "purchase", "top_product", "top_5_products"]


COUNTS_SCHEMA = ("minute timestamp, event_type string, view_code string, events bigint, "
                 "first_seen struct<arrival_ts timestamp, partition int, offset bigint>")


def topic_order() -> Column:
    """Position of a record in the topic: arrival time, then partition and offset."""
    return F.struct(F.col("arrival_ts"), F.col("partition"), F.col("offset"))


def is_view() -> Column:
    """A product view that feeds the ranking: exact type and a non-empty code."""
    return ((F.col("event_type") == "product_view") & F.col("product_code").isNotNull()
            & (F.col("product_code") != ""))


def window_grid(starts: DataFrame, step_seconds: int) -> DataFrame:
    """Every window start from the smallest to the largest in ``starts.window_start``.

    Built in two levels, days then windows, so no single task generates the
    whole span.
    """
    bounds = starts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    day = DAY * 1_000_000
    step = step_seconds * 1_000_000
    lo, hi = F.unix_micros("lo"), F.unix_micros("hi")
    days = bounds.where(F.col("lo").isNotNull()).select(
        lo.alias("lo"), hi.alias("hi"),
        F.explode(F.sequence(lo - F.pmod(lo, F.lit(day)), hi, F.lit(day))).alias("d"))
    days = days.repartition("d")
    first = F.greatest(F.col("lo"), F.col("d") + F.pmod(F.col("lo") - F.col("d"), F.lit(step)))
    last = F.least(F.col("hi"), F.col("d") + F.lit(day - 1))
    return days.select(F.explode(F.sequence(first, last, F.lit(step))).alias("m")).select(
        F.timestamp_micros("m").alias("window_start"))


def minute_counts(decoded: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Events per minute, type and viewed product (null but for views), with the first place in the topic."""
    return (decoded.groupBy(floor_time(F.col(time_col), MINUTE).alias("minute"), "event_type",
                            F.when(is_view(), F.col("product_code")).alias("view_code"))
            .agg(F.count(F.lit(1)).alias("events"), F.min(topic_order()).alias("first_seen")))


def add_up(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Minute counts summed per ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("events").alias("events"), F.min("first_seen").alias("first_seen"))


def _window_start(step_seconds: int) -> Column:
    if step_seconds % MINUTE:
        raise ValueError("a window must last whole minutes")
    return floor_time(F.col("minute"), step_seconds).alias("window_start")


def _views(counts: DataFrame, step_seconds: int) -> DataFrame:
    """Views per window and product."""
    return add_up(counts.where(F.col("view_code").isNotNull()), _window_start(step_seconds),
                  F.col("view_code").alias("product_code")).withColumnRenamed("events", "views")


def rank_top(df: DataFrame, partition: str, count_col: str, tie_col: str,
             n: int = TOP_N) -> DataFrame:
    """Top ``n`` rows per ``partition`` by ``count_col`` descending, ties by ``tie_col``."""
    order = Window.partitionBy(partition).orderBy(F.col(count_col).desc(), F.col(tie_col))
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def top_list_text(top: Column) -> Column:
    """``CODE(n); CODE(n); ...`` from an array of ``(rank, code, views)``; empty when none."""
    return F.coalesce(
        F.array_join(F.transform(top, lambda x: F.concat(x["code"], F.lit("("),
                                                           x["views"].cast("string"), F.lit(")"))),
                     "; "),
        F.lit(""))


def window_metrics(counts: DataFrame, step_seconds: int = MINUTE, top_n: int = TOP_N,
                   fill_gaps: bool = True) -> DataFrame:
    """The eight-column metrics row per window, plus ``window_ts`` (the start as a timestamp).

    ``fill_gaps`` adds zero rows for windows without records between the first
    and the last one.
    """
    totals = counts.groupBy(_window_start(step_seconds)).agg(
        F.sum("events").alias("total_events"),
        *[F.sum(F.when(F.col("event_type") == t, F.col("events"))).alias(t)
          for t in ("product_view", "add_to_cart", "purchase")])
    top = (rank_top(_views(counts, step_seconds), "window_start", "views", "first_seen", top_n)
           .groupBy("window_start")
           .agg(F.sort_array(F.collect_list(F.struct(
               F.col("rank"), F.col("product_code").alias("code"), F.col("views")))).alias("top")))
    rows = totals.join(top, "window_start", "left")
    if fill_gaps:
        rows = window_grid(totals, step_seconds).join(rows, "window_start", "left")
    return rows.select(
        F.col("window_start").alias("window_ts"),
        utc_format(F.col("window_start"), LABEL_PATTERN).alias("window_start"),
        utc_format(add_seconds(F.col("window_start"), step_seconds), LABEL_PATTERN).alias("window_end"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_events", "product_view", "add_to_cart", "purchase")],
        F.coalesce(F.get(F.col("top"), 0)["code"], F.lit("")).alias("top_product"),
        top_list_text(F.col("top")).alias("top_5_products"),
    )


def event_type_minute_counts(counts: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    return add_up(counts, _window_start(step_seconds), "event_type").drop("first_seen")


def product_window_views(counts: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Views per window and product with the first arrival among them."""
    return _views(counts, step_seconds).select(
        "window_start", "product_code", "views", F.col("first_seen.arrival_ts").alias("first_arrival"))


def window_top_products(counts: DataFrame, step_seconds: int = MINUTE, top_n: int = TOP_N) -> DataFrame:
    return rank_top(_views(counts, step_seconds), "window_start", "views", "first_seen", top_n).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "product_code", "views")


def event_type_ranking(counts: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Every event type of each window ranked by count, ties by first appearance."""
    order = Window.partitionBy("window_start").orderBy(F.col("events").desc(), F.col("first_seen"))
    return add_up(counts, _window_start(step_seconds), "event_type").select(
        "window_start", F.row_number().over(order).cast("int").alias("rank"), "event_type", "events")


def window_report(counts: DataFrame, step_seconds: int = MINUTE, top_n: int = TOP_N) -> DataFrame:
    """One paragraph of plain text per window, fit for a chat message or a log line.

    ``2026-05-14 09:03 UTC, 60 s: 7 events (product_view 5, purchase 2). Most viewed: S18_1 x3, S24_2 x2.``
    A window without events says so, and one without views leaves the second sentence out.
    """
    metrics = window_metrics(counts, step_seconds, top_n)
    types = (event_type_ranking(counts, step_seconds)
             .groupBy(F.col("window_start").alias("window_ts"))
             .agg(F.sort_array(F.collect_list(F.struct("rank", "event_type", "events"))).alias("types")))
    tops = (window_top_products(counts, step_seconds, top_n)
            .groupBy(F.col("window_start").alias("window_ts"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "product_code", "views"))).alias("tops")))
    label = utc_format(F.col("window_ts"), "yyyy-MM-dd HH:mm")
    by_type = F.array_join(F.transform("types", lambda t: F.concat_ws(" ", t["event_type"], t["events"])), ", ")
    viewed = F.array_join(F.transform("tops", lambda t: F.concat_ws(" x", t["product_code"], t["views"])), ", ")
    report = F.concat(
        label, F.lit(f" UTC, {step_seconds} s: "),
        F.when(F.col("total_events") > 0, F.concat(F.col("total_events"), F.lit(" events ("), by_type, F.lit(").")))
        .otherwise("no events."),
        F.when(F.size("tops") > 0, F.concat(F.lit(" Most viewed: "), viewed, F.lit("."))).otherwise(""))
    return (metrics.join(types, "window_ts", "left").join(tops, "window_ts", "left")
            .select("window_start", "window_end", "total_events", label.alias("label"), report.alias("report")))


def weekly_top_products(counts: DataFrame, top_n: int = TOP_N, days: int = 7) -> DataFrame:
    """The most viewed products over the last ``days`` UTC dates of the data."""
    last_day = counts.select(F.max(utc_date(F.col("minute")))).scalar()
    day = utc_date(F.col("minute"))
    week = counts.where(F.col("view_code").isNotNull() & (day <= last_day) & (day >= F.date_sub(last_day, days - 1)))
    counts = week.groupBy(F.col("view_code").alias("product_code")).agg(F.sum("events").alias("views"))
    # A distributed top-k (TakeOrderedAndProject); only top_n rows meet in one place.
    top = counts.orderBy(F.col("views").desc(), F.col("product_code")).limit(top_n)
    order = Window.orderBy(F.col("views").desc(), F.col("product_code"))
    return (top.withColumn("rank", F.row_number().over(order))
            .select(F.col("rank").cast("int").alias("rank"), "product_code", "views",
                    F.date_sub(last_day, days - 1).alias("week_start"),
                    F.to_date(last_day).alias("week_end")))


# Cross-check SQL (DuckDB dialect). ``{decoded}`` is replaced by the decoding
# CTEs; ``{step}`` by the window length in microseconds and ``{time_col}`` by
# the column that places a record in a window.
_WINDOWED_CTES = """, seqd AS (
  SELECT *, row_number() OVER (ORDER BY arrival_ts, "partition", "offset") AS seq,
         make_timestamp(epoch_us({time_col}) - (epoch_us({time_col}) % {step})) AS w
  FROM decoded
)"""

_METRICS_TEMPLATE = "WITH {decoded}" + _WINDOWED_CTES + """, totals AS (
  SELECT w, count(*) AS total_events,
         count(*) FILTER (WHERE event_type = 'product_view') AS product_view,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase
  FROM seqd GROUP BY w
), views AS (
  SELECT w, product_code, count(*) AS n, min(seq) AS first_seq FROM seqd
  WHERE event_type = 'product_view' AND product_code IS NOT NULL AND product_code <> ''
  GROUP BY w, product_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, first_seq) AS rk FROM views
), tops AS (
  SELECT w, string_agg(product_code || '(' || n || ')', '; ' ORDER BY rk) AS top5,
         min(CASE WHEN rk = 1 THEN product_code END) AS top1
  FROM ranked WHERE rk <= 5 GROUP BY w
), grid AS (
  SELECT unnest(generate_series((SELECT min(w) FROM totals), (SELECT max(w) FROM totals),
                                to_microseconds({step}))) AS w
)
SELECT strftime(g.w, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(g.w + to_microseconds({step}), '%Y-%m-%d %H:%M:%S') AS window_end,
       coalesce(t.total_events, 0) AS total_events, coalesce(t.product_view, 0) AS product_view,
       coalesce(t.add_to_cart, 0) AS add_to_cart, coalesce(t.purchase, 0) AS purchase,
       coalesce(p.top1, '') AS top_product, coalesce(p.top5, '') AS top_5_products
FROM grid g LEFT JOIN totals t ON t.w = g.w LEFT JOIN tops p ON p.w = g.w"""


def metrics_sql(decoded_ctes: str, step_seconds: int, time_col: str = "event_ts") -> str:
    return _METRICS_TEMPLATE.format(decoded=decoded_ctes, step=step_seconds * 1_000_000,
                                    time_col=time_col)


def _simple(decoded_ctes: str, body: str) -> str:
    return ("WITH {decoded}" + _WINDOWED_CTES + body).format(
        decoded=decoded_ctes, step=MINUTE * 1_000_000, time_col="event_ts")


def event_type_minute_counts_sql(decoded_ctes: str) -> str:
    return _simple(decoded_ctes, """
SELECT w AS window_start, event_type, count(*) AS events FROM seqd GROUP BY w, event_type""")


def product_minute_views_sql(decoded_ctes: str) -> str:
    return _simple(decoded_ctes, """
SELECT w AS window_start, product_code, count(*) AS views, min(arrival_ts) AS first_arrival
FROM seqd WHERE event_type = 'product_view' AND product_code IS NOT NULL AND product_code <> ''
GROUP BY w, product_code""")


def window_top_products_sql(decoded_ctes: str) -> str:
    return _simple(decoded_ctes, """, views AS (
  SELECT w, product_code, count(*) AS views, min(seq) AS first_seq FROM seqd
  WHERE event_type = 'product_view' AND product_code IS NOT NULL AND product_code <> ''
  GROUP BY w, product_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY views DESC, first_seq) AS rk FROM views
)
SELECT w AS window_start, CAST(rk AS INTEGER) AS rank, product_code, views FROM ranked WHERE rk <= 5""")


def event_type_ranking_sql(decoded_ctes: str) -> str:
    return _simple(decoded_ctes, """, types AS (
  SELECT w, event_type, count(*) AS events, min(seq) AS first_seq FROM seqd GROUP BY w, event_type
)
SELECT w AS window_start,
       CAST(row_number() OVER (PARTITION BY w ORDER BY events DESC, first_seq) AS INTEGER) AS rank,
       event_type, events
FROM types""")


def weekly_top_products_sql(decoded_ctes: str) -> str:
    return "WITH " + decoded_ctes + """, lastd AS (
  SELECT CAST(max(event_ts) AS DATE) AS d FROM decoded
), counts AS (
  SELECT product_code, count(*) AS views FROM decoded, lastd
  WHERE event_type = 'product_view' AND product_code IS NOT NULL AND product_code <> ''
    AND CAST(event_ts AS DATE) BETWEEN lastd.d - 6 AND lastd.d
  GROUP BY product_code
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_code) AS INTEGER) AS rank,
       product_code, views, (SELECT d - 6 FROM lastd) AS week_start, (SELECT d FROM lastd) AS week_end
FROM counts ORDER BY views DESC, product_code LIMIT 5"""


def live_metrics_sql(decoded_ctes: str) -> str:
    """The per-minute metrics of minutes that received records (no idle rows)."""
    return metrics_sql(decoded_ctes, MINUTE).replace(
        "FROM grid g LEFT JOIN totals t ON t.w = g.w", "FROM grid g JOIN totals t ON t.w = g.w")
