"""Decoding and window metrics: cross-check SQL on the odd tables, plus hand-built edge cases."""

import datetime as dt

import pytest

from compare import assert_same, data_dir, duck
from vitrine.operators import decode as D
from vitrine.operators import metrics as M
from vitrine.operators import monitoring as MO
from vitrine.operators import quality as Q
from vitrine.plans import event_jobs as EJ
from vitrine.sources.tables import TOPIC_MESSAGES


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


def _records(spark, values):
    """Topic records built from the given payloads, one second apart (made up for the test)."""
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    rows = [(b"1", None if v is None else bytearray(v), "t", 0, i, t0 + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_message_decode_matches_sql(spark, odd_con):
    base = data_dir("odd")
    assert_same(EJ.message_decode(spark, base), odd_con, D.MESSAGE_DECODE_SQL)


def test_decode_rejects_and_types(spark):
    # Made-up payloads covering each reject reason and the field typing rules.
    values = [b'{"event_id": "a", "customer_id": "0042", "event_type": " Product_View", '
              b'"event_time": "2026-05-29T23:30:00-05:00"}',
              b'{"event_id": 7, "customer_number": 12, "event_time": "2026-05-29T17:58:28"}',
              b'{"event_type": null, "customer_id": 1.5, "event_time": "20260529T175828"}',
              b"{}", b"[1]", b"null", b"42", b"{bad", b"\xff\xfe", None]
    out = D.decode_messages(_records(spark, values)).orderBy("offset").collect()
    reasons = [r["reject_reason"] for r in out]
    assert reasons[:4] == [None] * 4
    assert reasons[4:] == ["not_object", "not_object", "not_object", "invalid_json", "invalid_utf8",
                           "null_value"]
    first, second, third, empty = out[:4]
    assert first["customer_id"] == 42 and first["event_type"] == " Product_View"
    assert first["event_ts"] == dt.datetime(2026, 5, 30, 4, 30)
    assert second["event_id"] is None and second["shape"] == "activity"
    assert second["event_ts"] == dt.datetime(2026, 5, 29, 17, 58, 28)
    assert third["event_type"] == "unknown" and third["customer_id"] is None
    assert third["event_ts"] == third["arrival_ts"]  # compact time text falls back to arrival
    assert empty["shape"] == "shop" and empty["event_type"] == "unknown"


@pytest.mark.parametrize("step", [M.MINUTE, M.HOUR])
def test_window_metrics_match_sql(spark, odd_con, step):
    dec = EJ.decoded_events(spark, data_dir("odd"))
    assert_same(M.window_metrics(M.minute_counts(dec), step_seconds=step).select(*M.METRIC_COLUMNS), odd_con,
                M.metrics_sql(D.DECODED_CTES, step))


def test_rankings_match_sql(spark, odd_con):
    dec = EJ.decoded_events(spark, data_dir("odd"))
    assert_same(M.window_top_products(M.minute_counts(dec)), odd_con, M.window_top_products_sql(D.DECODED_CTES))
    assert_same(M.event_type_ranking(M.minute_counts(dec)), odd_con, M.event_type_ranking_sql(D.DECODED_CTES))
    assert_same(M.weekly_top_products(M.minute_counts(dec)), odd_con, M.weekly_top_products_sql(D.DECODED_CTES))


def test_quality_reports_match_sql(spark, odd_con):
    base = data_dir("odd")
    assert_same(EJ.schema_conformance_report(spark, base), odd_con, Q.schema_conformance_sql(D.DECODED_CTES))
    assert_same(EJ.topic_health_counts(spark, base), odd_con, Q.topic_health_sql(D.DECODED_CTES))
    assert_same(EJ.late_arrival_counts(spark, base), odd_con, Q.late_arrival_sql(D.DECODED_CTES))


def test_ties_keep_first_seen_order_and_searches_count_in_total(spark):
    # Made-up views in the order B, A, A, B, then one search event.
    values = [b'{"event_type": "product_view", "product_code": "B", "event_time": "2026-05-01T12:00:01Z"}',
              b'{"event_type": "product_view", "product_code": "A", "event_time": "2026-05-01T12:00:02Z"}',
              b'{"event_type": "product_view", "product_code": "A", "event_time": "2026-05-01T12:00:03Z"}',
              b'{"event_type": "product_view", "product_code": "B", "event_time": "2026-05-01T12:00:04Z"}',
              b'{"event_type": "product_search", "event_time": "2026-05-01T12:01:00Z"}']
    dec = D.accepted(D.decode_messages(_records(spark, values)))
    rows = M.window_metrics(M.minute_counts(dec)).orderBy("window_start").collect()
    assert rows[0]["top_5_products"] == "B(2); A(2)" and rows[0]["top_product"] == "B"
    assert (rows[1]["total_events"], rows[1]["product_view"], rows[1]["top_5_products"]) == (1, 0, "")


def test_window_end_crosses_midnight(spark):
    values = [b'{"event_type": "purchase", "event_time": "2026-05-01T23:59:30Z"}']
    dec = D.accepted(D.decode_messages(_records(spark, values)))
    row = M.window_metrics(M.minute_counts(dec)).first()
    assert (row["window_start"], row["window_end"]) == ("2026-05-01 23:59:00", "2026-05-02 00:00:00")


def test_metrics_plan_has_no_python_and_limits_per_window(spark):
    dec = EJ.decoded_events(spark, data_dir("odd"))
    plan = M.window_top_products(M.minute_counts(dec))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_limit_accepts_both_spellings(spark):
    # Made-up activity payloads: the same profile with each spelling of the limit.
    values = [b'{"customer_number": 5, "city": "Nantes", "credit_limit": 21000.0, "browse_history": []}',
              b'{"customer_number": 5, "city": "Nantes", "creditlimit": 21000.0, "browse_history": []}',
              b'{"customer_number": 5, "city": "Nantes", "credit_limit": "21000", "browse_history": []}']
    rows = D.decode_messages(_records(spark, values)).orderBy("offset").collect()
    assert [r["credit_limit"] for r in rows] == [21000.0, 21000.0, None]


def test_filters_on_decoded_fields_do_not_parse_again(spark):
    rows = D.accepted(D.decode_messages(_records(spark, [b'{"event_time": "2026-05-01T00:00:00Z"}'])))
    late = rows.where("event_ts_parsed IS NOT NULL AND shape = 'shop'").select("event_ts", "event_type")
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # once for every record, once for those that might hold more than one value
    assert late.count() == 1


def test_catalog_misses_decode_the_topic_once(spark):
    events = D.accepted(D.decode_messages(_records(spark, [
        b'{"product_code": "A"}', b'{"product_code": ""}', b'{"product_code": "known"}',
        b'{"product_code": "B", "browse_history": [{"product_code": "A"}, {"product_code": "A"}, {}]}'])))
    missing = MO.catalog_misses(events, spark.createDataFrame([("known",)], "productCode string"),
                                spark.createDataFrame([("A",)], "id string"))
    assert {tuple(r) for r in missing.collect()} == {("shop_event", "A", 1), ("browse_history", "A", 2), ("item_vector", "A", 1)}
    assert missing._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2


def test_texts_of_all_fields_are_read_in_one_pass(spark):
    # Made-up records: escapes, a repeated key, and values of other types than declared.
    values = [b'{"event_id": "caf\\u00e9 \\"a\\"", "event_type": "purchase", "product_code": "A", "product_code": "B",'
              b' "customer_id": "007"}',
              b'{"event_id": 5, "event_type": null, "product_code": ["A"], "customer_id": 7.0, "customer_number": -8}']
    decoded = D.accepted(D.decode_messages(_records(spark, values))).select(
        "event_id", "event_type", "product_code", "customer_id")
    assert [tuple(r) for r in decoded.collect()] == [
        ('caf\u00e9 "a"', "purchase", "B", 7), (None, "unknown", None, -8)]
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "StringType, " not in plan  # no text is taken out of a variant
