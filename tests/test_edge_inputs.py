"""Inputs at the edge of what the jobs accept, with results worked out by hand.

All records, ids and texts here are made up for the tests.
"""

import datetime as dt

import pytest

from vitrine.operators import decode as D
from vitrine.operators import metrics as M
from vitrine.plans import event_jobs as EJ
from vitrine.sources.tables import TOPIC_MESSAGES, read_embedding_csv

NOON = dt.datetime(2026, 5, 1, 12)


def messages(spark, values, partition=0, start=NOON):
    rows = [(b"1", None if v is None else bytearray(v.encode()), "t", partition, i, start + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


@pytest.mark.parametrize("value, expected", [
    ('{"event_id":"a"}', "a"), (' {"event_id":"a"} \n', "a"), ('{"event_id":"a","event_id":"b"}', "b"),
    ('{"event_id":"a"} trailing', None), ('{"event_id":"a"}{"event_id":"b"}', None),
    ('{"event_id":"a"},{"event_id":"b"}', None), ('{"event_id":"a"}] x', None), ('{"event_id":"a"}]} x', None),
    ('{"event_id":"a","browse_history":[{"product_code":"p"}]}', "a"), ("[1]", None), ("", None), (None, None)])
def test_a_record_is_one_json_object(spark, value, expected):
    row = D.decode_messages(messages(spark, [value])).first()
    assert (row.event_id, row.reject_reason is None) == (expected, expected is not None)


def test_a_line_break_is_neither_digit_nor_time(spark):
    rows = D.message_decode(messages(spark, ['{"customer_id":"42\\n","event_time":"2026-05-14T09:03:51Z\\n"}',
                                             '{"customer_id":"42","event_time":"2026-05-14T09:03:51Z"}'])).collect()
    assert [(r.customer_id, r.event_ts) for r in rows] == [(None, NOON), (42, dt.datetime(2026, 5, 14, 9, 3, 51))]


def test_window_report_reads_as_a_sentence(spark):
    event = '{"event_type":"%s","product_code":"%s"}'
    events = D.accepted(D.decode_messages(messages(spark, [
        event % ("product_view", "A"), event % ("purchase", "A"), event % ("product_view", "B"),
        event % ("product_view", "B")])))
    assert [r.report for r in M.window_report(M.minute_counts(events)).collect()] == [
        "2026-05-01 12:00 UTC, 60 s: 4 events (product_view 3, purchase 1). Most viewed: B x2, A x1."]


def test_codes_with_line_breaks_stay_in_one_metrics_row(spark, tmp_path):
    path = str(tmp_path)
    messages(spark, ['{"event_type":"product_view","product_code":"a\\nb\\nc"}']).write.parquet(f"{path}/topic_messages.parquet")
    assert [r.top_product for r in EJ.shop_window_metrics(spark, path).collect()] == ["a\nb\nc"]


def test_embedding_columns_are_bound_by_name(spark, tmp_path):
    (tmp_path / "v.csv").write_text('embedding,id\n"[1,2]",a\n')
    assert [(r.id, r.embedding, r.line_number) for r in read_embedding_csv(spark, str(tmp_path)).collect()] == [("a", "[1,2]", 2)]
