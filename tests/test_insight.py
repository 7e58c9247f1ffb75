"""Customer features, input drift, recommender evaluation, description vectors and checkouts."""

import datetime as dt
import re
from collections import Counter

import numpy as np
import pytest

from compare import data_dir, duck
from vitrine.operators import behaviour as B
from vitrine.operators import descriptions as DE
from vitrine.operators import evaluation as EV
from vitrine.operators import features as FE
from vitrine.operators.decode import DECODED_CTES
from vitrine.operators.embeddings import ITEM_VECTORS_CTE
from vitrine.sources.tables import read_table


def _distance(now, before, text):
    """The distance of two months' values, from its definition."""
    if not text:
        now, before = [v for v in now if v is not None], [v for v in before if v is not None]
    if not now or not before:
        return None
    values = set(now) | set(before)
    if text:
        a, b = Counter(now), Counter(before)
        return sum(abs(a[v] / len(now) - b[v] / len(before)) for v in values) / 2
    return max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in values)


def test_evaluation_counts_hits_by_day(spark):
    day = lambda d: dt.datetime(2026, 5, d, 12)
    # Purchases made up for the test: customer 9 is unknown, an empty code is no product.
    events = [(1, "A", "purchase", day(1)), (1, "B", "purchase", day(2)), (2, "A", "purchase", day(2)),
              (2, "A", "purchase", day(2)), (9, "A", "purchase", day(2)), (1, "", "purchase", day(2)),
              (1, "A", "product_view", day(2)), (1, "B", "purchase", day(20))]
    accepted = spark.createDataFrame(events, "customer_id long, product_code string, event_type string, event_ts timestamp")
    customers = spark.createDataFrame([(1,), (2,)], "customerNumber long")
    recommended = spark.createDataFrame([(1, "B"), (2, "C")], "customerNumber long, item_id string")
    rows = EV.evaluate(EV.daily_purchases(accepted, customers), recommended).orderBy("day").collect()
    assert [tuple(r)[1:4] for r in rows] == [(1, 0, None), (3, 1, 2), (1, 1, None)]
    assert rows[1].popular_hit_rate == pytest.approx(2 / 3) and rows[0].popular_hit_rate is None


def test_described_alike_lie_close(spark):
    base = data_dir("sf0.01")
    vectors = {r.id: np.array(r.embedding) for r in DE.description_vectors(read_table(spark, base, "shop_products")).collect()}
    texts = dict(duck(base).execute("SELECT productCode, productDescription FROM shop_products").fetchall())
    ids = sorted(texts)
    assert set(vectors) == set(ids) and all(v.shape == (32,) and np.isfinite(v).all() for v in vectors.values())
    words = [set(re.findall(r"[^\W_]+", texts[i].lower())) for i in ids]
    overlap = np.array([[len(a & b) / max(1, len(a | b)) for b in words] for a in words])
    m = np.stack([vectors[i] for i in ids])
    norm = np.linalg.norm(m, axis=1)
    assert all((n > 0) == bool(w) for n, w in zip(norm, words))
    near = m @ m.T / np.maximum(np.outer(norm, norm), 1e-30)
    np.fill_diagonal(near, -9)
    others = ~np.eye(len(ids), dtype=bool)
    a = overlap[others].mean()
    b = np.sort(np.where(others, overlap, -1), axis=1)[:, -5:].mean()
    n = np.take_along_axis(overlap, np.argsort(-near, axis=1)[:, :5], axis=1).mean()
    assert n >= a + 0.5 * (b - a)


def test_descriptions_differing_in_case_and_spacing_match(spark):
    rows = [("a", "Red toy-car, 1932"), ("b", "red  TOY car 1932"), ("c", "..."), ("d", "Blue ship"), ("e", "A plane")]
    products = spark.createDataFrame(rows, "productCode string, productDescription string")
    got = {r.id: np.array(r.embedding) for r in DE.description_vectors(products).collect()}
    assert np.allclose(got["a"], got["b"]) and got["a"].any() and not got["c"].any()


def test_equal_descriptions_have_equal_vectors_that_are_not_zero(spark):
    products = spark.createDataFrame([("a", "A red car"), ("b", "a red  car"), ("c", "..."), ("d", None)],
                                     "productCode string, productDescription string")
    got = {r.id: r.embedding for r in DE.description_vectors(products).collect()}
    assert got["a"] == got["b"] and any(got["a"]) and len(got["a"]) == 32
    assert not any(got["c"]) and not any(got["d"])


def test_evaluation_counts_utc_days_in_any_session(spark):
    events = spark.sql("SELECT 'purchase' AS event_type, 'A' AS product_code, 1L AS customer_id, "
                       "timestamp'2026-05-02 01:00:00 UTC' AS event_ts")
    customers = spark.createDataFrame([(1,)], "customerNumber long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [str(r.day) for r in EV.daily_purchases(events, customers).collect()] == ["2026-05-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customers_without_a_country_are_encoded(spark):
    rows = [(1, "Norway", 10), (2, None, 20), (3, None, None)]
    customers = spark.createDataFrame(rows, "customerNumber long, country string, creditLimit int")
    got = {r.customerNumber: r for r in FE.customer_features(customers).collect()}
    assert {k: r.country_index for k, r in got.items()} == {1: 1, 2: 0, 3: 0}
    assert got[3].country_onehot == [1.0, 0.0] and got[3].credit_limit_scaled is None
