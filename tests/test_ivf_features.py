"""Inverted-file index laws, approximate search, feature encoding and learned vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, rows_of_spark
from vitrine.operators import exercises as X
from vitrine.operators import features as FE
from vitrine.plans import exercise_jobs as XJ
from vitrine.plans import ivf_jobs as IJ
from vitrine.plans import model_jobs as MJ
from vitrine.plans import vector_jobs as VJ
from vitrine.sources.tables import read_table


def test_index_laws(spark, tmp_path):
    base = data_dir("odd")
    rows = IJ.ivf_index_build(spark, base, out_dir=str(tmp_path / "ivf")).collect()
    for kind, table in (("item", VJ.item_vectors(spark, base)), ("user", VJ.user_vectors(spark, base))):
        vec = {str(r["id"]): np.array(r["embedding"], dtype=float) for r in table.collect()}
        mine = [r for r in rows if r["kind"] == kind]
        assert {r["id"] for r in mine} == set(vec)
        listed = [r for r in mine if r["list_id"] is not None]
        cents = {r["list_id"]: np.array(r["centroid"]) for r in listed}
        assert sorted(cents) == list(range(10))
        for r in mine:
            if r["list_id"] is None:
                assert not vec[r["id"]].any()
                continue
            u = vec[r["id"]] / np.linalg.norm(vec[r["id"]])
            d = [1 - u @ cents[i] / np.linalg.norm(cents[i]) for i in range(10)]
            assert int(np.argmin(d)) == r["list_id"]
        for i, c in cents.items():
            members = [vec[r["id"]] / np.linalg.norm(vec[r["id"]]) for r in listed if r["list_id"] == i]
            m = np.mean(members, axis=0)
            assert 1 - m @ c / (np.linalg.norm(m) * np.linalg.norm(c)) < 1e-4


def test_full_probing_equals_exact_and_recall_grows(spark):
    base = data_dir("odd")
    assert rows_of_spark(IJ.similar_items_ivf(spark, base, n_probe=10)) == rows_of_spark(VJ.similar_items(spark, base))
    recall = [r["recall"] for r in IJ.ivf_recall_report(spark, base).orderBy("n_probe").collect()]
    assert len(recall) == 10 and recall[-1] == pytest.approx(1.0)
    assert all(a <= b + 1e-12 for a, b in zip(recall, recall[1:])) and recall[0] >= 0.5


def test_searches_read_the_stored_index(spark):
    base = data_dir("odd")
    index = IJ.open_index(spark, base, "item")
    assert set(IJ.open_index(spark, base, "item").inputFiles()) == set(index.inputFiles())
    whole, exact = IJ.ivf_recall_report(spark, base), VJ.similar_items(spark, base)
    lost = IJ.index_recall(index.where(F.pmod(F.xxhash64("id"), F.lit(4)) > 0), exact)
    assert lost.where("n_probe = 10").first().recall < 0.9 < whole.where("n_probe = 10").first().recall


def test_features_match_sql(spark):
    con = duck(data_dir("odd"))
    assert_same(MJ.customer_feature_encoding(spark, data_dir("odd")), con, FE.CUSTOMER_FEATURES_SQL)
    assert_same(XJ.vote_share_winner(spark, data_dir("odd")), con, X.VOTE_SHARES_SQL)
    assert_same(XJ.trip_route_summary(spark, data_dir("odd")), con, X.TRIP_ROUTES_SQL)


def test_learned_vectors_beat_the_mean(spark, tmp_path):
    ratings = read_table(spark, data_dir("odd"), "product_ratings")
    vectors, kept = FE.learn_vectors(ratings)
    err = FE.prediction_error(vectors, kept).first()
    assert err["rmse"] <= 0.8 * err["baseline_rmse"]
    users = kept.select(F.col("customerNumber").cast("string").alias("id")).distinct()
    assert vectors.where("kind = 'user'").select("id").exceptAll(users).count() == 0
    assert all(len(r["embedding"]) == 32 for r in vectors.limit(20).collect())


def test_customer_recommendations_with_all_lists_equal_exact(spark):
    base = data_dir("odd")
    approx = IJ.user_recommendations_ivf(spark, base, n_probe=10)
    assert rows_of_spark(approx) == rows_of_spark(VJ.user_recommendations(spark, base))
    one = IJ.user_recommendations_ivf(spark, base, n_probe=1)
    exact = VJ.user_recommendations(spark, base)
    hits = one.join(exact, ["customerNumber", "item_id"]).count()
    assert hits / exact.count() >= 0.5
    assert one.groupBy("customerNumber").count().where("count > 5").count() == 0
