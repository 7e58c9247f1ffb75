"""Embedding refresh, exact search and user resolution against cross-check SQL and by hand."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck
from vitrine.functions.vectors import parse_vector_text
from vitrine.operators import embeddings as E
from vitrine.plans import vector_jobs as VJ
from vitrine.sources.tables import VECTOR_ROWS

BOTH = E.ITEM_VECTORS_CTE + ", " + E.USER_VECTORS_CTE


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


def test_vector_text_rules(spark):
    ok = "[" + ", ".join(["1.5e-3"] * 31 + ["-2"]) + "]"
    bad = ["[" + ",".join(["1"] * 31) + "]", "[" + ",".join(["1"] * 33) + "]",
           "[" + ",".join(["nan"] * 32) + "]", "[]", "", "1,2", None,
           " [" + ",".join(["1e999"] * 32) + "] "]
    rows = spark.createDataFrame([(t,) for t in [ok] + bad], "t string").select(
        parse_vector_text(F.col("t")).alias("v")).collect()
    assert rows[0]["v"][0] == pytest.approx(1.5e-3) and rows[0]["v"][31] == -2.0
    assert all(r["v"] is None for r in rows[1:])


def test_last_valid_line_wins(spark):
    def vec(x):
        return "[" + ",".join([str(x)] * 32) + "]"
    rows = [("f1", 2, "S1", vec(1)), ("f1", 3, "S1", vec(2)), ("f1", 4, "S1", "[bad]"),
            ("f1", 5, "S1 ", vec(3)), ("f1", 6, "", vec(4)), ("f1", 7, None, vec(5))]
    got = {r["id"]: (r["embedding"][0], r["line_number"]) for r in
           E.item_vectors(spark.createDataFrame(rows, VECTOR_ROWS)).collect()}
    assert got == {"S1": (2.0, 3), "S1 ": (3.0, 5)}


def test_user_ids_are_trimmed_integers(spark):
    vec = "[" + ",".join(["1"] * 32) + "]"
    rows = [("f", 2, " 205", vec), ("f", 3, "205.0", vec), ("f", 4, "abc", vec), ("f", 5, "-7", vec)]
    got = sorted(r["id"] for r in E.user_vectors(spark.createDataFrame(rows, VECTOR_ROWS)).collect())
    assert got == [-7, 205]


def test_csv_export_round_trip(spark, tmp_path):
    base = data_dir("odd")
    out = str(tmp_path / "csv")
    lines = VJ.vector_csv_export(spark, base, out_dir=out)
    from vitrine.sources.datasets import latest_version
    from vitrine.sources.tables import read_embedding_csv
    written = read_embedding_csv(spark, latest_version(spark, out))
    assert written.where("line_number < 2").count() == 0
    back = E.item_vectors(written).select("id", "embedding")
    original = VJ.item_vectors(spark, base).select("id", "embedding")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert lines.count() == original.count()


def _clustered(rng, rows, centres, spread):
    """Vectors in narrow bundles, made up for the test, some of them repeated or turned to zero."""
    vectors = centres[rng.integers(0, len(centres), rows)] + rng.normal(scale=spread, size=(rows, centres.shape[1]))
    vectors[5], vectors[6], vectors[7] = vectors[4], 3 * vectors[4], 0
    return vectors
