"""Whitening against plain matrix code over all rows, copies included, and odd vectors."""

import math

import numpy as np
import pytest

from vitrine.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA)


def by_row(result):
    out = {}
    for r in result.collect():
        out.setdefault(r.vec_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.component) for k, v in out.items()}


def expected(vectors):
    """Count, deviations, eigenvalues' shares and whitened vectors, from Python integers and one matrix."""
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * a - s) / n for a, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, deviation, values[::-1] / values.sum(), (centred @ axes / np.sqrt(values))[:, ::-1]


def test_equals_plain_matrices(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 100  # a third of all rows are copies
    odd = [(1000, None), (1001, [1.0] * 5 + [None]), (1002, [1.0] * 5 + [float("nan")]), (1003, []),
           (1004, [float("inf")] * 6), (1005, [1.0, 2.0]), (1006, [1e30] * 6)]
    got = by_row(whiten(frame(spark, [*enumerate(vectors), *odd]), components=4))
    n, deviation, shares, white = expected(vectors)
    assert set(got) == set(range(300))
    found = np.array([[r.whitened for r in got[i]] for i in range(300)])
    assert np.allclose(found * np.sign(found[0]), white[:, :4] * np.sign(white[0, :4]), atol=1e-8)
    for i, rows in got.items():
        assert [r.component for r in rows] == [1, 2, 3, 4]
        assert {r.n for r in rows} == {n} and {r.deviation for r in rows} == {deviation[i]}
        assert [r.explained for r in rows] == pytest.approx(shares[:4])
        assert rows[0].identity_error < 1e-9


def test_each_distinct_vector_once(spark):
    vectors = [[0.0, 1.0], [1.0, 0.0], [3.0, 1.0]]
    plain = by_row(whiten(frame(spark, enumerate(vectors))))
    copies = by_row(whiten(frame(spark, enumerate(vectors + [vectors[0]] * 5)), count_copies=False))
    assert copies[0][0].n == 3
    assert [abs(r.whitened) for r in copies[7]] == pytest.approx([abs(r.whitened) for r in plain[0]])


def test_flat_directions_and_repeated_ids(spark):
    rows = [(1, [float(i), 2.0 * i, 5.0]) for i in range(4)] + [(None, [0.0, 0.0, 5.0])]
    got = whiten(frame(spark, rows)).collect()
    assert len(got) == 5 and {r.component for r in got} == {1}
    assert whiten(frame(spark, [(1, [1.0, 2.0])] * 3)).collect() == []
    assert whiten(frame(spark, [(1, None)])).collect() == []
    assert whiten(frame(spark, [])).columns[:2] == ["vec_id", "component"]


def test_deviation_beyond_a_long(spark):
    rows = [(i, [1e9 * (i % 2), float(i)]) for i in range(6)]
    got = by_row(whiten(frame(spark, rows)))
    assert all(r.deviation is None for r in got[0])
    assert got[0][0].identity_error < 1e-6
