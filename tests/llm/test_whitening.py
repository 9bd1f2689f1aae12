"""Whitening against an eigendecomposition of the covariance in numpy."""

import math

import numpy as np
import pytest

from linenkit.llm.whitening import SHIFT, UNITS, deviation, fit, whiten, whole_vectors

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def plain(vectors):
    x = np.array([[math.floor(UNITS * float(np.float32(c))) + SHIFT for c in v] for v in vectors])
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], directions[:, ::-1]


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).tolist()
    rows = sorted(whiten(spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(5)).collect())
    x, centred, values, directions = plain(vectors)
    got = np.array([r.whitened for r in rows]).reshape(300, 8)
    expected = centred @ directions[:, :8] / np.sqrt(values[:8])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [r.component for r in rows[:8]] == list(range(1, 9)) and {r.n for r in rows} == {300}
    assert np.allclose([r.explained for r in rows[:8]], values[:8] / values.sum(), rtol=1e-10)
    assert [r.deviation for r in rows[::8]] == np.square(300 * x - x.sum(axis=0)).sum(axis=1).tolist()
    assert rows[0].identity_error < 1e-9


def test_equal_deviations_are_all_found(spark):
    """Rows spread alike in every direction, for which one start vector gives one component only."""
    vectors = [[s * (i == k) for k in range(5)] for i in range(5) for s in (1.0, -1.0)]
    rows = whiten(spark.createDataFrame(list(enumerate(vectors)), SCHEMA)).collect()
    assert len(rows) == 50 and max(r.identity_error for r in rows) < 1e-9
    assert np.allclose([r.explained for r in rows], 0.2)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0]), (6, []), (7, [1.0]), (8, [3.0, 2.0]),
            (8, [3.0, 2.0]), (None, [0.0, 2.0]), (9, [1e30, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS x", "'a' AS id")
    found = whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), (8, 1), (8, 1), (8, 2), (8, 2)]
    assert {r.whitened for r in found if r.component == 2} == {0.0}, "no spread in the second entry"
    assert whiten(table.limit(0)).count() == 0


def test_large_deviations_are_exact(spark):
    model = fit(whole_vectors(spark.createDataFrame([(1, [2e9, 0.0]), (2, [-2e9, 0.0])], SCHEMA)))
    x = np.array([[2_000_000_000 * UNITS + SHIFT, SHIFT]])
    assert deviation(model, x) == [(2 * int(x[0, 0]) - int(model.sums[0])) ** 2]
    assert model.deviations[0] == pytest.approx(2e9 * UNITS)
