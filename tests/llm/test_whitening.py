"""Whitening against numpy's own eigenvalues."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from timetabler.llm import whitening


def covariances():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    spread = rng.standard_normal((40, 12))
    return {"any": np.cov(spread.T), "close": turn @ np.diag([5, 5 - 1e-9, 5 - 2e-9, 3, 3, 3, 2, 1, 1, 1, 0, 0]) @ turn.T,
            "round": np.eye(12) * 7.0, "flat": np.outer(turn[0], turn[0]), "none": np.zeros((12, 12)),
            "diagonal": np.diag(np.arange(12.0)), "one": np.array([[4.0]]), "wide": np.cov(rng.standard_normal((300, 90)).T)}


@pytest.mark.parametrize("name", covariances())
def test_leading_pairs(name):
    v = covariances()[name]
    values, vectors = whitening.leading_pairs((v + v.T) / 2, 8)
    want = np.sort(np.linalg.eigvalsh(v))[::-1][:8]
    want = want[want > 1e-9]
    assert np.allclose(values, want, rtol=1e-11) and np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-10)
    assert np.allclose(vectors @ v, values[:, None] * vectors, atol=1e-10 * max(1, np.abs(v).max()))


def test_inertia_counts():
    v = covariances()["any"]
    own = np.linalg.eigvalsh(v)
    assert all(whitening.above(*whitening.tridiagonal(v), shift) == (own > shift).sum() for shift in np.linspace(-1, own.max() + 1, 97))


def test_rows_equal_plain_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((60, 5)) @ np.diag([3, 2, 1, 0.5, 0.1])).astype(np.float32).tolist()
    good += [good[0]] * 30  # repeated rows count as often as they occur
    odd = [None, [], [1.0] * 4, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in whitening.with_whitened(df.withColumn("white", F.lit("clash")).withColumn("n", F.lit("kept")), components=3).collect()}
    assert found.keys() == set(range(90)) and all(r.n == "kept" and r.white.n == 90 for r in found.values())
    x = np.floor(1024 * np.array(good, dtype=float)).astype(int) + 100_000
    away = x - x.sum(axis=0) / 90
    values, vectors = np.linalg.eigh(away.T @ away / 90)
    for i, r in found.items():
        assert r.white.deviation == sum((90 * a - s) ** 2 for a, s in zip(x[i].tolist(), x.sum(axis=0).tolist()))
        assert r.white.identity_error < 1e-10 and [p.component for p in r.white.parts] == [1, 2, 3]
        for k, p in enumerate(r.white.parts, 1):
            assert abs(abs(p.whitened) - abs(away[i] @ vectors[:, -k]) / values[-k] ** 0.5) < 1e-8
            assert abs(p.explained - values[-k] / values.sum()) < 1e-9


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, [])]):
        assert whitening.with_whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_deviations_beyond_long_are_null():
    white = whitening.Whitening(1 << 30, np.array([0]), np.ones((1, 1)), (1.0,))
    assert white.deviations(np.array([[1], [1 << 20]])) == [1 << 60, None]
