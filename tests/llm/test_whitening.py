import math
from fractions import Fraction

import numpy as np
import pytest

from hirelens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, key int"


def spectrum(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    a = (q * values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(80, 40, 64),
        np.concatenate([np.full(20, 5.0), np.linspace(1, 0.1, 30)]),  # equal ones across the cut
        np.concatenate([[1e6, 1e3], np.geomspace(1, 1e-8, 28)]),
        np.concatenate([[3.0, 2.0], np.zeros(10)]),
        1 + 1e-7 * np.arange(40),
        np.array([2.0]),
        np.zeros(5),
    ],
)
def test_eigenvectors(values):
    a = spectrum(values)
    found, vectors = whitening.leading_eigenvectors(a, 16)
    expected = np.sort(values)[::-1][:16]
    expected = expected[expected > 0]
    assert len(found) == len(expected) == vectors.shape[1]
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * scale)
    assert np.abs(a @ vectors - vectors * found).max(initial=0) < 1e-12 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_counts_of_eigenvalues():
    a = spectrum(np.arange(1.0, 31.0))
    parts = whitening.tridiagonal(a)
    assert [whitening.count_above(*parts, s) for s in (0, 0.5, 1.5, 15.5, 29.5, 31)] == [30, 30, 29, 15, 1, 0]


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((500, 20)) * np.linspace(3, 1, 20) + 1e4 * np.arange(20)).astype(np.float32).tolist()
    good += [good[3]] * 200
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [1e30] * 20, [1.0, 2.0]]
    rows = [(i, v, "a", 1) for i, v in enumerate(good + odd)] + [(0, good[0], None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.embedding_components(spark, str(tmp_path)).collect()
    whole = {i: [math.floor(64 * c) + 10**6 for c in v] for i, v in enumerate(good)}
    fit = sorted(set(map(tuple, whole.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    assert len(got) == 16 * (len(good) + 1) and {r.n for r in got} == {n}
    away = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)] for v in fit])
    values, vectors = np.linalg.eigh(away.T @ away / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    by_component = {k: {r.vec_id: r for r in got if r.component == k} for k in range(1, 17)}
    for k, found in by_component.items():
        assert len(found) == len(good)
        direct = {i: np.array([float(Fraction(n * c - s, n)) for c, s in zip(v, sums, strict=True)]) @ vectors[:, k - 1] / values[k - 1] ** 0.5 for i, v in whole.items()}
        sign = np.sign(direct[0] * found[0].whitened)
        assert all(abs(sign * found[i].whitened - d) < 1e-8 for i, d in direct.items())
        assert all(r.deviation == sum((n * c - s) ** 2 for c, s in zip(whole[i], sums, strict=True)) for i, r in found.items())
        assert math.isclose(found[0].explained, values[k - 1] / values.sum(), rel_tol=1e-9) and found[0].identity_error < 1e-9


def test_tables_without_variance(spark):
    alike = spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)
    rows, model = whitening.whiten(alike)
    assert [(r.deviation, r.whitened) for r in rows.collect()] == [(0, []), (0, [])] and model.n == 1
    rows, model = whitening.whiten(alike.limit(0))
    assert rows.count() == 0 and model is None


def test_deviations_of_large_numbers_are_exact():
    x = np.array([[10**18, -5], [3, 7]])
    model = whitening.Whitening(2, [10**18 + 3, 2], np.empty((2, 0)), [])
    assert model.deviations(x) == [sum((2 * int(c) - s) ** 2 for c, s in zip(v, model.sums, strict=True)) for v in x]
