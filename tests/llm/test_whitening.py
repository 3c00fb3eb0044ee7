import math

import numpy as np
import pytest

from freshlake.llm.spectrum import Spectrum, secular_roots
from freshlake.llm.whitening import whiten


def test_secular_roots_are_eigenvalues():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 40):
        poles, z = np.sort(rng.uniform(0, 1e6, n)), rng.normal(size=n) * 10.0 ** rng.integers(-3, 4, n)
        roots, gaps = secular_roots(poles, z * z)
        assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z)), rtol=1e-12, atol=1e-6)
        assert np.allclose(gaps, poles - roots[:, None], atol=1e-6)


def test_spectrum_follows_points():
    """Far from zero, with repeated points, a constant entry and entries that depend on each other."""
    rng = np.random.default_rng(4)
    points = np.floor(1024 * rng.normal(size=(300, 12)) * np.linspace(0.01, 1, 12)) + 100_000
    points[40:80], points[:, 3], points[:, 5] = points[40], 7, points[:, 6]
    for parts in ([300], [1, 299], [150, 0, 150]):
        whole, start = Spectrum.empty(12), 0
        for size in parts:
            part = Spectrum.empty(12)
            for x in points[start : start + size]:
                part.add(x)
            whole.merge(part)
            start += size
        away = points - points.mean(axis=0)
        spread = away.T @ away
        assert whole.n == 300 and np.allclose(whole.mean, points.mean(axis=0), rtol=1e-13)
        assert np.abs(whole.vectors * whole.values @ whole.vectors.T - spread).max() < 1e-11 * spread.max()
        assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-12


def test_whitening_equals_dense_decomposition(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 10)) * np.linspace(0.05, 0.5, 10)
    vectors[7:30] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None] + [0.0] * 8, "x"), (902, [math.nan] * 10, "x"), (903, [math.inf] * 10, "x"), (904, [1.0, 2.0], "x"), (905, [], "x"), (None, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, key string").repartition(20)
    got = whiten(table, "vec_id", "embedding").collect()

    x = (np.floor(1024 * np.vstack([vectors, vectors[:1]])) + 100_000).astype(np.int64)
    n, away = len(x), x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(away.T @ away / n)
    want = away @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    assert len(got) == n * 8
    found = {(r.vec_id if r.vec_id is not None else 400, r.component): r for r in got}
    values = np.array([[found[i, k].whitened for k in range(1, 9)] for i in range(n)])
    assert np.allclose(values * np.sign((values * want).sum(axis=0)), want, atol=1e-9)
    for i in (0, 7, 399):
        r = found[i, 1]
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
        assert r.explained == pytest.approx(variances[-1] / variances.sum(), rel=1e-10) and r.identity_error < 1e-9


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, count in (([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [1.0, 3.0])], 2)):
        out = whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding")
        assert out.count() == count
        assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
