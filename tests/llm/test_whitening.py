"""Whitened embeddings against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from wordbond.llm.whitening import count_larger, tridiagonal, whiten


def random_covariance(eigenvalues: list[float], seed: int) -> np.ndarray:
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    return (axes * eigenvalues) @ axes.T


SPECTRA = [
    [5.0],
    [3.0, 1.0],
    [100.0, 1.0, 1.0, 1.0, 0.5, 1e-3],
    [2.0] * 7,
    [1 + 1e-9 * i for i in range(9)],
    [float(2**-i) for i in range(30)],
    [4.0, 4.0, 0.0, 0.0],
    list(np.random.default_rng(1).uniform(58, 107, 64)),
]


def test_counts_match_eigenvalues():
    matrix = random_covariance([9.0, 7.0, 7.0, 2.0, -1.0], 8)
    found = [count_larger(*tridiagonal(matrix), shift) for shift in (-2, 0, 3, 6.9, 7.1, 10)]
    assert found == [5, 4, 3, 3, 1, 0]
    assert count_larger(np.array([1.0, 2.0]), np.array([0.0]), 1.0) == 1


def test_whitened_vectors_match_direct_computation(spark):
    rng = np.random.default_rng(4)
    table = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 5
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(table)]
    odd = [(900, None, ""), (901, [1.0, None, 1, 1, 1, 1], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] + [0.0] * 5, ""),
           (904, [1.0], ""), (905, [], "")]
    odd = [(i, v and [None if c is None else float(c) for c in v], n) for i, v, n in odd]
    repeated = [rows[7], (None, rows[8][1], "no id")]
    got = whiten(spark.createDataFrame(rows + odd + repeated, "vec_id long, embedding array<double>, n string"), components=4).collect()

    x = np.floor(np.array([v for _, v, _ in rows + repeated]) * 64).astype(int)
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n
    by_id = {}
    for row in got:
        by_id.setdefault(row.vec_id, {})[row.component] = row
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
    deviation = ((n * x - total) ** 2).sum(axis=1)
    signs = {}
    for i in range(300):
        for component in range(1, 5):
            expected = (x[i] - total / n) @ axes[:, -component] / np.sqrt(values[-component])
            row = by_id[i][component]
            sign = signs.setdefault(component, np.sign(expected * row.whitened))
            assert row.deviation == deviation[i] and row.whitened * sign == pytest.approx(expected, abs=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.75])], "vec_id long, embedding array<float>")
    assert sorted(abs(r.whitened) for r in whiten(two).collect()) == [1.0, 1.0]
