"""Whitening: eigenvectors of clustered spectra, and components against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest

from fraglens.llm import whitening
from fraglens.llm.queries import whitened_embeddings
from tests.conftest import data_dir


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5], [1, 1, 1, 1, 1], [1e9, 1, 1e-3, 0, 0], [0, 0, 0, 0, 0], [3 + 1e-12, 3, 2, 1e-8, 0]])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    matrix = turn * np.array(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    size = max(values) or 1
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-14) and (np.diff(found) <= 1e-14 * size).all()
    assert np.allclose(matrix @ axes, axes * found, atol=4e-15 * size, rtol=0)


def test_components_match_a_direct_solution(spark):
    random = np.random.default_rng(2)
    rows = np.floor(random.standard_normal((400, 6)) @ np.diag([9, 9, 5, 3, 2, 1]) * 8) + 1_000_000
    rows[200:260] = rows[0]
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [1.0, None] * 3), (904, [3.0, 4.0])]
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)] + odd + [(5, rows[5].tolist())], "node long, vector array<double>").selectExpr("*", "'x' whitened", "1 n")
    found = {r.node: r for r in whitening.whiten(table, whitening.fit_whitening(table, 4)).collect()}
    distinct = np.unique(rows, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (rows - distinct.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([found[k].whitened for k in range(400)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-7) and (np.sign(white * expected).sum(0).__abs__() > 390).all()
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum()) and found[0].identity_error < 1e-12
    n, sums = len(distinct), distinct.sum(0)
    assert all(found[k].n == n and found[k].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(rows[k], sums)) for k in range(400))
    assert set(found) == {*range(400), 904} and found[904].whitened == [None, None] and found[904].explained == [0, 0]


def test_no_vectors(spark):
    table = spark.createDataFrame([], "node long, vector array<double>")
    assert whitening.whiten(table, whitening.fit_whitening(table)).isEmpty()


def test_study_vectors_are_white(spark):
    found = whitened_embeddings(spark, data_dir("odd")).toPandas()
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape[1] == 16 and np.abs(np.cov(white.T, bias=True) - np.eye(16)).max() < 1e-9
