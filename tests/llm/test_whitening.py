"""Whitening against numpy's eigenvalues, on built matrices and vectors."""

from __future__ import annotations

import numpy as np
import pytest

from thermotide.llm import whitening

SPECTRA = {
    "spread": np.linspace(1, 90, 24),
    "equal": [5.0] * 6 + [3.0] * 9 + [0.5],
    "few dimensions used": [4.0, 1.0] + [0.0] * 10,
    "hardly apart": 1 + 1e-9 * np.arange(20),
    "tiny": np.repeat(np.arange(1, 6) * 1e-7, 3),
    "one": [3.0],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    values = np.sort(np.asarray(SPECTRA[name], dtype=float))[::-1]
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 8)
    assert len(found) == min(8, np.count_nonzero(values))
    np.testing.assert_allclose(found, values[: len(found)], rtol=1e-12, atol=1e-13 * values[0])
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * values[0])
    for shift in (values[0] * 1.5, values.mean() + values[0] / 64, -1.0):
        assert whitening.count_below(matrix, shift) == (np.linalg.eigvalsh(matrix) < shift).sum()


def test_whitened_vectors_have_unit_covariance(spark):
    rand = np.random.default_rng(6)
    good = rand.standard_normal((300, 6)) @ rand.standard_normal((6, 6)) + 1e6
    odd = [None, [], [1.0, None, 3.0, 4.0, 5.0, 6.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "old") for i, v in enumerate([*good.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit_whitening(table, components=4)
    whitened = whitening.whiten(table, model)
    got = {r["vec_id"]: r["whitened"] for r in whitened.collect()}
    assert all(got[i] is None for i in range(300, 306)) and len(got) == 306
    values, vectors = np.linalg.eigh(np.cov(good.T, bias=True))
    want = (good - good.mean(axis=0)) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    np.testing.assert_allclose(np.abs([got[i] for i in range(300)]), np.abs(want), atol=1e-6)
    assert whitening.identity_error(whitened, model) < 1e-6
    assert abs(model.trace / values.sum() - 1) < 1e-6


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(table)
    assert model is None and whitening.whiten(table, model).first()["whitened"] is None
    same = spark.createDataFrame([(1, [2.0, 3.0])] * 3, table.schema)
    model = whitening.fit_whitening(same)
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[]] * 3
