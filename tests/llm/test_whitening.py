"""Whitening against a dense eigenvalue solver and against plain sums."""

import math

import numpy as np
import pytest

from tillsight.llm import whitening
from tillsight.llm.queries import whitened_vectors


def _matrix(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 2.0, 1.0, 0.5], [4.0, 4.0, 4.0, 1.0, 1.0, 0.0], [1.0] * 7, [3.0], [2.0, 2.0 - 1e-9, 1.0, 1e-9],
    [0.0, 0.0, 0.0], list(np.linspace(1e-6, 100, 70))])
def test_components_of_known_matrices(values):
    matrix = _matrix(values)
    found, vectors = whitening.principal_components(matrix, 16)
    expected = np.array([v for v in sorted(values, reverse=True)[:16] if v > 0])
    assert np.allclose(found, expected, rtol=0, atol=1e-13 * max(values, default=0))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values, default=0))


def test_diagonal_and_blocks():
    for matrix in (np.diag([1.0, 3.0, 2.0]), np.kron(np.eye(3), np.array([[2.0, 1.0], [1.0, 2.0]]))):
        found, vectors = whitening.principal_components(matrix, 16)
        assert np.allclose(found, np.sort(np.linalg.eigvalsh(matrix))[::-1])
        assert np.allclose(vectors @ matrix @ vectors.T, np.diag(found), atol=1e-13)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(1)
    sound = (draw.standard_normal((60, 20)) * np.linspace(0.1, 0.6, 20)).astype(np.float32).tolist()
    odd = [None, [None] * 20, [math.nan] + [0.0] * 19, [math.inf] + [0.0] * 19]
    return [(i, v) for i, v in enumerate(sound + sound[:15] + sound[:1] * 30 + odd)]


def test_job_equals_dense_solution(spark, rows, tmp_path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in rows[:105]}
    fit = np.array(sorted(set(x.values())))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = whitened_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 105 * 16
    white = np.zeros((105, 16))
    for r in found:
        assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
        white[r.vec_id, r.component - 1] = r.whitened
    expected = (np.array(list(x.values())) - fit.mean(axis=0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected * signs, atol=1e-9)


def test_few_directions_other_lengths_and_none(spark):
    schema = "vec_id long, vector array<double>, whitened string"
    flat = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [3.0, 2.0], "x"), (2, [3.0, 2.0], "x"), (3, [1.0], "x"), (4, [], "x")], schema)
    model = whitening.fit_whitening(flat, "vector")
    assert model.n == 2 and model.variances.tolist() == [1.0]
    assert sorted((r.vec_id, abs(r.whitened[0])) for r in whitening.whiten(flat, model, "vector").collect()) == [(1, 1.0), (2, 1.0), (2, 1.0)]
    for rows in ([], [(1, [1.0, 2.0], "x")], [(1, None, "x")]):
        some = spark.createDataFrame(rows, schema)
        model = whitening.fit_whitening(some, "vector")
        assert len(model.variances) == 0 and model.identity_error == 0
        assert all(r.whitened == [] for r in whitening.whiten(some, model, "vector").collect())
