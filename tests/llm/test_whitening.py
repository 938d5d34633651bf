"""Whitened vectors against numpy's eigenvectors and exact sums."""

import numpy as np
import pytest

from muniflow.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def covariance(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 30, 40) ** 2, np.array([5.0] * 6 + [1.0] * 6 + [0.0] * 4), np.array([3, 3 - 1e-9, 3 - 2e-9, 1, 1e-6, 0]),
    np.array([7.0]), np.array([1e-9, 2e-9]), np.r_[1e9, np.ones(20)], np.random.default_rng(2).random(90)])
def test_eigenpairs(values):
    matrix = covariance(values)
    matrix = (matrix + matrix.T) / 2
    got, vectors = leading_eigenpairs(matrix, 32)
    want = np.sort(values[values > 1e-12 * values.sum()])[::-1][:32]
    np.testing.assert_allclose(got, want, atol=1e-12 * values.sum())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * got, atol=1e-12 * values.sum())


def test_counts_are_those_of_the_spectrum():
    values = np.arange(12.0)
    assert count_above(*tridiagonal(covariance(values)), np.array([-1, 0.5, 3.5, 20])).tolist() == [12, 11, 8, 0]


def odd_rows(plain):
    return [(900, None, 0, "x"), (901, [None, *plain[1:]], 0, "x"), (902, [float("nan"), *plain[1:]], 0, "x"), (903, [float("inf"), *plain[1:]], 0, "x"),
            (904, [], 0, "x"), (905, plain[:3], 0, "x"), (None, plain, None, None), (0, plain, 0, "x"), (0, plain, 0, "x")]


@pytest.mark.parametrize("scale", [1, 1e6])
def test_whitened_vectors_equal_numpy(spark, scale):
    size, rng = 40, np.random.default_rng(3)
    mixed = rng.normal(size=(200, size)) @ rng.normal(size=(size, size)) * scale + 5
    data = [(i, [float(np.float32(c)) for c in v], 1, "x") for i, v in enumerate(mixed)]
    data += odd_rows(data[0][1])
    got = whitened_vectors(spark.createDataFrame(data, SCHEMA).repartition(5)).collect()
    fit = [(i, v) for i, v, *_ in data if v and len(v) == size and None not in v and np.isfinite(v).all()]
    x = np.floor(64 * np.array([v for _, v in fit])).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    deviations = {}
    for (i, _), row in zip(fit, x, strict=True):
        deviations.setdefault(i, sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total, strict=True)))
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = centred @ vectors / np.sqrt(values)
    assert len(got) == 32 * n
    place = {i: k for k, (i, _) in enumerate(fit)}
    table = np.zeros((n, 32))
    for r in got:
        table[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == deviations[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / np.trace(centred.T @ centred / n)) < 1e-9
    known = sorted(set(place.values()))
    signs = np.sign((table[known] * want[known]).sum(0))
    np.testing.assert_allclose(table[known] * signs, want[known], atol=1e-6)


def test_nothing_to_scale(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0], 0, "x")] * 3, SCHEMA)).count() == 0
