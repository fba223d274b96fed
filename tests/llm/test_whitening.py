import numpy as np
import pytest

from stockrecon.llm.vectors import integer_vectors
from stockrecon.llm.whitening import Spectrum, add_outer_product, fit, secular_roots, whiten

SCHEMA = "vec_id long, embedding array<float>"


def test_outer_products_equal_a_full_decomposition():
    rng = np.random.default_rng(2)
    for width in (1, 2, 7, 40):
        whole = np.zeros((width, width))
        values, vectors = np.zeros(width), np.eye(width)
        for step in range(120):
            v = rng.normal(size=width) * 10.0 ** rng.integers(-6, 4)
            v = np.round(v) if step % 3 else v * (rng.random(width) < 0.3)  # many zeros, equal values
            if step % 10 == 9:
                v = vectors[:, rng.integers(width)] * 2  # lies in one eigenvector
            factor = rng.random()
            whole += factor * np.outer(v, v)
            values, vectors = add_outer_product(values, vectors, v, factor)
        assert np.allclose(values, np.linalg.eigvalsh(whole), atol=1e-12 * values.max())
        assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-12 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(width), atol=1e-12)


def test_long_streams_stay_exact():
    x = np.floor(np.random.default_rng(5).normal(size=(6000, 24)) * 8)
    x[:, 20:] = 0  # entries that never vary
    spectrum = Spectrum.empty(24)
    for row in x:
        spectrum.add(row)
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, np.cov(x.T, bias=True) * len(x), atol=1e-6)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(24), atol=1e-10)


def test_roots_next_to_a_pole():
    poles, weights = np.array([1.0, 2.0, 3.0, 1e6]), np.array([1e-30, 1.0, 1e-40, 1e-25])
    roots, away = secular_roots(poles, weights)
    assert (away != 0).all() and (np.diff(roots) > 0).all()
    assert np.allclose(1 + (weights / away).sum(1), 0, atol=1e-9)


def test_merged_spectra_equal_the_whole():
    x = np.random.default_rng(3).integers(-9, 9, (60, 5)) + [0, 1000, 0, 0, 0]
    parts = []
    for rows in (x[:1], x[1:20], x[20:]):
        parts.append(Spectrum.empty(5))
        for row in rows:
            parts[-1].add(row)
    one = Spectrum.empty(5)
    for part in parts:
        one.merge(part)
    assert one.n == 60 and np.allclose(one.mean, x.mean(0))
    assert np.allclose(one.vectors * one.values @ one.vectors.T, np.cov(x.T, bias=True) * 60)


def whitened(spark, rows, components=16):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 64, 1_000_000)
    model = fit(vectors, components)
    return model, model and {r.id: r.whitened for r in whiten(vectors, model).collect()}


def test_equals_a_decomposition_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    x[::3] = x[0]  # a third of the rows are copies, which count once
    model, got = whitened(spark, [(i, v.tolist()) for i, v in enumerate(x)])
    whole = np.floor(64 * x.astype(float)) + 1_000_000
    distinct = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (whole - distinct.mean(0)) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    result = np.array([got[i] for i in range(len(x))])
    signs = np.sign((result * expected).sum(0))
    assert model.n == len(distinct) and model.sums == distinct.sum(0).astype(int).tolist()
    assert np.allclose(result * signs, expected, atol=1e-9)
    assert model.explained == pytest.approx((values[::-1] / values.sum())[:16].tolist(), rel=1e-9)
    assert model.identity_error < 1e-9


def test_odd_vectors(spark):
    model, got = whitened(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0]), (3, None), (4, [None, 1.0]),
                                  (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0])])
    assert model.n == 2 and model.explained == [1.0]
    assert {i: abs(v[0]) for i, v in got.items()} == {1: 1.0, None: 1.0}
    model, got = whitened(spark, [(1, [1.0, 2.0])])
    assert model.explained == [] and got == {1: []}
    assert whitened(spark, [(1, None)]) == (None, None)
    assert whitened(spark, []) == (None, None)
