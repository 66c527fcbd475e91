"""Whitened vectors against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from patchledger.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, x string, component string"


def whitened(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)
    return whitening.whiten_vectors(table, **options).toPandas()


def test_against_eigenvectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1 + 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [float("inf")] * 12)]
    got = whitened(spark, rows + odd + [(950 + i, rows[0][1]) for i in range(40)])
    x = np.floor(256 * data).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * 340 and set(got.vec_id) == {*range(300), *range(950, 990)}
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[range(300)].to_numpy()
    signs = np.sign((wide * expected).sum(axis=0))
    assert np.abs(wide * signs - expected).max() < 1e-10
    first = got[got.component == 1].set_index("vec_id").loc[range(300)]
    assert (first.deviation == ((n * x - sums) ** 2).sum(axis=1)).all() and (first.n == n).all()
    assert np.allclose(got.groupby("component").explained.first(), values[:4] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10


def test_equal_variances(spark):
    # Seven dimensions with the variances 9, 9, 9, 4, 1, 1, 1: the first three are as good.
    scales = np.sqrt([9, 9, 9, 4, 1, 1, 1])
    points = np.concatenate([np.diag(scales), -np.diag(scales)])
    got = whitened(spark, list(enumerate(np.round(points * 64).tolist())))
    explained = got.groupby("component").explained.first().tolist()
    assert explained == pytest.approx(np.array([9, 9, 9, 4]) / 34, rel=1e-2)
    assert got.identity_error.max() < 1e-10


def test_few_vectors(spark):
    assert whitened(spark, []).empty and whitened(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]).empty
    assert whitened(spark, [(1, []), (2, None)]).empty
    # Two different vectors span one direction; the shorter one is padded with zeros.
    got = whitened(spark, [(1, [1.0, 0.0, 0.5]), (2, [1.0]), (None, [1.0])])
    assert sorted(got.whitened.abs().round(9)) == [1, 1, 1] and set(got.component) == {1}
    with pytest.raises(ValueError, match="entries"):
        whitened(spark, [(1, [1e9])])


def test_large_sums_stay_exact(spark):
    big = 8e6
    got = whitened(spark, [(i, [big - i, float(i)]) for i in range(5)], most=1)
    x = np.array([[int(256 * (big - i)), 256 * i] for i in range(5)], dtype=object)
    assert sorted(got.deviation) == sorted(((5 * x - x.sum(axis=0)) ** 2).sum(axis=1))
