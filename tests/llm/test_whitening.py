"""Whitened components against numpy's own statistics, on made-up vectors."""

import numpy as np
import pytest

from sellerlake.llm import whitening


def test_bit_counts_give_the_exact_cross_products():
    r = np.random.default_rng(1)
    for spread, rows in ((1, 5), (200, 1000), (2**40, 70)):
        x = r.integers(-spread, spread, (rows, 6))
        x[:, 2] = 3
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_components_are_uncorrelated_and_of_unit_variance(spark):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(900, 7)) @ r.normal(size=(7, 7)) + 3).astype(np.float32)
    vectors[100:400] = vectors[5]  # copies count once
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 7), (1002, [float("nan")] * 7), (1003, [float("inf")] + [0.0] * 6), (1004, [])]
    short = [(2000, [1.0, 2.0]), (2001, [3.0, 2.0]), (2002, [5.0, 2.0]), (None, [5.0, 2.0]), (2002, [5.0, 2.0])]
    table = spark.createDataFrame([(*x, "x") for x in rows + odd + short], "vec_id bigint, embedding array<float>, n string").repartition(3)
    got = whitening.whiten(table, components=4).toPandas()

    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    main = got[got.vec_id < 1000].sort_values(["vec_id", "component"])
    assert len(main) == 4 * 900 and (main.n == len(fit)).all() and main.identity_error.max() < 1e-9
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = main.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(main.explained.to_numpy().reshape(-1, 4), values[::-1][:4] / values.sum())
    gaps = len(fit) * x - fit.sum(axis=0)
    assert main.deviation.to_numpy().reshape(-1, 4).T.tolist() == [(gaps**2).sum(axis=1).tolist()] * 4

    rest = got[~(got.vec_id < 1000)]  # two dimensions, the second without variance
    assert len(rest) == 10 and (rest.n == 3).all()
    assert rest[rest.component == 2].whitened.isna().all() and rest[rest.component == 2].explained.eq(0).all()
    assert sorted(rest[rest.component == 1].whitened.abs().round(6)) == pytest.approx([0, *[1.224745] * 4])
    assert whitening.whiten(table.limit(0)).count() == 0


def test_far_values_stay_exact_or_become_null():
    x = np.array([[2**40, 0], [-(2**40), 1], [0, 2]])
    found = whitening.Components(3, [0, 3], np.eye(2), np.ones(2), np.ones(2))
    assert whitening.deviations(x, found) == [None, None, 9]
    near = whitening.Components(3, [3, 3], np.eye(2), np.ones(2), np.ones(2))
    assert whitening.deviations(np.array([[1, 1], [2, 0]]), near) == [0, 18]
