"""Whitening against a dense computation over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from deskhouse.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n int, weight string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in rows], SCHEMA)


def by_hand(x, weights, most):
    """Whitened rows, shares of the variance: components may have either sign."""
    n, mean = weights.sum(), weights @ x / weights.sum()
    covariance = (x - mean).T @ ((x - mean) * weights[:, None]) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return (x - mean) @ axes / np.sqrt(values), values / np.trace(covariance)


@pytest.mark.parametrize("by_count", [True, False])
def test_equal_vectors_are_weighed_and_all_rows_kept(spark, by_count):
    # made-up vectors; one of them fills a third of the table, under repeated and NULL ids
    v = np.random.default_rng(3).standard_normal((400, 10)).astype(np.float32)
    v[:130] = v[0]
    ids = [None, None, 5, 5, *range(4, 400)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 10), (903, [float("-inf")] * 10)]
    got = whiten(table(spark, [*zip(ids, v.tolist(), strict=True), *odd]), 4, by_count).toPandas()
    assert len(got) == 4 * 400 and got.vec_id.isna().sum() == 8 and (got.vec_id == 5).sum() == 4 * 3

    x = np.floor(1024 * v.astype(float)) + 100_000
    weights = np.ones(400) if by_count else np.r_[1, np.zeros(129), np.ones(270)]
    white, share = by_hand(x, weights, 4)
    n, whole = int(weights.sum()), x.astype(int)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    for i in (3, 200, 399):
        own = got[got.vec_id == ids[i]].sort_values("component").tail(4) if i > 3 else got[got.vec_id.isna()].sort_values("component")[::2]
        at = i if i > 3 else 0
        assert np.allclose(np.abs(own.whitened), np.abs(white[at])) and np.allclose(own.explained, share)
        total = (whole * weights.astype(int)[:, None]).sum(axis=0)
        assert set(own.deviation) == {int(((n * whole[at] - total) ** 2).sum())}


def test_vectors_that_do_not_vary(spark):
    alike = whiten(table(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect()
    assert len(alike) == 4 and {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in alike} == {(0, None, None, 0.0)}
    flat = whiten(table(spark, [(1, [0.0, 1.0]), (2, [1.0]), (3, [2.0, 0.0])])).where("component = 2").collect()
    assert len(flat) == 3  # the shorter vector counts as (1, 0)
    line = whiten(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 0.0])])).collect()
    assert {(r["component"], r["whitened"] is None, r["explained"]) for r in line} == {(1, False, 1.0), (2, True, 0.0)}


def test_no_vectors(spark):
    assert whiten(table(spark, [])).count() == whiten(table(spark, [(1, None), (2, [])])).count() == 0


def test_sums_beyond_64_bits_are_null(spark):
    far = whiten(table(spark, [(i, [1e9 if i else -1e9, float(i)]) for i in range(3)]), 1)
    assert {r["deviation"] for r in far.collect()} == {None}
