"""Whitening against an eigendecomposition of the covariance matrix, and the solver against known values."""

import numpy as np
import pytest

import hearth.llm.whitening as whitening
from hearth.llm.singular import right_vectors

SCHEMA = "vec_id long, embedding array<double>, n int, component string"


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    return whitening.whiten(table, **options).toPandas()


def orthogonal(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


@pytest.mark.parametrize("values", [[1.0], [5] * 6 + [2] * 5, [3, 2, 1, 0, 0, 0], 10.0 ** -np.arange(12), 1 + np.arange(9) * 1e-10, [0, 0]])
def test_known_singular_values(values):
    rng = np.random.default_rng(3)
    values = np.sort(np.array(values, float))[::-1]
    matrix = orthogonal(rng, len(values)) @ np.diag(values) @ orthogonal(rng, len(values))
    got, vectors = right_vectors(matrix, len(values))
    assert np.allclose(got, values, rtol=0, atol=1e-14 * max(values.max(), 1))
    kept = vectors.shape[1]
    assert kept == (values > 1e-14 * values.max()).sum()
    assert np.allclose(vectors.T @ vectors, np.eye(kept), atol=1e-11)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * got[:kept] ** 2, atol=1e-12)


def test_matches_the_covariance_matrix(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 3)
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(c) + 15625 for c in v]) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[5][1]) for i in range(50)]  # copies do not move the mean
    odd = [(2000, None), (2001, [1.0, None] * 3), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [1.0]), (2005, [])]
    out = found(spark, rows + odd, components=4)

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(out) == 4 * len(rows) and set(out["n"]) == {n} and out["identity_error"].max() < 1e-10
    by_row = out.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in rows]].to_numpy()
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(by_row * np.sign(by_row[0] * expected[0]), expected, atol=1e-9)
    assert np.allclose(out.groupby("component")["explained"].first(), values[:4] / values.sum())
    deviation = dict(zip(out["vec_id"], out["deviation"]))
    assert deviation == {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(rows, x)}


def test_tables_without_variance(spark):
    assert len(found(spark, [])) == 0
    assert len(found(spark, [(1, None)])) == 0
    assert len(found(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])) == 0
    line = found(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])
    assert sorted(line["whitened"].round(9)) == [-1, 1] and set(line["explained"]) == {1.0}


def test_beyond_64_bits(spark):
    rows = [(i, [2.0**22 * (i / 20 - 1), 0.0]) for i in range(40)]
    deviation = dict(zip(*found(spark, rows)[["vec_id", "deviation"]].to_numpy(object).T))
    whole = [int(64 * v[0] // 1) for _, v in rows]
    exact = [(40 * x - sum(whole)) ** 2 for x in whole]
    assert [None if deviation[i] is None or deviation[i] != deviation[i] else deviation[i] for i in range(40)] == [
        None if e >= 2**63 else pytest.approx(e, rel=1e-15) for e in exact]
    assert any(e >= 2**63 for e in exact)
