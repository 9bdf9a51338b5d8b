"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recordclean.llm import whitening
from recordclean.llm.whitening import orthogonalise, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def made_up_rows(count=300, length=12):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(count, length)) * np.linspace(0.1, 1.5, length) + rng.normal(size=(count, 1))
    return [(i, v.tolist(), "x") for i, v in enumerate(vectors)]


def check(spark, rows, parts=5):
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(parts)).toPandas()
    used = [r for r in rows if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in r[1]] for r in used])
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(8, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == n * kept
    deviation = {r[0]: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for r, row in zip(used, x)}
    assert all(got.deviation == got.vec_id.map(deviation)) and set(got.n) == {n}
    for c in range(kept):
        mine = got[got.component == c + 1].set_index("vec_id").whitened.loc[[r[0] for r in used]].to_numpy()
        want = centred @ axes[:, c] / np.sqrt(values[c])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-8
        assert got[got.component == c + 1].explained.iloc[0] == pytest.approx(values[c] / values.sum(), rel=1e-10)
    assert got.identity_error.max() < 1e-8


def test_equal_to_a_plain_eigendecomposition(spark, monkeypatch):
    broken = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [1.0] * 11 + [float("-inf")], None)]
    check(spark, made_up_rows() + broken)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    check(spark, made_up_rows(), parts=7)


def test_dependent_and_constant_dimensions(spark):
    rows = [(i, [v[0], v[1], v[0], 0.5, v[2]], "x") for i, v, _ in made_up_rows()]
    check(spark, rows)


def test_badly_scaled_rows_come_out_orthonormal():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(500, 6)) @ np.diag(10.0 ** np.arange(-6, 6, 2))
    r = orthogonalise(lambda solve: (rows @ solve).T @ (rows @ solve), 500, 6)
    assert np.allclose(np.linalg.svd(r)[1], np.linalg.svd(rows)[1], rtol=1e-6)


def test_deviation_beyond_a_long_is_null():
    whole, sums = np.array([[3e9, 1.0], [1.0, 2.0]]), np.array([3e9 + 1, 3.0])
    assert whitening.deviations(whole, 2, sums).to_pylist() == [(6 * 10**9 - 3 * 10**9 - 1) ** 2 + 1, (2 - 3 * 10**9 - 1) ** 2 + 1]
    assert whitening.deviations(whole * 4, 2, sums * 4).to_pylist() == [None, None]


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [], "x"), (2, None, "x")], SCHEMA)).count() == 0
