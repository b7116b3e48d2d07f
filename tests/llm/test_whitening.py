"""Exact whitening against floating-point linear algebra, and the exact spectrum by itself."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tidewater.llm.spectrum import coefficient_bound, combine, eigenvectors, polynomial_modulo, primes_below, real_roots
from tidewater.llm.whitening import whiten, whitened_embeddings_job


def _polynomial(matrix: np.ndarray) -> list[int]:
    primes = primes_below(1 << 31, coefficient_bound(int(np.trace(matrix)), len(matrix)))
    return combine((p, polynomial_modulo(matrix, p).tolist()) for p in primes)


def test_polynomial_and_roots_of_known_matrices():
    # Eigenvalues 0, 3, 3 and 10; the first column starts with zeros, so rows must be swapped.
    matrix = np.diag([10, 3, 0, 3])
    assert _polynomial(matrix) == [0, -90, 69, -16, 1]
    assert [float(r) for r in real_roots(_polynomial(matrix), 9)] == pytest.approx([10, 3, 3])
    assert real_roots([0, 0, 1], 9) == []
    mixed = np.array([[2, 1], [1, 2]]) * 10**15
    assert _polynomial(mixed) == [3 * 10**30, -4 * 10**15, 1]
    assert [float(r) for r in real_roots(_polynomial(mixed), 1)] == pytest.approx([3e15])


def test_eigenvectors_of_close_roots():
    # The two largest eigenvalues differ in the eighth digit only.
    angle = np.array([[3, 4], [-4, 3]])
    matrix = (angle @ np.diag([100000001, 100000000]) @ angle.T).tolist()
    roots = [Fraction(25 * 100000001), Fraction(25 * 100000000)]
    assert np.abs(eigenvectors(matrix, roots)) == pytest.approx(np.array([[0.6, 0.8], [0.8, 0.6]]), abs=1e-15)


@pytest.mark.parametrize("rows,size,components", [(300, 7, 4), (5, 6, 32)])
def test_whitened_vectors_equal_linear_algebra(spark, rows, size, components):
    draw = np.random.default_rng(3)
    values = (draw.standard_normal((rows, size)) * np.arange(1, size + 1)).astype(np.float32)
    made = [(i, v.tolist(), "x", 0) for i, v in enumerate(values)]
    odd = [(-1, None, "", 1), (-2, [], "", 1), (-3, [1.0] * (size - 1) + [None], "", 1), (-4, [float("nan")] * size, "", 1)]
    odd += [(-5, [float("inf")] * size, "", 1), (-6, [1.0, 2.0], "", 1), (-7, [1e30] * size, "", 1), (None, values[0].tolist(), "", 1)]
    found = whiten(spark.createDataFrame(made + odd, "vec_id int, embedding array<float>, n string, component int"), components).collect()

    x = np.floor(64.0 * np.vstack([values, values[:1]]).astype(float)) + 1_000_000
    n = len(x)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    kept = min(components, size, rows - 1)
    variance, axes = variance[::-1][:kept], axes[:, ::-1][:, :kept]
    white = (x - x.mean(axis=0)) @ axes / np.sqrt(variance)
    assert len(found) == n * kept and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    got = np.full((rows + 1, kept), np.nan)
    exact = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for r in found:
        row = rows if r.vec_id is None else r.vec_id
        got[row, r.component - 1] = r.whitened
        assert int(r.deviation) == int(exact[row])
        assert r.explained == pytest.approx(variance[r.component - 1] / np.trace(np.cov(x.T, bias=True)))
    signs = np.sign((got * white).sum(axis=0))
    assert got * signs == pytest.approx(white, abs=1e-8)


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [(0, [1e9, 0.0]), (1, [-1e9, 1.0]), (2, [5.0, 7.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).where("component = 1").collect()
    x = [[int(64 * v) for v in r] for _, r in rows]
    for r in found:
        assert int(r.deviation) == sum((3 * x[r.vec_id][i] - sum(v[i] for v in x)) ** 2 for i in range(2))


def test_all_embeddings_are_whitened(spark, odd_dir):
    found = whitened_embeddings_job(spark, odd_dir)
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding IS NOT NULL AND NOT exists(embedding, v -> v IS NULL OR isnan(v))")
    assert found.count() == 32 * usable.count()
    assert found.selectExpr("max(identity_error)").first()[0] < 1e-4
    assert dict(found.dtypes)["deviation"] == "bigint"
