"""Whitening against double-precision linear algebra, exact sums, and vectors that are hard to tell apart."""

from collections import defaultdict

import numpy as np
import pytest

from cuppa.llm.whitening import (characteristic_polynomial, component, largest_roots, polynomial_modulo, roots_above,
                                 scatter, whitened)

SCHEMA = "vec_id long, embedding array<float>, label int, x string, vector int"


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [None if c is None else float(c) for c in v], 0, "x", 1)
                                  for i, v in enumerate(vectors)], SCHEMA)


def test_polynomial_has_the_eigenvalues_as_roots(spark):
    rng = np.random.default_rng(4)
    half = rng.integers(-9, 9, (7, 5))
    matrix = (half @ half.T).astype(object)  # rank five: two roots are zero
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == np.rint(np.poly(matrix.astype(float))[::-1]).astype(int).tolist()
    values = np.sort(np.linalg.eigvalsh(matrix.astype(float)))[::-1]
    roots, bits = largest_roots(polynomial, 9)
    assert np.allclose([r / 2 ** bits for r in roots], values[:5], rtol=1e-12)
    assert roots_above(polynomial, int(values[2])) == 3
    assert polynomial_modulo(np.diag([1, 2, 3]).astype(object), 101).tolist() == [95, 11, 95, 1]


def test_equal_variances_give_components_at_right_angles():
    matrix = np.diag([5, 5, 5, 2]).astype(object)
    roots, bits = largest_roots([250, -275, 105, -17, 1], 3)  # (x - 5)^3 (x - 2)
    found = []
    for root in roots:
        found.append(component(matrix, root, bits, found))
    vectors = np.array(found, float)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15) and np.allclose(vectors[:, 3], 0, atol=1e-15)


def test_whole_result_equals_double_precision(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4
    rows = [*base.astype(np.float32).tolist(), *base[:40].astype(np.float32).tolist(), None, [], [1.0] * 6 + [0.5],
            [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    got = whitened(table(spark, rows)).collect()
    x = np.floor(base.astype(np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 340 * 4 and {r.n for r in got} == {n} and all(0 <= r.identity_error < 1e-9 for r in got)
    white = np.zeros((340, 4))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == ((n * x[r.vec_id % 300] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-12)
    signs = np.sign((white[:300] * expected).sum(axis=0))
    assert np.allclose(white[:300] * signs, expected, atol=1e-9) and np.allclose(white[300:], white[:40])


def test_large_entries_are_summed_exactly(spark):
    rows = [[2**20, -3.0], [2.0**50, 7.0], [-2.0**30, 2.0**40], [-1.0, 0.0]]
    points = [[int(256 * c) for c in row] for row in rows]
    found = scatter(spark.createDataFrame([(p,) for p in points], "x array<long>"), 2)
    sums = [sum(p[i] for p in points) for i in range(2)]
    assert found.sums.tolist() == sums
    assert found.matrix.tolist() == [[4 * sum(p[i] * p[j] for p in points) - sums[i] * sums[j] for j in range(2)]
                                     for i in range(2)]
    result = defaultdict(dict)
    for r in whitened(table(spark, [*rows, [3e38, 0.0]]).limit(4)).collect():
        result[r.vec_id][r.component] = r
    assert len(result) == 4 and int(result[1][1].deviation) == sum((4 * points[1][i] - sums[i]) ** 2 for i in range(2))


def test_tables_without_variance(spark):
    assert whitened(table(spark, [])).count() == 0
    assert whitened(table(spark, [None, []])).count() == 0
    assert whitened(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert {r.component for r in whitened(table(spark, [[1.0, 2.0], [2.0, 2.0]])).collect()} == {1}
