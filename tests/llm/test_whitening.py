"""Whitening against plain linear algebra, and the exact polynomial and its roots against small known cases."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, primes_below, whiten

COLUMNS = "vec_id long, embedding array<double>"


def plain_polynomial(matrix):
    """Coefficients, lowest first, by the traces of powers."""
    size = len(matrix)
    coefficients, power = [Fraction(1)], np.identity(size, int).astype(object)
    for k in range(1, size + 1):
        power = matrix @ power
        coefficients.append(Fraction(-int(power.trace()), k))
        power = power + np.identity(size, int).astype(object) * coefficients[-1]
    return coefficients[::-1]


def by_row(table, **options):
    rows = {}
    for r in whiten(table, **options).collect():
        rows.setdefault(r.vec_id, {})[r.component] = r
    return rows


def test_primes():
    assert [p for p in primes_below(200)] == [p for p in range(199, 61, -1) if all(p % q for q in range(2, p))]


def test_polynomial_and_roots(spark):
    rng = random.Random(2)
    for size, rank in [(1, 1), (2, 2), (6, 6), (7, 3)]:
        part = np.array([[rng.randrange(-10**9, 10**9) for _ in range(rank)] for _ in range(size)], object)
        matrix = part @ part.T
        polynomial = characteristic_polynomial(spark, matrix)
        assert polynomial == plain_polynomial(matrix)
        roots = largest_roots(polynomial, size)
        assert len(roots) == rank
        assert np.allclose([r / 2**64 for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1][:rank], rtol=1e-6)


def test_repeated_roots():
    # (x - 3)**3 (x - 1) x
    polynomial = [0, 27, -54, 36, -10, 1]
    assert largest_roots(polynomial, 5) == [3 << 64] * 3 + [1 << 64]
    vectors = null_vectors(np.diag([1, 3, 3, 0, 3]).astype(object), [3 << 64] * 3 + [1 << 64])
    assert np.allclose(vectors.T @ vectors, np.identity(4)) and np.allclose(vectors[[0, 3], :3], 0)


def test_against_linear_algebra(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]
    copies = [(1000 + i, vectors[7].tolist()) for i in range(200)]  # copies of one vector weigh once
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + copies, COLUMNS)
    x = np.floor(vectors * 64)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    want = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = by_row(table, components=4)
    assert len(got) == 500
    signs = np.sign([got[0][c].whitened * want[0, c - 1] for c in range(1, 5)])
    for i in range(n):
        assert np.allclose([got[i][c].whitened for c in range(1, 5)], want[i, :4] * signs, atol=1e-9)
        assert {r.deviation for r in got[i].values()} == {int(((n * x[i] - sums) ** 2).sum())}
    first = got[0]
    assert first.keys() == {1, 2, 3, 4} and {r.n for r in first.values()} == {n}
    assert np.allclose([first[c].explained for c in range(1, 5)], values[::-1][:4] / values.sum())
    assert first[1].identity_error < 1e-9
    assert all(got[1000 + i][1].whitened == got[7][1].whitened for i in range(200))


def test_odd_rows(spark):
    rows = [(i, v) for i, v in enumerate([[1.0, 0.0, 7.0], [-1.0, 0.0, 7.0], [0.0, 1.0, 7.0], [0.0, -1.0, 7.0]])]
    odd = [(10, None), (11, []), (12, [1.0, None, 7.0]), (13, [float("nan"), 1.0, 7.0]), (14, [1.0, float("inf"), 7.0]),
           (15, [1.0, 2.0]), (16, [1e300, 0.0, 7.0])]
    table = spark.createDataFrame(rows + [rows[0], (None, rows[1][1])] + odd, COLUMNS).withColumn("component", F.lit("x"))
    out = whiten(table).collect()
    # Two directions have the same variance, the third has none.
    assert sorted((r.component, r.vec_id) for r in out if r.vec_id is not None) == [(c, i) for c in (1, 2) for i in (0, 0, 1, 2, 3)]
    assert len(out) == 12
    assert all(r.explained == pytest.approx(0.5) and r.identity_error < 1e-9 and r.n == 4 for r in out)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id = 0")).count() == 0


def test_values_beyond_64_bits(spark):
    table = spark.createDataFrame([(i, [(-1.0) ** i * 2.0**52 * (i + 1)]) for i in range(9)], COLUMNS)
    out = whiten(table).collect()
    assert len(out) == 9 and all(r.deviation is None and r.explained == 1 and r.identity_error < 1e-9 for r in out)
