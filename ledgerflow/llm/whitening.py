"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Components are ``floor(scale * x)``, so sums over any number of vectors are
exact and the same in every order. Spark sums the products of all distinct
vectors into one integer matrix, whose size depends on the dimension alone.
Its characteristic polynomial is found modulo many primes, which tasks share,
by reduction to Hessenberg form, and joined by the Chinese remainder theorem.
All roots of this polynomial are real, so counting sign changes isolates them
exactly, repeated ones and zero included. Each component is then the null space
of the matrix less its root, by inverse iteration with 60 digits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved
from ledgerflow.llm.units import entries, in_units, moments, of_common_length

_DIGITS = 60
#: Binary places of the roots.
_PLACES = 64


def primes_below(top: int) -> Iterator[int]:
    """Primes under ``top`` (at most 2**31), the largest first."""
    for n in range((top - 2) | 1, 61, -2):
        odd, twos = n - 1, 0
        while not odd & 1:
            odd, twos = odd >> 1, twos + 1
        if all(any(pow(base, odd << i, n) in ((n - 1, 1) if i == 0 else (n - 1,)) for i in range(twos)) for base in (2, 3, 5, 7)):
            yield n


def characteristic_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial, lowest first, modulo each prime: one row for each."""
    size, each = len(matrix), np.arange(len(primes))
    p = np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    for k in range(size - 2):
        # Row operations clear column k below the subdiagonal; the inverse column operations keep the matrix similar.
        pivot = (h[:, k + 1 :, k] != 0).argmax(1) + k + 1
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        inverse = np.array([pow(a, -1, q) if a else 0 for a, q in zip(h[:, k + 1, k].tolist(), primes)], np.int64)
        factor = h[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p[:, None, None]) % p[:, None, None]
        moved = (factor[:, None, :] * h[:, :, k + 2 :] % p[:, None, None]).sum(2)
        h[:, :, k + 1] = (h[:, :, k + 1] + moved) % p[:, None]
    # The polynomial of each leading block follows from those of smaller ones.
    blocks = np.zeros((len(primes), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    below = np.zeros((len(primes), 0), np.int64)  # products of subdiagonal entries down to the current row
    for m in range(size):
        if m:
            below = np.concatenate([below, np.ones((len(primes), 1), np.int64)], 1) * h[:, m, m - 1, None] % p[:, None]
        part = -h[:, m, m, None] * blocks[:, m] % p[:, None]
        part[:, 1:] += blocks[:, m, :-1]
        weight = below * h[:, :m, m] % p[:, None]
        blocks[:, m + 1] = (part - (weight[:, :, None] * blocks[:, :m] % p[:, None, None]).sum(1)) % p[:, None]
    return blocks[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric matrix of integers (dtype object) without negative roots."""
    size = len(matrix)
    # No coefficient exceeds (1 + mean root) ** size; one bit more tells its sign.
    bits = size * math.log2(1 + int(matrix.trace()) // size + 1) + 2
    primes = []
    for prime in primes_below(1 << 31):
        primes.append(prime)
        bits -= math.log2(prime)
        if bits < 0:
            break

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                part = batch.column(0).slice(start, 16)
                rows = characteristic_residues(matrix, [primes[i] for i in part.to_pylist()])
                yield pa.RecordBatch.from_arrays([part, pa.array(list(rows), pa.list_(pa.int64()))], ["id", "residues"])

    tasks = max(1, min(len(primes) // 16, spark.sparkContext.defaultParallelism))
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "id long, residues array<long>").collect()
    product, total = math.prod(primes), [0] * (size + 1)
    for row in rows:
        prime = primes[row["id"]]
        rest = product // prime
        unit = rest * pow(rest, -1, prime)
        total = [t + r * unit for t, r in zip(total, row["residues"])]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


def largest_roots(polynomial: list[int], count: int, places: int = _PLACES) -> list[int]:
    """The ``count`` largest roots above zero, times ``2 ** places`` and rounded up, for a polynomial with real roots only.

    For such polynomials, sign changes of the coefficients around a point
    count the roots beyond it exactly.
    """
    size = len(polynomial) - 1
    scaled = [c << places * (size - i) for i, c in enumerate(polynomial)]

    def beyond(point: int) -> int:
        step, powers = 1, []
        for c in scaled:
            powers.append(c * step)
            step *= point or 1
        if point:
            powers.reverse()
            for last in range(size + 1, 1, -1):
                powers[:last] = accumulate(powers[:last])
        signs = [c > 0 for c in powers if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def odd_beyond(point: int) -> bool | None:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return None if not value else value < 0

    top = -scaled[size - 1] + 1  # the sum of all roots
    known, found = {0: beyond(0), top: 0}, []
    for nth in range(1, min(count, known[0]) + 1):
        low = max(t for t, n in known.items() if n >= nth)
        high = min(t for t, n in known.items() if n < nth)
        while high - low > 1:
            middle = (low + high) // 2
            if known.get(low, nth) - known.get(high, nth - 1) > 1:
                known[middle] = beyond(middle)
                is_beyond = known[middle] >= nth
            else:  # one root is left between the two, so the sign tells its side
                odd = odd_beyond(middle)
                is_beyond = odd is not None and odd == (nth % 2 == 1)
                known[middle] = nth if is_beyond else nth - 1
            low, high = (middle, high) if is_beyond else (low, middle)
        found.append(high)
    return found


def null_vectors(matrix: np.ndarray, roots: list[int], places: int = _PLACES) -> np.ndarray:
    """A unit vector for each root, as columns; those of equal or nearly equal roots are orthogonal."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = _DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(size, size)
        least = exact.trace() * Decimal(10) ** -_DIGITS
        for number, root in enumerate(roots):
            lower, order = exact - np.diag([Decimal(root) / (1 << places)] * size), np.arange(size)
            for k in range(size):
                best = k + max(range(size - k), key=lambda i: abs(lower[k + i, k]))
                lower[[k, best]], order[[k, best]] = lower[[best, k]], order[[best, k]]
                if abs(lower[k, k]) < least:
                    lower[k, k] = least
                lower[k + 1 :, k] /= lower[k, k]
                lower[k + 1 :, k + 1 :] -= lower[k + 1 :, k, None] * lower[None, k, k + 1 :]
            vector = np.array([Decimal(math.cos((i + 1) * (number + 1))) for i in range(size)], object)
            near = [v for v, other in zip(found, roots) if (other - root) << 50 <= root]
            for _ in range(4):
                vector = vector[order]
                for k in range(size):
                    vector[k] -= lower[k, :k] @ vector[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (lower[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / lower[k, k]
                for _ in range(2):
                    for other in near:
                        vector = vector - (vector @ other) * other
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(found), size).T


def _centred(units: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sum(x)`` exactly, as 64-bit values where these hold them."""
    if n * max(int(np.abs(units).max(initial=0)), 1) + max(map(abs, sums.tolist())) < 1 << 63:
        return units * n - sums.astype(np.int64)
    return units.astype(object) * n - sums


def _squares(centred: np.ndarray) -> list[int | None]:
    if centred.dtype != object and int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 1 << 63:
        return (centred**2).sum(1).tolist()
    return [s if s < 1 << 63 else None for s in (centred.astype(object) ** 2).sum(1)]


def _identity_error(fit: DataFrame, whitened: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = whitened(entries(batch, "units")) if batch.num_rows else np.zeros((0, size))
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["cell", "total"])

    rows = fit.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    return max(abs(row["total"] / n - (row["cell"] // size == row["cell"] % size)) for row in rows)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Each vector along the directions of greatest variance, each direction scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries count as
    ``floor(scale * x)``. Mean and covariance are those of the distinct vectors,
    so copies weigh once. Returns a row for each vector and component:
    ``vec_id``; ``component`` from 1, by falling variance; ``n``, the number of
    distinct vectors; ``deviation``, the sum of squares of ``n * x - sum(x)``,
    exact, null beyond 64 bits; ``whitened``; ``explained``, the component's
    share of the variance; and ``identity_error``, how far the covariance of all
    whitened vectors is from the identity.

    Left out are vectors that are null or empty, hold an entry that is null,
    not finite or beyond 64 bits, or have another length than most vectors (of
    equally common lengths, the greatest counts), and components without
    variance. Repeated rows stay; other columns are ignored.
    """
    spark = vectors.sparkSession
    units, size = of_common_length(in_units(vectors.select("vec_id", "embedding"), scale))
    fit = saved(units.select("units").distinct(), "distinct-vectors")

    n, sums, products = moments(fit, size)
    matrix = n * products - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if n else []
    axes = null_vectors(matrix, roots) / np.sqrt([math.ldexp(r, -_PLACES) for r in roots])
    explained = [r / (int(matrix.trace()) << _PLACES) for r in roots]
    error = _identity_error(fit, lambda x: _centred(x, n, sums).astype(float) @ axes, n, len(roots)) if roots else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not roots:
                continue
            centred = _centred(entries(batch, "units"), n, sums)
            of = pa.array(np.repeat(np.arange(batch.num_rows), len(roots)))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(of), pa.array(np.tile(np.arange(1, len(roots) + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * len(roots), n)), pa.array(_squares(centred), pa.int64()).take(of),
                pa.array((centred.astype(float) @ axes).ravel()), pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * len(roots), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return units.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                 "identity_error double")
