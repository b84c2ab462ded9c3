"""Whiten vectors by exact principal components.

Vectors are read on a grid of whole numbers, so their scatter matrix is one of
whole numbers too and can be had without any rounding. Its characteristic
polynomial is found modulo many primes, each by reduction to Hessenberg form, and
put together by the Chinese remainder theorem. All roots of that polynomial are
real, so by Descartes' rule the changes of sign among the coefficients of
p(x + a) are exactly the roots above a: bisection isolates every variance to any
precision. Inverse iteration then finds the null space of the matrix less that
variance, which is the component.

Spark sums the scatter and works out the primes; what reaches the driver depends
on the number of dimensions only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuppa.llm.shared import staged

#: Variances are isolated to this share of the total variance, a power of two; closer ones count as equal.
_RESOLUTION = 160
#: Decimal digits of the inverse iteration.
_DIGITS = 120
#: Bits of a limb: products of two limbs, summed over a chunk of rows, are exact in double precision.
_LIMB, _CHUNK = 20, 4096
_LONG_END = float(1 << 63)


def on_grid(column: pa.Array, size: int, grid: int) -> np.ndarray:
    """``floor(grid * c)`` for every component of vectors of ``size``; beyond the range of a long, its nearest end."""
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) * grid)
    inside = np.where(np.abs(scaled) < _LONG_END, scaled, 0).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.where(scaled >= _LONG_END, ends.max, np.where(scaled < -_LONG_END, ends.min, inside))


def _limbs(x: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as sums of limbs times powers of 2**_LIMB; the last limb holds the sign."""
    out = []
    while np.abs(x.astype(np.float64)).max(initial=0) >= 1 << _LIMB:
        out.append((x & ((1 << _LIMB) - 1)).astype(np.float64))
        x = x >> _LIMB
    return [*out, x.astype(np.float64)]


@dataclass
class Scatter:
    """Sums over the distinct vectors, all exact: their number, S, and n times the sum of squares less S S'."""

    n: int
    sums: np.ndarray  # Python integers
    matrix: np.ndarray  # Python integers; n * n times the covariance


def scatter(points: DataFrame, size: int) -> Scatter:
    """Sum up ``x`` of all rows: partial sums leave each task, and Spark adds them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}  # by power of the limb base; row and column 0 stand for the number 1
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, size)
            for at in range(0, len(x), _CHUNK):
                part = x[at:at + _CHUNK]
                limbs = [np.column_stack([np.full(len(part), i == 0, float), limb]) for i, limb in enumerate(_limbs(part))]
                for i, left in enumerate(limbs):
                    for j, right in enumerate(limbs):
                        product = (left.T @ right).astype(np.int64)
                        total[i + j] = total[i + j] + product if i + j in total else product
        for power, matrix in total.items():
            i, j = np.nonzero(matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(i.size, power)), pa.array(i), pa.array(j), pa.array(matrix[i, j])], ["power", "i", "j", "v"])

    parts = points.select("x").mapInArrow(add, "power long, i long, j long, v long")
    entries = parts.groupBy("power", "i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    total = np.full((size + 1, size + 1), 0, object)
    for row in entries:  # (size + 1) squared entries, times the few powers
        total[row.i, row.j] += int(row.v) << _LIMB * row.power
    n, sums = total[0, 0], total[0, 1:]
    return Scatter(n, sums, n * total[1:, 1:] - np.outer(sums, sums))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo the prime ``p`` < 2**31, constant term first."""
    h, size = np.array(matrix % p, np.int64), len(matrix)
    for k in range(1, size - 1):  # similar matrices throughout; below the first subdiagonal all becomes zero
        pivot = k + int(np.argmax(h[k:, k - 1] != 0))
        if not h[pivot, k - 1]:
            continue
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks, by size
    polynomials[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else below
        new = -(weights[:, None] * polynomials[:k + 1] % p).sum(axis=0)
        new[1:] += polynomials[k, :-1]
        polynomials[k + 1] = new % p
    return polynomials[size]


def _is_prime(n: int) -> bool:
    """Exact for odd numbers of 32 bits."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of det(x - matrix), constant term first, for a matrix of integers without negative roots."""
    size = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size  # the roots are not negative, so no coefficient is larger
    primes, product, candidate = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([polynomial_modulo(matrix, primes[i])])],
                                                 ["i", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "i long, coefficients array<long>").collect()
    total = [0] * (size + 1)
    for row in found:
        p = primes[row.i]
        unit = product // p * pow(product // p, -1, p)
        total = [t + c * unit for t, c in zip(total, row.coefficients)]
    return [t % product if t % product <= product // 2 else t % product - product for t in total]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``, with multiplicity; exact, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += a * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The largest roots times 2**bits, and ``bits``: each lies within one unit above the number given."""
    size = len(polynomial) - 1
    trace = -polynomial[-2]
    bits = max(0, _RESOLUTION - trace.bit_length())
    fine = [c << bits * (size - i) for i, c in enumerate(polynomial)]
    known = {0: roots_above(fine, 0), (trace << bits) + 1: 0}  # bounds that all roots share
    roots = []
    for nth in range(1, min(count, known[0]) + 1):
        low = max(a for a, above in known.items() if above >= nth)
        high = min(a for a, above in known.items() if above < nth)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(fine, middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        roots.append(low)
    return roots, bits


def component(matrix: np.ndarray, root: int, bits: int, others: list[np.ndarray]) -> np.ndarray:
    """A unit vector of the null space of ``matrix`` less its root, at right angles to ``others``.

    Decimal numbers throughout. The first entry that is not tiny is positive.
    """
    size = len(matrix)
    with localcontext(prec=_DIGITS):
        shift = (Decimal(root) + Decimal("0.5")) / (1 << bits)
        rows = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        rows[np.arange(size), np.arange(size)] -= shift
        order = np.arange(size)
        for k in range(size):  # triangular factors, with the largest pivot of each column
            best = k + int(np.argmax([abs(v) for v in rows[k:, k]]))
            rows[[k, best]], order[[k, best]] = rows[[best, k]], order[[best, k]]
            if not rows[k, k]:
                rows[k, k] = Decimal(1).scaleb(-_DIGITS)
            rows[k + 1:, k] = rows[k + 1:, k] / rows[k, k]
            rows[k + 1:, k + 1:] -= np.outer(rows[k + 1:, k], rows[k, k + 1:])
        start = np.random.Generator(np.random.PCG64(len(others))).integers(1, 1000, size)
        vector = np.array([Decimal(int(v)) for v in start], object)
        for _ in range(3):
            for other in others:
                vector = vector - other * (other @ vector)
            vector = vector[order]
            for k in range(1, size):
                vector[k] -= rows[k, :k] @ vector[:k]
            for k in range(size - 1, -1, -1):
                vector[k] = (vector[k] - rows[k, k + 1:] @ vector[k + 1:]) / rows[k, k]
            vector = vector / (vector @ vector).sqrt()
        for other in others:
            vector = vector - other * (other @ vector)
        vector = vector / (vector @ vector).sqrt()
        return vector if next(v for v in vector if abs(v) > Decimal("1e-9")) > 0 else -vector


@dataclass
class Whitening:
    """What one vector needs to be whitened."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each, divided by the square root of its variance
    explained: list[float]

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum of squares of ``n * x - sums`` for every row, exact."""
        small = int(np.abs(x.astype(np.float64)).max(initial=0)) + 1
        kind = np.int64 if x.shape[1] * small * max(small, max(map(abs, self.sums), default=0)) < 1 << 62 else object
        wide = x.astype(kind)
        squares, crossed = (wide * wide).sum(axis=1).tolist(), (wide * self.sums.astype(kind)).sum(axis=1).tolist()
        own, n = sum(s * s for s in self.sums), self.n
        return [n * n * a - 2 * n * b + own for a, b in zip(squares, crossed)]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The vectors less the mean, projected on every component, with variance one."""
        whole = np.array([s // self.n for s in self.sums], object)
        rest = np.array([s % self.n / self.n for s in self.sums], np.float64)
        near = all(abs(w) < 1 << 61 for w in whole) and np.abs(x.astype(np.float64)).max(initial=0) < 1 << 61
        shifted = x - whole.astype(np.int64) if near else (x.astype(object) - whole).astype(np.float64)
        return (shifted - rest) @ self.components


def fit(points: DataFrame, size: int, count: int = 4) -> Whitening:
    """Learn the first ``count`` components from the distinct vectors ``x`` of ``size``; fewer if less vary."""
    sums = scatter(points, size)
    polynomial = characteristic_polynomial(points.sparkSession, sums.matrix)
    roots, bits = largest_roots(polynomial, count)
    vectors: list[np.ndarray] = []
    for root in roots:
        vectors.append(component(sums.matrix, root, bits, vectors))
    with localcontext(prec=_DIGITS):
        variances = [Decimal(root * 2 + 1) / (2 << bits) / sums.n ** 2 for root in roots]
        scaled = [[float(v / e.sqrt()) for v in vector] for vector, e in zip(vectors, variances)]
        share = [float(e * sums.n ** 2 / int(np.trace(sums.matrix))) for e in variances]
    return Whitening(sums.n, sums.sums, np.array(scaled, np.float64).reshape(-1, size).T, share)


def _identity_error(points: DataFrame, model: Whitening, size: int) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, measured over ``points``."""
    count = len(model.explained)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            white = model.whiten(batch["x"].flatten().to_numpy().reshape(-1, size))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * count)), pa.array(total.ravel())], ["at", "v"])

    sums = points.select("x").mapInArrow(add, "at long, v double").groupBy("at").agg(F.sum("v").alias("v"))
    identity = (F.col("at") % (count + 1) == 0).cast("double")
    return sums.agg(F.max(F.abs(F.col("v") / model.n - identity))).first()[0]


def whitened(vectors: DataFrame, components: int = 4, grid: int = 256) -> DataFrame:
    """Project all vectors on the first ``components`` and scale them to variance one.

    Takes ``vec_id`` and ``embedding``. Each component of a vector becomes
    ``floor(grid * c)``; means and components are those of the distinct vectors.
    Returns one row per vector and component: ``vec_id``, ``component`` from 1,
    ``n`` (distinct vectors), ``deviation`` (sum over dimensions of (n * x - sum)
    squared, exact), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Null and empty vectors and those with null or non-finite entries are left out.
    If lengths differ, vectors of the most frequent one take part, of equally
    frequent ones the longest. Components without variance are not returned, so
    equal vectors or a single one give no rows, as does an empty table. Repeated
    rows and null ids stay.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    vector = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    usable = vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths["size"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(on_grid(batch["vector"], size, grid).ravel())
            cuts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.ListArray.from_arrays(cuts, x)], ["vec_id", "x"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    points = staged(usable.where(F.size("vector") == size).mapInArrow(place, f"vec_id {kind}, x array<long>"), "points")
    distinct = staged(points.select("x").distinct(), "distinct-points")
    model = fit(distinct, size, components)
    count = len(model.explained)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    error = _identity_error(distinct, model, size)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, size)
            rows = np.repeat(np.arange(len(x)), count)
            deviations = pa.array([d for d in model.deviations(x) for _ in range(count)], pa.decimal128(38, 0))
            constant = lambda value, type_: pa.array(np.full(rows.size, value), type_)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                 constant(model.n, pa.int64()), deviations, pa.array(model.whiten(x).ravel()),
                 pa.array(np.tile(model.explained, len(x))), constant(error, pa.float64())],
                [field.split()[0] for field in schema.split(", ")])

    return points.mapInArrow(project, schema)
