"""Whitening: vectors on the principal components of their covariance, each with variance 1.

The model comes from exact whole-number arithmetic:

1. Spark adds up the products of all pairs of dimensions over the distinct vectors, which
   gives ``n * n`` times their covariance, a matrix of whole numbers (the scatter).
2. Its characteristic polynomial is computed modulo many primes, one task for some of
   them, by reduction to Hessenberg form; Chinese remaindering joins the results.
3. All its roots are real, so the signs of the coefficients of ``p(x + t)`` tell exactly how
   many are greater than ``t``.  Bisection isolates the largest roots to ``BITS`` bits.
4. Inverse iteration with a hundred digits finds the null space of the scatter minus each
   root: the components.

Only numbers that depend on the dimension, not on the rows, pass through the driver.

* Rows whose vector is null or holds null or non-finite components take no part.
  Repeated vectors count once for the model, and every row gets a result.
* Vectors shorter than the longest are filled up with zeros.
* A component without variance gives null, as whitening would divide by zero.
* An empty table gives an empty result.  Columns outside ``keep`` take no part.
* Sums of products over all rows must stay below 10**38.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from velostar.llm.rows import fields, map_texts
from velostar.llm.vectors import matrix

#: Roots are found to this many bits of the sum of all roots, and components to this many digits.
BITS, DIGITS = 128, 100


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their sums, and the components by falling variance.
    ``identity_error`` is the largest difference of their whitened covariance from the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


def moments(x: np.ndarray) -> np.ndarray:
    """The exact sum of the products of all pairs of columns."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)), 1)
    block = (1 << 53) // largest ** 2  # so many products add up exactly in a double
    if not block:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for start in range(0, len(x), block):
        part = x[start:start + block].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def sum_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """The products of all pairs of dimensions, summed over the rows.  A last dimension is 1
    everywhere, so the last row holds the sums and the number of rows."""
    a, b = np.triu_indices(width + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = matrix(batch.column(0), width=width)
            total += moments(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        values = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38))
        yield pa.record_batch([pa.array(a, pa.int32()), pa.array(b, pa.int32()), values], ["a", "b", "total"])

    sums = vectors.mapInArrow(partial, "a int, b int, total decimal(38,0)").groupBy("a", "b")
    total = np.zeros((width + 1, width + 1), object)
    for row in sums.agg(F.sum("total").alias("total")).collect():  # one row for a pair of dimensions
        total[row["a"], row["b"]] = total[row["b"], row["a"]] = int(row["total"])
    return total


def large_primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    def is_prime(p: int) -> bool:  # Miller-Rabin; these bases decide all numbers below 3.2e9
        twos = ((p - 1) & (1 - p)).bit_length() - 1
        powers = (pow(base, (p - 1) >> twos, p) for base in (2, 3, 5, 7))
        return all(x == 1 or any(pow(x, 1 << k, p) == p - 1 for k in range(twos)) for x in powers)

    found, size, p = [], 0, (1 << 31) - 1
    while size <= bits:
        if is_prime(p):
            found.append(p)
            size += 30
        p -= 2
    return found


def polynomial_modulo(scatter: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime, constant first."""
    h, d = (scatter % p).astype(np.int64), len(scatter)
    for k in range(1, d - 1):  # similar matrices, until all is zero below the subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # polynomials of the leading square parts
    leading[0, 0] = 1
    weight = np.zeros(0, np.int64)  # products of subdiagonal entries down to column k
    for k in range(d):
        if k:
            weight = np.append(weight, 1) * h[k, k - 1] % p
        new = np.roll(leading[k], 1) - h[k, k] * leading[k] % p
        new -= (((h[:k, k] * weight % p)[:, None] * leading[:k]) % p).sum(axis=0)
        leading[k + 1] = new % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The exact coefficients of a positive semidefinite whole-number matrix's polynomial."""
    # No coefficient is larger than the same one of (x + trace) ** d.
    primes = large_primes(len(scatter) * (int(np.trace(scatter)) + 1).bit_length() + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(scatter, p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    tasks = spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(residues, "p long, found array<long>")
    total, product = np.zeros(len(scatter) + 1, object), prod(primes)
    for row in tasks.collect():  # as many rows as primes
        others = product // row["p"]
        total += np.array(row["found"], object) * (others * pow(others, -1, row["p"]))
    return [int(c) - product if 2 * c > product else int(c) for c in total % product]


def roots_above(polynomial: Sequence[int], t: int) -> int:
    """How many roots are greater than ``t``, if all are real: sign changes in ``p(x + t)``."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += t * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: Sequence[int], count: int) -> list[Decimal]:
    """The largest roots, none negative, rounded up at ``BITS`` bits of their sum."""
    degree, trace = len(polynomial) - 1, -polynomial[-2]
    fraction = max(0, BITS - trace.bit_length())
    finer = [c << fraction * (degree - i) for i, c in enumerate(polynomial)]
    found, top = [], trace << fraction
    for k in range(1, min(count, degree) + 1):
        low, high = -1, top
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(finer, middle) >= k else (low, middle)
        found.append(Decimal(high) / (1 << fraction))
        top = high
    return found


def null_vectors(scatter: np.ndarray, roots: Sequence[Decimal]) -> np.ndarray:
    """A unit vector for each root, at right angles to those before it."""
    d, rng, found = len(scatter), random.Random(1), []
    exact = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
    tiny = max(roots[0], Decimal(1)).scaleb(-DIGITS)
    for root in roots:
        v = np.array([Decimal(rng.randint(1, 1 << 20)) for _ in range(d)], object)
        for _ in range(2):
            v = _solve(exact - np.diag(np.full(d, root, object)), v, tiny)
            for other in found:
                v = v - other * (v @ other)
            v = v / (v @ v).sqrt()
        found.append(v if max(v, key=abs) > 0 else -v)
    return np.array(found).astype(float)


def _solve(m: np.ndarray, v: np.ndarray, tiny: Decimal) -> np.ndarray:
    """Gaussian elimination; a zero pivot counts as ``tiny``."""
    m = np.column_stack([m, v])
    for k in range(len(m)):
        at = k + int(np.argmax(abs(m[k:, k])))
        m[[k, at]] = m[[at, k]]
        m[k, k] = m[k, k] or tiny
        m[k + 1:, k:] = m[k + 1:, k:] - np.outer(m[k + 1:, k] / m[k, k], m[k, k:])
    solved = m[:, -1]
    for k in range(len(m) - 1, -1, -1):
        solved[k] = (solved[k] - m[k, k + 1:-1] @ solved[k + 1:]) / m[k, k]
    return solved


def fit(vectors: DataFrame, vector_col: str = "x", components: int = 4) -> Whitening:
    """The model of the distinct vectors, whose entries are whole numbers."""
    width = vectors.agg(F.max(F.size(vector_col))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector_col))
    distinct = vectors.select(F.concat(vector_col, zeros).alias("x")).distinct()
    total = sum_moments(distinct, width)
    n, sums = int(total[-1, -1]), total[-1, :-1]
    scatter = n * total[:-1, :-1] - np.outer(sums, sums)
    if not width or not n:
        return Whitening(n, [int(s) for s in sums], np.zeros((0, width)), np.zeros(0), np.zeros(0))
    with localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
        trace = Decimal(int(np.trace(scatter))) or Decimal(1)
        model = Whitening(n, [int(s) for s in sums], null_vectors(scatter, roots),
                          np.array([float(r / n / n) for r in roots]), np.array([float(r / trace) for r in roots]))
    return replace(model, identity_error=_identity_error(distinct, model))


def apply(vectors: DataFrame, model: Whitening, keep: Sequence[str | Column], vector_col: str = "x") -> DataFrame:
    """The columns ``keep`` in a struct ``kept``, with ``whitened`` (one value for each component)
    and ``deviation`` (sum over the dimensions of ``(n * x - sums) ** 2``, exact)."""
    added = fields(whitened=ArrayType(DoubleType()), deviation=DecimalType(38, 0))
    width, sums = len(model.sums), np.array(model.sums, object)
    mean = np.array([s / model.n for s in model.sums]) if model.n else np.zeros(width)
    varied = model.variances > 0
    scale = np.sqrt(np.where(varied, model.variances, 1))

    def run():
        def handle(column: pa.Array):
            x = matrix(column, width=width)
            largest = max((abs(int(v)) for v in (x.max(initial=0), x.min(initial=0))))
            reach = model.n * largest + max(map(abs, model.sums), default=0)
            kind = np.int64 if reach ** 2 * max(width, 1) < 1 << 63 else object
            deviation = ((model.n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
            values = (x - mean) @ model.components.T / scale
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(x) + 1) * len(scale), pa.int32()),
                pa.array(values.ravel(), pa.float64(), mask=np.broadcast_to(~varied, values.shape).ravel()))
            yield len(x), [lists, pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38))]

        return handle

    return map_texts(vectors, keep, vector_col, added, run)


def _identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """Measured on the whitened vectors themselves; None if no component varies."""
    whitened = apply(distinct, model, [F.lit(0)])
    used = [i for i, v in enumerate(model.variances) if v > 0]
    pairs = [(i, j) for i in used for j in used if i <= j]
    if not pairs:
        return None
    found = whitened.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                           for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
