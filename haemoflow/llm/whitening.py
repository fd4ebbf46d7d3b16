"""Whitened embeddings by exact arithmetic: integer scatter, characteristic polynomial, isolated roots, null spaces.

Vectors are rounded to whole numbers, so their scatter matrix is exact.  Its
characteristic polynomial is found modulo many primes, each in a task of its
own, and put together by Chinese remainders.  All roots are real, so counting
sign changes isolates the largest ones to any precision, and inverse iteration
in long fixed-point numbers gives their components.  Only matrices of the
vectors' dimension reach the driver, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.llm.support import flat_bytes, stored

LIMB = 20  # bits; products of two limbs over 4096 rows are whole numbers that doubles hold exactly
ROWS = 4096
GUARD = 160  # bits of eigenvalues and components beyond the leading ones
WIDTHS = (np.int8, np.int16, np.int32, np.int64)


def rounded(values: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as whole numbers: floor(scale * entry), kept within 64 bits."""
    values = values.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
    flat = values.flatten()
    finite = np.isfinite(pc.fill_null(flat, math.nan).to_numpy(zero_copy_only=False))
    bad = np.bincount(np.repeat(np.arange(len(values)), lengths)[~finite], minlength=len(values))
    usable = (bad == 0) & (lengths > 0)
    if len(np.unique(lengths[usable])) > 1:
        raise ValueError(f"vectors have from {lengths[usable].min()} to {lengths[usable].max()} entries")
    entries = flat.filter(pa.array(np.repeat(usable, lengths))).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        whole = np.floor(scale * entries)
    whole = np.where(whole >= 2.0**63, 2**63 - 1, np.clip(whole, -(2.0**63), 2.0**63 - 1024).astype(np.int64))
    return usable, whole.reshape(int(usable.sum()), -1) if usable.any() else np.zeros((0, 0), np.int64)


def pack_vectors(x: np.ndarray) -> list[bytes]:
    """Each vector in the fewest bytes per entry that hold it, so that equal vectors have equal bytes."""
    top = np.maximum(x.max(1), ~x.min(1)) if x.size else np.zeros(0, np.int64)
    need = sum((top > np.iinfo(w).max).astype(np.int64) for w in WIDTHS[:-1]) if len(top) else top
    out: list[bytes] = [b""] * len(x)
    for i, width in enumerate(WIDTHS):
        rows = np.flatnonzero(need == i)
        for r, v in zip(rows.tolist(), x[rows].astype(width)):
            out[r] = bytes([i]) + v.tobytes()
    return out


def unpack_vectors(packed: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of ``pack_vectors``, in order."""
    data, ends = flat_bytes(packed)
    kind, out = data[ends[:-1]], np.zeros((len(packed), dimension), np.int64)
    for i, width in enumerate(WIDTHS):
        rows = np.flatnonzero(kind == i)
        size = dimension * np.dtype(width).itemsize
        raw = data[(ends[rows] + 1)[:, None] + np.arange(size)]
        out[rows] = np.ascontiguousarray(raw).view(width)
    return out


def fit_list(vectors: DataFrame, column: str, scale: float) -> DataFrame:
    """Each distinct usable vector once, rounded and packed as ``x``, with its ``dimension``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = rounded(batch.column("v"), scale)
            yield pa.RecordBatch.from_arrays([pa.array(pack_vectors(x), pa.binary()), pa.array(np.full(len(x), x.shape[1]), pa.int32())], names=["x", "dimension"])

    return stored(vectors.select(F.col(column).alias("v")).mapInArrow(run, "x binary, dimension int").distinct(), "fit-list")


def scatter(fit: DataFrame, dimension: int) -> tuple[int, list[int], np.ndarray]:
    """Row count n, sums S per dimension and n * sum(x x') - S S', all exact.

    Each task adds up products of limbs; Spark adds the tasks' entries, so that
    the driver gets one row for each entry and pair of limbs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                x = unpack_vectors(whole.column("x").slice(at, ROWS), dimension)
                x = np.concatenate([np.ones((len(x), 1), np.int64), x], 1)  # row 0 counts and adds up
                limbs = []
                while ((x >= 1 << LIMB) | (x <= -1 << LIMB)).any():
                    limbs.append((x & (1 << LIMB) - 1).astype(np.float64))
                    x = x >> LIMB
                limbs.append(x.astype(np.float64))
                for i, a in enumerate(limbs):
                    for j, b in enumerate(limbs):
                        part = (a.T @ b).astype(np.int64).astype(object)
                        total[i + j] = total.get(i + j, 0) + part
        rows, columns = np.indices((dimension + 1, dimension + 1))
        for shift, values in total.items():
            upper = rows <= columns
            cells = [pa.array(a[upper], pa.int32()) for a in (rows, columns)]
            exact = pa.array([str(v) for v in values[upper]]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*cells, pa.array(np.full(upper.sum(), shift), pa.int32()), exact], names=["i", "j", "shift", "value"])

    cells = fit.select("x").mapInArrow(run, "i int, j int, shift int, value decimal(38,0)")
    added = np.zeros((dimension + 1, dimension + 1), object)
    for r in cells.groupBy("i", "j", "shift").agg(F.sum("value").alias("value")).collect():
        added[r.i, r.j] += int(r.value) << LIMB * r.shift
    added += np.triu(added, 1).T
    n, sums = added[0, 0], added[0, 1:]
    return int(n), sums.tolist(), n * added[1:, 1:] - np.outer(sums, sums)


def _primes(bits: int) -> list[int]:
    """Primes below 2^31, the largest first, whose product has more than ``bits`` bits."""
    sieve = np.ones(46342, bool)
    sieve[:2] = False
    for i in range(2, 216):
        if sieve[i]:
            sieve[i * i :: i] = False
    small, out, top, have = np.flatnonzero(sieve), [], 2**31, 0.0
    while have <= bits:
        low = top - (1 << 16)
        prime = np.ones(1 << 16, bool)
        for p in small.tolist():
            prime[-low % p :: p] = False
        for p in (low + np.flatnonzero(prime)[::-1]).tolist():
            out.append(p)
            have += math.log2(p)
            if have > bits:
                break
        top = low
    return out


def _powers(base: np.ndarray, exponent: np.ndarray, p: np.ndarray) -> np.ndarray:
    out, base = np.ones_like(base), base.copy()
    for bit in range(31):
        out = np.where(exponent >> bit & 1, out * base % p, out)
        base = base * base % p
    return out


def characteristic_modulo(m: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients of det(t I - m[k]) modulo p[k] for every k, the constant first.

    Each matrix is brought to Hessenberg form by similar row and column steps;
    then the polynomials of its leading parts follow one from another.
    """
    count, d = len(p), m.shape[1]
    every, q = np.arange(count), p[:, None, None]
    h = m % q
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, 1)
        for axis in (0, 1):
            t = h if axis == 0 else h.transpose(0, 2, 1)
            kept = t[every, pivot].copy()
            t[every, pivot] = t[:, k + 1]
            t[:, k + 1] = kept
        inverse = _powers(h[:, k + 1, k], p - 2, p)  # 0 where the whole column is 0: nothing to clear
        factor = h[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1] % q) % q
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % q).sum(2)) % p[:, None]
    polynomials = np.zeros((count, d + 1, d + 1), np.int64)
    polynomials[:, 0, 0] = 1
    for k in range(d):
        now = np.zeros((count, d + 1), np.int64)
        now[:, 1:] = polynomials[:, k, :-1]
        now = (now - h[:, k, k, None] * polynomials[:, k]) % p[:, None]
        below = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            now = (now - (below * h[:, i, k] % p)[:, None] * polynomials[:, i]) % p[:, None]
        polynomials[:, k + 1] = now
    return polynomials[:, d]


def characteristic_polynomial(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Coefficients of det(t I - m), the constant first, for a symmetric positive semidefinite matrix of whole numbers."""
    d, trace = len(m), int(np.trace(m))
    # No coefficient exceeds (1 + trace / d) ^ d, by the inequality of the means.
    primes = _primes(math.ceil(d * math.log2(1 + -(-trace // d))) + 2)
    content = spark.sparkContext.broadcast([[int(v) for v in row] for row in m])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("p").to_numpy()
            for p in np.array_split(every, -(-len(every) // 16)):
                whole = np.array(content.value, object)
                rest = np.stack([(whole % int(x)).astype(np.int64) for x in p])
                found = characteristic_modulo(rest, p)
                yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(list(found), pa.list_(pa.int64()))], names=["p", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(run, "p long, rest array<long>").collect()
    product, total = math.prod(primes), [0] * (d + 1)
    for r in rows:
        others = product // r.p
        weight = others * pow(others, -1, r.p)
        total = [(t + weight * c) % product for t, c in zip(total, r.rest)]
    return [t - product if t > product // 2 else t for t in total]


def largest_roots(polynomial: list[int], how_many: int, bits: int) -> list[int]:
    """The largest positive roots times 2 ^ ``bits``, less than 1 too low, of a polynomial without complex or negative roots.

    Such a polynomial, moved by a, has as many sign changes as roots above a.
    Halving the interval that holds the k-th root isolates it.
    """
    d = len(polynomial) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(polynomial)]
    top = max(1, -scaled[-2]) + 1 if d else 1  # the sum of the roots bounds each of them, as none is negative

    def above(a: int) -> int:
        moved = scaled[::-1]
        for end in range(len(moved), 1, -1):
            for i in range(1, end):
                moved[i] += a * moved[i - 1]
        signs = [c > 0 for c in moved if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    known = {0: above(0), top: 0}
    roots = []
    for k in range(1, how_many + 1):
        low, high = max((a for a, n in known.items() if n >= k), default=None), min(a for a, n in known.items() if n < k)
        if low is None:
            break
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = above(middle)
            low, high = (middle, high) if known[middle] >= k else (low, middle)
        roots.append(low)
    return roots


def null_vector(m: np.ndarray, root: int, bits: int, earlier: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``m`` stretches by ``root`` / 2 ^ ``bits``, orthogonal to earlier ones, times 2 ^ ``one``.

    Inverse iteration: a system with the nearly singular matrix is solved a few
    times, in fixed-point numbers of far more digits than a double has.
    """
    d, one = len(m), GUARD + 2 * bits
    size = max(1, int(np.trace(m))).bit_length()
    a = np.array([[int(v) << one for v in row] for row in m], object)
    a[np.arange(d), np.arange(d)] -= root << one - bits
    a = np.array([[v >> size for v in row] for row in a.tolist()], object)
    rows, steps = np.arange(d), []
    for k in range(d):
        best = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]], rows[[k, best]] = a[[best, k]], rows[[best, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << one) // a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[None, k, k:] >> one
        steps.append((best, factor))

    def unit(v: np.ndarray) -> np.ndarray:
        top = max(abs(x).bit_length() for x in v.tolist())
        v = np.array([x << one - top if top < one else x >> top - one for x in v.tolist()], object)
        for _ in range(2):
            for e in earlier:
                v = v - (e * (int((e * v).sum()) >> one) >> one)
        return (v << one) // max(1, math.isqrt(int((v * v).sum())))

    rng = np.random.default_rng(len(earlier))
    v = unit(np.array([int(x) << one - 32 for x in rng.integers(-(2**31), 2**31, d)], object))
    for _ in range(3):
        for k, (best, factor) in enumerate(steps):
            v[[k, best]] = v[[best, k]]
            v[k + 1 :] -= factor * v[k] >> one
        for k in range(d - 1, -1, -1):
            v[k] = ((int(v[k]) - (int((a[k, k + 1 :] * v[k + 1 :]).sum()) >> one)) << one) // a[k, k]
        v = unit(v)
    return v


@dataclass
class Whitening:
    """What a fit found: row count, sums per dimension, unit components as columns, their eigenvalues and the share of each."""

    scale: float
    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - S for each row, exact, and the sum of its squares."""
        most = self.n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, self.sums))
        kind = np.int64 if most < 2**63 else object
        moved = x.astype(kind) * self.n - np.array(self.sums, kind)
        squares = (moved * moved).sum(1)  # exact where it fits 64 bits, whatever overflowed on the way
        large = np.flatnonzero((moved.astype(np.float64) ** 2).sum(1) > 2.0**62)
        if kind is np.int64 and len(large):
            squares = squares.astype(object)
            squares[large] = (moved[large].astype(object) ** 2).sum(1)
        return moved, squares

    def apply(self, moved: np.ndarray) -> np.ndarray:
        """Centred rows projected on each component, with variance 1."""
        return (moved / self.n).astype(np.float64) @ self.components / np.sqrt(self.eigenvalues)


def fit(fit_rows: DataFrame, dimension: int, components: int, scale: float) -> Whitening | None:
    """The leading components of a fit list; those of no variance are left out, and None stands for none at all."""
    n, sums, m = scatter(fit_rows, dimension)
    trace = int(np.trace(m))
    if not trace:
        return None
    common = math.gcd(*(int(v) for v in m.ravel()))
    m = np.array([[int(v) // common for v in row] for row in m], object)
    bits = 64
    roots = [r for r in largest_roots(characteristic_polynomial(fit_rows.sparkSession, m), components, bits) if r]
    found: list[np.ndarray] = []
    for root in roots:
        found.append(null_vector(m, root, bits, found))
    one = 1 << GUARD + 2 * bits
    share = [r / (trace // common << bits) for r in roots]
    return Whitening(
        scale,
        n,
        sums,
        np.array([[int(v) / one for v in f] for f in found]).T,
        np.array([r * common / (n * n << bits) for r in roots]),
        np.array(share),
    )


def identity_error(fit_rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened fit list and the identity."""
    k = len(model.eigenvalues)

    def run(centre: np.ndarray):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, second = np.zeros(k), np.zeros((k, k))
            for batch in batches:
                white = model.apply(model.centred(unpack_vectors(batch.column("x"), len(model.sums)))[0]) - centre
                first, second = first + white.sum(0), second + white.T @ white
            cells = np.r_[first, second.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

        added = fit_rows.select("x").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        return np.array([r.value for r in sorted(added.collect(), key=lambda r: r.cell)]) / model.n

    centre = run(np.zeros(k))[:k]
    return float(np.abs(run(centre)[k:].reshape(k, k) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project vectors on their leading components, each with mean 0 and variance 1.

    Entries are rounded to floor(``scale`` * entry).  Mean, covariance and
    components are those of the distinct rounded vectors, so that copies don't
    weigh more.  Returns for each usable row and component (numbered from 1 by
    falling variance): the key, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance of n * x from the sums, exact; null beyond 38 digits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out; repeated rows are returned each.  Components without variance are left
    out, so that a table of equal vectors gives no rows.  Vectors of different
    lengths raise an error.  Other columns are left out.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    distinct = fit_list(vectors, column, scale)
    sizes = distinct.agg(F.min("dimension").alias("least"), F.max("dimension").alias("most")).first()
    if sizes.least != sizes.most:
        raise ValueError(f"vectors have from {sizes.least} to {sizes.most} entries")
    model = fit(distinct, sizes.most, components, scale) if sizes.most else None
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("key", key)
    error, k = identity_error(distinct, model), len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = rounded(batch.column("v"), scale)
            if not len(x):
                continue
            moved, deviation = model.centred(x)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column("key").filter(pa.array(usable)).take(each),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(len(x) * k, model.n)),
                pa.array([str(v) if v < 10**38 else None for v in deviation.tolist()], pa.string()).cast(pa.decimal128(38, 0)).take(each),
                pa.array(model.apply(moved).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("v"))
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
