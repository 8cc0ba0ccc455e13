"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

The centred rows are reduced block by block to one triangle ``R`` with the same covariance,
so the covariance itself, whose rounding errors would be squared, is never formed. ``R`` is
made bidiagonal by reflections. The differential qd iteration with shifts finds its singular
values, and a twisted factorisation per value yields the direction, in linear time each.

Vectors are whole numbers here: ``floor(SCALE * entry)``. Sums over any number of rows are
then exact, and every run gives the same mean.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiprev.storage import stored

SCALE = 1024
#: Entries beyond this size cannot be scaled exactly and count as not finite.
LARGEST = 2.0**31
_EPS = np.finfo(float).eps
#: Eigenvalues closer than this, relative to the largest, get their vectors orthogonalised.
_CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``B = U' r V`` with orthogonal ``U`` and ``V``, and ``V``."""
    a, n = np.array(r, dtype=float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection maps ``x`` to a multiple of its first axis."""
        u = x.copy()
        u[0] += math.copysign(np.linalg.norm(x), x[0])
        return u / (np.linalg.norm(u) or 1)

    for i in range(n):
        u = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i + 2 < n:
            u = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ u, u)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by shifted qd steps.

    A step subtracts ``shift`` from all squares. A shift beyond the smallest one shows by a
    negative entry; the step is then done again with a smaller shift, at last with none.
    """
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found: list[float] = []
    total, guess = 0.0, 0.0
    while q:
        if len(q) == 1:
            found.append(q.pop() + total)
            continue
        if e[-1] <= _EPS * _EPS * (total + q[-1]) or e[-1] == 0:
            found.append(q.pop() + total)
            e.pop()
            guess = 0.0
            continue
        shift = guess
        while True:
            d, least = q[0] - shift, q[0] - shift
            new_q, new_e = [], []
            for i, off in enumerate(e):
                top = d + off
                ratio = q[i + 1] / top if top > 0 else 0.0
                new_q.append(top)
                new_e.append(off * ratio)
                d = d * ratio - shift
                least = min(least, d)
                if least < 0 and shift:
                    break
            if least >= 0 or not shift:
                break
            shift = shift / 4 if shift > _EPS * (total + min(q)) else 0.0
        new_q.append(max(d, 0.0))
        q, e, total = new_q, new_e, total + shift
        # The last pivot bounds the smallest square from above; what couples it lowers it.
        guess = max(0.0, least - math.sqrt(e[-1] * max(least, 0.0))) if e[-1] < least else least / 4
    return np.sort(np.maximum(found, 0))[::-1]


def _twisted(d: np.ndarray, o: np.ndarray, value: float, tiny: float) -> Callable[[int], np.ndarray]:
    """Vectors of the tridiagonal matrix (``d``, off-diagonal ``o``) near ``value``.

    Factorises ``T - value`` from above and from below; the returned function joins the two
    at the ``nth`` smallest pivot and solves for the vector.
    """
    n = len(d)
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = d[0] - value, d[-1] - value
    for i in range(1, n):
        down[i - 1] = down[i - 1] if abs(down[i - 1]) > tiny else tiny
        down[i] = d[i] - value - o[i - 1] * (o[i - 1] / down[i - 1])
    for i in range(n - 2, -1, -1):
        up[i + 1] = up[i + 1] if abs(up[i + 1]) > tiny else tiny
        up[i] = d[i] - value - o[i] * (o[i] / up[i + 1])
    pivots = np.argsort(np.abs(down + up - (d - value)), kind="stable")

    def vector(nth: int) -> np.ndarray:
        k = pivots[nth % n]
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -o[i] / down[i] * z[i + 1]
        for i in range(k + 1, n):
            z[i] = -o[i - 1] / up[i] * z[i - 1]
        return z / np.linalg.norm(z)

    return vector


def directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of ``r' r``, falling, and their vectors in columns."""
    size = np.abs(r).max() if r.size else 0.0
    if not size:
        return np.zeros(0), np.zeros((len(r), 0))
    diagonal, above, v = bidiagonal(r / size)
    # Where the superdiagonal vanishes, the matrix falls apart and each part stands alone.
    # Inside a part no two values are equal, so that each has a direction of its own.
    limit = _EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    cuts = [0, *(np.flatnonzero(np.abs(above) <= limit) + 1).tolist(), len(diagonal)]
    found: list[tuple[float, int, int]] = []
    for a, b in zip(cuts, cuts[1:]):
        found += [(s, a, b) for s in squared_singular_values(diagonal[a:b], above[a : b - 1])]
    found = sorted(found, key=lambda f: -f[0])[:most]
    found = [f for f in found if f[0] > (len(r) * _EPS) ** 2 * found[0][0]]

    vectors: list[np.ndarray] = []
    for i, (value, a, b) in enumerate(found):
        q, e = diagonal[a:b], above[a : b - 1]
        main = q**2 + np.concatenate([[0], e**2])
        off = q[:-1] * e
        join = _twisted(main, off, value, _EPS * _EPS * found[0][0])
        close = [z for z, f in zip(vectors, found) if f[1] == a and f[0] - value < _CLOSE * found[0][0]]
        for nth in range(b - a):
            z = np.zeros(len(r))
            z[a:b] = join(nth)
            for _ in range(2):
                for other in close:
                    z -= (z @ other) * other
            length = np.linalg.norm(z)
            if length > 0.1:
                break
        vectors.append(z / length)
    return np.array([f[0] for f in found]) * size**2, v @ np.array(vectors).T


@dataclass(frozen=True)
class Whitening:
    """A mean of ``n`` whole-numbered vectors and the directions that whiten them.

    ``sums`` are the sums of the vectors. ``values`` are the variances along the columns of
    ``vectors``; ``explained`` are their shares of the whole variance.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def _whole(column: pa.ListArray, length: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The usable vectors of a batch as whole numbers: their length, row numbers and entries."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    for n in np.unique(sizes[sizes > 0]).tolist():
        if length is not None and n != length:
            continue
        rows = np.flatnonzero(sizes == n)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64())
        x = entries.to_numpy(zero_copy_only=False).reshape(-1, n)  # a null becomes NaN
        good = (np.abs(x) < LARGEST).all(axis=1)
        yield n, rows[good], np.floor(SCALE * x[good]).astype(np.int64)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors that have the most frequent length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows, x in _whole(batch.column(0), None):
                counted = np.concatenate([[len(rows)], x.sum(axis=0)])
                totals[size] = totals.get(size, 0) + counted
        for size, total in totals.items():
            yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "total": [total.tolist()]})

    parts = vectors.mapInArrow(run, "size int, total array<long>")
    summed = parts.select("size", F.posexplode("total")).groupBy("size", "pos").agg(F.sum("col").alias("total"))
    sizes = summed.where("pos = 0 and total > 0").orderBy(F.desc("total"), F.desc("size")).limit(1).collect()
    if not sizes:
        return 0, np.zeros(0, dtype=np.int64)
    rows = summed.where(F.col("size") == sizes[0]["size"]).where("pos > 0").orderBy("pos").collect()
    return sizes[0]["total"], np.array([r["total"] for r in rows], dtype=np.int64)


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of the centred vectors' QR decomposition, merged in two rounds."""
    length = len(sums)
    whole, rest = np.divmod(sums, n)

    def merged(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, length))
        for block in blocks:
            for start in range(0, len(block), 4 * length):
                r = np.linalg.qr(np.vstack([r, block[start : start + 4 * length]]), mode="r")
        yield pa.RecordBatch.from_pydict({"r": pa.array([r.tobytes()] if len(r) else [], pa.binary())})

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged((x - whole) - rest / n for b in batches for _, _, x in _whole(b.column(0), length))

    def triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(np.frombuffer(r).reshape(-1, length) for b in batches for r in b.column(0).to_pylist())

    parts = vectors.mapInArrow(rows, "r binary")
    some = max(1, math.isqrt(vectors.rdd.getNumPartitions()))
    for tasks in (some, 1):
        parts = parts.repartition(tasks).mapInArrow(triangles, "r binary")
    return np.frombuffer(parts.collect()[0]["r"]).reshape(-1, length)


def learn(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """The whitening of all usable vectors.

    Null vectors and those with null, infinite or NaN entries do not count. Of vectors of
    different lengths, those of the most frequent length count, the longest if tied. Fewer
    than ``components`` directions come out where the vectors vary in fewer.
    """
    vectors = rows.select(F.col(f"`{vector}`").cast("array<double>"))
    n, sums = _sums(vectors)
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    r = _triangle(vectors, n, sums)
    square = np.zeros((r.shape[1], r.shape[1]))
    square[: len(r)] = r
    values, along = directions(square, components)
    return Whitening(n, sums, values / n, along, values / ((r**2).sum() or 1))


def with_components(rows: DataFrame, whitening: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows with ``whitened``, an array of components, and ``deviation``.

    ``deviation`` is the squared distance of ``n`` times the whole-numbered vector from the
    sum of all vectors: exact, as decimal. The vector itself and columns of those names are
    replaced, other columns kept. Rows that the whitening cannot take are left out.
    """
    new = {"whitened", "deviation", vector.lower()}
    kept = [f for f in rows.schema if f.name.lower() not in new]
    source = rows.select(F.col(f"`{vector}`").cast("array<double>").alias("input vector"), *[F.col(f"`{f.name}`") for f in kept])
    made = StructType.fromDDL("whitened array<double>, squares decimal(38,0), products decimal(38,0)")
    names = [f.name for f in kept] + made.fieldNames()
    n, length = whitening.n, len(whitening.sums)
    whole, rest = np.divmod(whitening.sums, n or 1)
    project = whitening.vectors / np.sqrt(whitening.values)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, x in _whole(batch.column(0), length):
                x -= whole
                y = (x - rest / n) @ project
                lists = pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1], y.ravel())
                others = [c.take(pa.array(found)) for c in batch.columns[1:]]
                # Python's own integers take over where 64 bits could overflow.
                if length * int(np.abs(x).max(initial=0)) * max(n, int(np.abs(x).max(initial=0))) >= 2**63:
                    x = x.astype(object)
                squares = [pa.array(s, pa.decimal128(38, 0)) for s in ((x * x).sum(axis=1).tolist(), (x * rest).sum(axis=1).tolist())]
                yield pa.RecordBatch.from_arrays([*others, lists, *squares], names=names)

    out = source.mapInArrow(run, StructType([*kept, *made.fields]))
    # sum (n x - s)^2 with the whole part of the mean taken off both, which keeps terms small.
    squares, products = F.col("squares"), F.col("products")
    constant = sum(int(s) ** 2 for s in rest)
    deviation = F.expr(f"{n}BD * {n}BD") * squares - F.expr(f"{2 * n}BD") * products + F.expr(f"{constant}BD")
    return out.withColumn("deviation", deviation.cast("decimal(38,0)")).drop("squares", "products")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry of the components' covariance beyond the identity, over all rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            y = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, components)
            y = np.hstack([np.ones((len(y), 1)), y])
            total += y.T @ y
        yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    parts = whitened.select("whitened").mapInArrow(run, "total array<double>")
    summed = parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos")
    total = np.array([r["total"] for r in summed.collect()]).reshape(components + 1, components + 1)
    n, mean = total[0, 0], total[0, 1:] / (total[0, 0] or 1)
    return float(np.abs(total[1:, 1:] / (n or 1) - np.outer(mean, mean) - np.eye(components)).max(initial=0))


def whitened_components(rows: DataFrame, vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per usable row and component: ``component``, from 1, ``whitened``, ``explained``.

    Every row also carries ``n``, ``deviation`` and ``identity_error``, which say how many
    vectors the whitening rests on, how far this one lies from their mean, and how far the
    whitened covariance is from the identity.
    """
    found = learn(rows, vector, components)
    kept = stored(with_components(rows, found, vector), "whitened")
    error = identity_error(kept, len(found.values))
    shares = F.array(*[F.lit(float(s)) for s in found.explained]).cast("array<double>")
    others = [F.col(f"`{c}`") for c in kept.columns if c.lower() not in ("whitened", "component", "n", "explained", "identity_error")]
    return kept.select(*others, F.posexplode("whitened").alias("component", "whitened")).select(
        *others,
        (F.col("component") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "whitened",
        F.get(shares, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
