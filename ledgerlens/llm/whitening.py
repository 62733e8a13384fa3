"""Whitening of embeddings: uncorrelated components of variance one.

The centred vectors are the rows of one tall matrix. Each task reduces its rows
to a triangle by QR; triangles are rows again and are reduced together, so that
one triangle stands for all vectors, however many. Its singular values and
directions are those of the whole matrix, and are found without ever forming a
product of the matrix with itself, which would square its condition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries are rounded down to whole multiples of 1/64 and shifted, so that sums are exact in any order.
GRID = 64
SHIFT = 1_000_000
#: Entries beyond this many grid steps count as so many.
FURTHEST = 2 ** 40
COMPONENTS = 32
#: Tasks that reduce the triangles of all others.
MERGERS = 16
EPS = float(np.finfo(float).eps)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation V of a square matrix: U' r V is bidiagonal."""
    r, d = r.astype(float).copy(), len(r)
    right = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose Householder reflection leaves only the first entry of x."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(d):
        v = mirror(r[i:, i])
        r[i:, i:] -= 2 * np.outer(v, v @ r[i:, i:])
        if i + 2 < d:
            v = mirror(r[i, i + 1:])
            r[i:, i + 1:] -= 2 * np.outer(r[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return r.diagonal().copy(), r.diagonal(1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int, float]:
    """One differential quotient-difference transform; the index where it failed (-1: none) and the pivot there."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, rest in enumerate(e):
        if d < 0:
            return new_q, new_e, i, d
        pivot = d + rest
        ratio = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(rest * ratio)
        d = (d * ratio if pivot else q[i + 1]) - shift
    return [*new_q, d], new_e, len(e) if d < 0 else -1, d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, each to high relative accuracy (dqds)."""
    found, parts = [], [([float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in upper], 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= (10 * EPS) ** 2 * (moved + min(q[i], q[i + 1])) or e[i] < 1e-300), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:  # values are found smallest first, at the end
                q, e = q[::-1], e[::-1]
            # The lower eigenvalue of the last two rows is never below the least one. A pivot that fails says by how much it is above.
            mean, half = (q[-2] + e[-1] + q[-1]) / 2, (q[-2] + e[-1] - q[-1]) / 2
            shift = q[-2] * q[-1] / (mean + (half ** 2 + q[-1] * e[-1]) ** 0.5)
            for _ in range(4):
                new_q, new_e, failed, pivot = _qd_step(q, e, shift)
                if failed < 0:
                    break
                shift = max((shift + pivot) * (1 - 4 * EPS), 0.0) if failed == len(e) else shift / 4
            else:
                shift = 0.0
                new_q, new_e, _, _ = _qd_step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
        found.append(max(q[0], 0.0) + moved)
    return np.sort(found)[::-1]


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column for each of the given squared singular values.

    B'B minus a value is factored from the top and from the bottom; the two
    meet at the row where the pivot is least, and solving from there gives the
    vector. Vectors of values that nearly agree are also made orthogonal.
    """
    n, largest = len(diagonal), float(np.abs(diagonal).max(initial=0)) or 1.0
    a = np.where(np.abs(diagonal) < EPS * largest, EPS * largest, diagonal)
    d, low, tiny = a ** 2, upper / a[:-1], EPS ** 2 * largest ** 2
    random, columns = np.random.default_rng(0), []
    safe = lambda x: x if abs(x) > tiny else tiny
    for j, value in enumerate(squares):
        near = [columns[i] for i in range(j) if squares[i] - value <= 1e-3 * squares[i]]
        if near:  # at an equal value itself, rounding would favour one direction, maybe one found before
            value -= 64 * EPS * value
        down, up = np.empty(n), np.empty(n)  # pivots from the top and from the bottom
        l, u, s, p = np.empty(n), np.empty(n), np.empty(n), np.empty(n)
        s[0], p[-1] = -value, d[-1] - value
        for i in range(n - 1):
            down[i] = safe(s[i] + d[i])
            l[i] = d[i] * low[i] / down[i]
            s[i + 1] = l[i] * low[i] * s[i] - value
        for i in range(n - 2, -1, -1):
            up[i + 1] = safe(d[i] * low[i] ** 2 + p[i + 1])
            u[i] = d[i] * low[i] / up[i + 1]
            p[i] = d[i] * (p[i + 1] / up[i + 1] if low[i] else 1.0) - value
        meeting = s + p + value
        k = int(np.abs(meeting).argmin())
        pivots = np.concatenate([down[:k], [safe(meeting[k])], up[k + 1:]])
        z = random.standard_normal(n) if near else np.eye(n)[k]
        for _ in range(4 if near else 1):
            for i in range(1, k + 1):
                z[i] -= l[i - 1] * z[i - 1]
            for i in range(n - 2, k - 1, -1):
                z[i] -= u[i] * z[i + 1]
            z /= pivots
            for i in range(k - 1, -1, -1):
                z[i] -= l[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] -= u[i] * z[i]
            z /= np.abs(z).max()
            for other in near + near:
                z -= other @ z * other
            z /= np.linalg.norm(z)
        columns.append(z)
    return np.array(columns).reshape(-1, n).T


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all vectors; its size depends on their dimension alone."""

    n: int
    sums: np.ndarray        # of each dimension, on the grid
    values: np.ndarray      # variances along the components, falling
    directions: np.ndarray  # unit vectors, one column for each component
    explained: np.ndarray   # each component's share of the whole variance

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the rows' distances from the mean, exact whole numbers."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.directions / np.sqrt(self.values)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither NULL nor holds NULL, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def _on_grid(column: pa.Array, d: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(GRID * entries), -FURTHEST, FURTHEST).astype(np.int64).reshape(-1, d) + SHIFT


def _rows(r: np.ndarray) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(r) + 1, dtype=np.int32) * r.shape[1])
    return pa.record_batch({"row": pa.ListArray.from_arrays(ends, pa.array(r.astype(float).ravel()))})


def _total(vectors: DataFrame, part, size: int, kind: type) -> np.ndarray:
    """The sum, over all blocks of vectors, of an array of ``size`` numbers that ``part`` makes of a block."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for b in batches:
            total += part(b["v"]).ravel()
        yield pa.record_batch({"place": pa.array(np.arange(size, dtype=np.int32)), "total": pa.array(total)})

    out = np.zeros(size, kind)
    sums = vectors.mapInArrow(add, f"place int, total {'long' if kind is int else 'double'}").groupBy("place").agg(F.sum("total").alias("total"))
    for r in sums.collect():  # ``size`` rows
        out[r["place"]] = r["total"]
    return out


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all usable vectors, None where there are none.

    They are read three times. Vectors of another length than most are left
    out; among equally frequent lengths the greatest counts. Directions in
    which the vectors do not vary give no component, so there may be fewer
    than asked for.
    """
    good = usable(vectors, vector).select(F.col(vector).alias("v"))
    sizes = good.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if sizes is None or sizes["d"] == 0:
        return None
    d, n = sizes["d"], sizes["count"]
    good = good.where(F.size("v") == d)
    sums = _total(good, lambda v: _on_grid(v, d).sum(0), d, int)

    def triangle(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = None
        for block in blocks:
            r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
        if r is not None:
            yield _rows(r)

    first = good.mapInArrow(lambda bs: triangle((n * _on_grid(b["v"], d) - sums) / n for b in bs if b.num_rows), "row array<double>")
    merged = first.repartition(MERGERS).mapInArrow(
        lambda bs: triangle(b["row"].flatten().to_numpy().reshape(-1, d) for b in bs if b.num_rows), "row array<double>")
    rows = np.array([r["row"] for r in merged.collect()])  # at most MERGERS triangles
    r = np.linalg.qr(np.vstack([rows, np.zeros((d, d))]), mode="r")

    diagonal, upper, right = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    rank = int((squares > (d * EPS) ** 2 * squares[0]).sum()) if squares[0] else 0
    kept = squares[:min(components, rank)]
    return Whitening(n, sums, kept / n, right @ right_vectors(diagonal, upper, kept), kept / max(squares.sum(), 1e-300))


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """The largest entry, by absolute value, of the whitened vectors' covariance minus the identity."""
    k, d = len(fitted.values), len(fitted.sums)
    if not k:
        return 0.0
    good = usable(vectors, vector).where(F.size(vector) == d).select(F.col(vector).alias("v"))

    def products(v: pa.Array) -> np.ndarray:
        w = fitted.apply(_on_grid(v, d))
        return w.T @ w

    return float(np.abs(_total(good, products, k * k, float).reshape(k, k) / fitted.n - np.eye(k)).max())


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Usable vectors with ``whitened``, their components, and ``deviation``; other columns as they were.

    ``deviation`` is the squared length of n times the distance from the mean
    on the grid, exact, or NULL where it exceeds 64 bits. Columns of these two
    names are replaced. Repeated rows give repeated rows.
    """
    d = len(fitted.sums)
    rows = usable(vectors, vector).where(F.size(vector) == d).drop("whitened", "deviation")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _on_grid(b[vector], d)
                far = fitted.deviations(x)
                exact = (far.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
                squares = pa.array((far ** 2).sum(1), mask=~exact)
                yield pa.RecordBatch.from_arrays([*b.columns, _rows(fitted.apply(x))["row"], squares], [*b.schema.names, "whitened", "deviation"])

    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    return rows.mapInArrow(add, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the main components, one row for each, with how well the whitening holds."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], schema)
    error, shares = identity_error(vectors, fitted), F.array(*map(F.lit, fitted.explained.tolist()))
    parts = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
