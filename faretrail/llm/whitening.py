"""Whitening of embeddings: principal directions scaled to unit variance.

The covariance matrix is never formed, as that would square the rounding errors.
Blocks of centred rows are reduced by QR to one triangle R, Householder reflections
make R bidiagonal, and the differential quotient-difference method with shifts (dqds)
finds its singular values to full relative precision. Twisted factorisations then
give the directions. Only the triangle, as wide as a vector, is solved in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.staging import stored

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
CLOSE = 1e-7  # relative distance below which eigenvalues need their directions kept apart
FACTORS_AT_ONCE = 32


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of the square ``matrix`` = U B V^T, by Householder reflections."""
    b = matrix.astype(float)
    n = len(b)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        return x / length if length > TINY else x * 0

    for k in range(n):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k + 2 < n:
            u = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One transform and the safe shift for the next one; None if ``shift`` was too large."""
    d = q[0] - shift
    new_q, new_e, inverse = [], [], 0.0
    for i, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / max(d, TINY)
        total = d + off
        ratio = q[i + 1] / max(total, TINY)
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e, 1 / (inverse + 1 / max(d, TINY)))


def singular_squares(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds.

    A transform without shift bounds the smallest value from below, and that bound is
    the next shift. A matrix splits where an element above the diagonal vanishes.
    """
    found = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            small = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (shifted + min(q[i], q[i + 1])) or e[i] < TINY), None)
            if small is not None:
                blocks.append((q[: small + 1], e[:small], shifted))
                q, e = q[small + 1 :], e[small + 1 :]
                continue
            q, e, bound = _dqds_step(q, e, 0.0)
            if step := _dqds_step(q, e, bound):
                q, e, _ = step
                shifted += bound
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of B^T B for ``value``, from the factorisations downward and upward.

    They meet in the row where the remainder is smallest, which is where the vector is large.
    """
    q, e, cross = diagonal**2, above**2, diagonal[:-1] * above
    n = len(q)
    tiny = max(EPS**2 * value, TINY)
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.zeros(n), np.zeros(n)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = down[i] + q[i]
        pivot = pivot if abs(pivot) > tiny else tiny
        lower[i] = cross[i] / pivot
        down[i + 1] = e[i] * down[i] / pivot - value
    for i in range(n - 2, -1, -1):
        pivot = e[i] + up[i + 1]
        pivot = pivot if abs(pivot) > tiny else tiny
        upper[i] = cross[i] / pivot
        up[i] = q[i] * up[i + 1] / pivot - value
    k = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def _apart(tridiagonal: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """A direction for an eigenvalue that is nearly repeated, at right angles to those ``others`` of the same value."""
    basis = np.array(others)
    z = np.random.default_rng(len(others)).normal(size=len(tridiagonal))
    shifted = tridiagonal - np.eye(len(z)) * (value + (64 * EPS * np.abs(tridiagonal).max() or 1.0))
    for _ in range(4):
        z = np.linalg.solve(shifted, z)
        for _ in range(2):
            z -= basis.T @ (basis @ z)
        z /= np.linalg.norm(z)
    return z


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of R^T R, largest first, and the unit eigenvectors of the first ``components`` as rows."""
    diagonal, above, v = bidiagonal(triangle)
    values = singular_squares(diagonal, above)
    tridiagonal = np.diag(diagonal**2 + np.concatenate([[0.0], above**2])) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    found: list[np.ndarray] = []
    for k, value in enumerate(values[:components]):
        near = [found[j] for j in range(k) if values[j] - value <= CLOSE * values[j]]
        found.append(_apart(tridiagonal, value, near) if near else twisted_vector(diagonal, above, value))
    rows = np.array(found).reshape(-1, len(values)) @ v.T
    signs = np.sign(rows[np.arange(len(rows)), np.argmax(np.abs(rows), axis=1)])
    return values, rows * signs[:, None]


@dataclass
class Whitening:
    """What whitens a vector: counts and sums of the fitted vectors, variances and directions."""

    n: int
    sums: np.ndarray
    variances: np.ndarray  # of the components kept, largest first
    directions: np.ndarray  # unit vectors, one row for each component
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Share of all variance in each component; 0 where all fitted vectors are equal."""
        return [float(e / self.total_variance) if self.total_variance else 0.0 for e in self.variances]

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows on each direction, in standard deviations; NaN where a component has no variance."""
        flat = self.variances <= EPS**2 * max(self.total_variance, TINY)
        scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, self.variances)))
        return centred(rows, self.n, self.sums) @ self.directions.T / scale

    def whiten(self, vector: Column | str) -> Column:
        """Each vector's components as array<double>; null for null vectors and those of another length."""
        model = self

        @F.arrow_udf("array<double>")
        def run(vectors: pa.Array) -> pa.Array:
            fits = np.array([n == len(model.sums) for n in vectors.value_lengths().to_pylist()], bool)
            out = model.project(_matrix(vectors.filter(pa.array(fits)), len(model.sums)))
            places = np.concatenate([[0], np.cumsum(fits * out.shape[1])]).astype(np.int32)
            values = pa.array(out.ravel(), mask=np.isnan(out.ravel()))
            return pa.ListArray.from_arrays(pa.array(places, mask=np.append(~fits, False)), values)

        return run(vector)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean sums/n, with one rounding only: integers as far as they fit."""
    if len(rows) and n * float(np.abs(rows).max()) + float(np.abs(sums).max()) >= 2**62:
        return rows - sums / n
    return (rows * n - sums) / n


def _sums(vectors: DataFrame, width: int, of) -> np.ndarray:
    """Sum over all rows of ``of(matrix)``, a vector of bounded length; one partial sum leaves each task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "x"])

    kind = "double" if of(np.zeros((1, width), np.int64)).dtype.kind == "f" else "bigint"
    rows = vectors.mapInArrow(partial, f"at bigint, x {kind}").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return np.array([r.x for r in rows])


def _triangle(vectors: DataFrame, width: int, prepare) -> np.ndarray:
    """R of the QR factorisation of all rows: one triangle for each task, then of their stacked triangles."""

    def reduced(prepare):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.zeros((0, width))
            for batch in batches:
                r = np.linalg.qr(np.vstack([r, prepare(_matrix(batch.column(0), width))]), mode="r")
            if len(r):
                yield pa.RecordBatch.from_arrays([pa.array(r.tolist(), pa.list_(pa.float64()))], names=["r"])

        return run

    rows = stored(vectors.mapInArrow(reduced(prepare), "r array<double>"), "whitening")
    while (n := rows.count()) > FACTORS_AT_ONCE * width:
        rows = stored(rows.repartition(-(-n // (FACTORS_AT_ONCE * width))).mapInArrow(reduced(lambda r: r), "r array<double>"), "whitening")
    stacked = np.vstack([np.zeros((width, width)), *[np.array(r.r)[None] for r in rows.collect()]])
    return np.linalg.qr(stacked, mode="r")


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 4) -> tuple[Whitening | None, DataFrame]:
    """The whitening of the distinct integer vectors (array<bigint> without null elements), and those vectors.

    Copies of a vector count once. Null and empty vectors, and those of another length than
    the most common one, take no part. Without vectors there is no whitening (None).
    """
    distinct = stored(vectors.select(F.col(vector).alias("x")).where(F.size("x") > 0).distinct(), "whitening")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return None, distinct
    width, n = lengths
    distinct = distinct.where(F.size("x") == width)
    sums = _sums(distinct, width, lambda rows: rows.sum(0))
    values, directions = principal_directions(_triangle(distinct, width, lambda rows: centred(rows, n, sums)), components)
    return Whitening(n, sums, values[:components] / n, directions, float(values.sum()) / n), distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""

    def moments(rows: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(model.project(rows))
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    k = len(model.variances)
    found = _sums(distinct, len(model.sums), moments) / model.n
    mean, square = found[:k], found[k:].reshape(k, k)
    varied = np.diag(~np.isnan(model.project(np.zeros((1, len(model.sums)), np.int64))[0]))
    return float(np.abs(square - np.outer(mean, mean) - varied).max())
