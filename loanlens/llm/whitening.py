"""Whitening of vectors along the principal axes of their covariance.

Vectors are turned into whole numbers, so counts, sums and squared deviations are
exact. Three passes over the vectors give their sums, their centred scatter matrix and,
as a check of the result, the scatter of the whitened vectors. Tasks send one partial
matrix each; Spark adds them up row by row.

The matrix is as large as the vectors are long, whatever their number, and is factored
on the driver: a pivoted Cholesky factor L of the scatter, then one-sided Jacobi
rotations of the columns of L until they are orthogonal. Their squared norms are the
eigenvalues, and the columns scaled to length one the components. Working on L rather
than on the scatter keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A component c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
# Components from here on count as infinite: sums of them would leave 64 bits.
TOO_LARGE = 2.0 ** 40
# Squared deviations from here on don't fit a 64-bit column.
TOO_FAR = 9e18
# Vector entries worked on at a time.
ENTRIES = 1 << 20


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to the scatter, one column for each pivot, largest first.

    Rows keep their order; sorted by pivot, L is lower triangular. It ends at the rank:
    once no diagonal entry is left above rounding."""
    rest, columns = scatter.copy(), []
    least = len(scatter) * np.finfo(float).eps * scatter.diagonal().max(initial=0.0)
    while len(columns) < len(scatter) and rest.diagonal().max() > least:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(scatter), 0))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns after one-sided Jacobi rotations, longest first.

    Each round rotates disjoint pairs of columns at once; after a sweep of rounds every
    two columns have met."""
    g = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    half, order = g.shape[1] // 2, np.arange(g.shape[1])
    for _ in range(sweeps):
        rotated = False
        for _ in range(max(1, g.shape[1] - 1) if half else 0):
            i, j = order[:half], order[half:][::-1]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            rotated |= bool(skew.any())
            slope = (bb - aa) / np.where(skew, 2 * ab, 1.0)
            tangent = np.where(skew, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            g[:, i], g[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not rotated:
            break
    norms = np.linalg.norm(g, axis=0)
    return g[:, np.argsort(-norms, kind="stable")[:factor.shape[1]]]


@dataclass
class Axes:
    """What is learned from all vectors of one length."""

    n: int
    sums: np.ndarray
    # Components as columns, each divided by the root of its eigenvalue.
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whole_deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sums for each row as whole numbers, and whether its squares fit 64 bits."""
        centre = self.sums // self.n
        rest = self.sums - self.n * centre
        size = ((self.n * (x - centre).astype(float) - rest) ** 2).sum(axis=1)
        return self.n * (x - centre) - rest, size < TOO_FAR

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; the whole part is taken off exactly."""
        centre = self.sums // self.n
        return (x - centre) - (self.sums - self.n * centre) / self.n


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number vectors of a column, by length and in slices."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for d in np.unique(lengths):
        at = np.flatnonzero(lengths == d)
        step = max(1, ENTRIES // int(d))
        for k in range(0, len(at), step):
            rows = at[k:k + step]
            values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            yield rows, (np.floor(values * SCALE).astype(np.int64) + SHIFT).reshape(len(rows), d)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length, the number of vectors and the sum of `part`, a matrix, over all
    slices of them. Each task sends one matrix a length; its rows are added up in parallel."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            for _, x in _matrices(batch.column(0)):
                held = total.setdefault(x.shape[1], [0, 0])
                held[0], held[1] = held[0] + len(x), held[1] + part(x)
        for d, (n, matrix) in total.items():
            rows = len(matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array([d] * rows, pa.int64()), pa.array(range(rows), pa.int64()), pa.array([n] * rows, pa.int64()),
                 pa.array(list(matrix))], names=["d", "row", "n", "part"])

    def add(group: pa.Table) -> pa.Table:
        parts = group.column("part").combine_chunks()
        total = parts.flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1).sum(axis=0)
        return pa.table({"d": group.column("d")[:1], "row": group.column("row")[:1],
                         "n": pa.array([pc.sum(group.column("n")).as_py()]), "part": pa.array([total])})

    schema = f"d long, row long, n long, part array<{kind}>"
    found: dict[int, tuple[int, list]] = {}
    for r in vectors.mapInArrow(partial, schema).groupBy("d", "row").applyInArrow(add, schema).orderBy("d", "row").collect():
        found.setdefault(r["d"], (r["n"], []))[1].append(r["part"])
    return {d: (n, np.array(matrix)) for d, (n, matrix) in found.items()}


def fit_axes(vectors: DataFrame, components: int) -> dict[int, Axes]:
    """The axes of all vectors (column v, usable ones only), by length."""
    axes = {d: Axes(n, sums[0], np.eye(d), np.ones(d))
            for d, (n, sums) in _added(vectors, lambda x: x.sum(axis=0, keepdims=True), "long").items()}

    def scatter(x: np.ndarray) -> np.ndarray:
        moved = axes[x.shape[1]].centred(x) @ axes[x.shape[1]].scaled
        return moved.T @ moved

    for d, (n, matrix) in _added(vectors, scatter, "double").items():
        columns = orthogonal_columns(pivoted_cholesky(matrix / n))[:, :components]
        values = (columns ** 2).sum(axis=0)
        # A column has the root of its eigenvalue for length: once makes it a unit vector, twice whitens.
        axes[d].scaled, axes[d].explained = columns / values, values / max(matrix.trace() / n, 1e-300)
    varied = {d for d in axes if axes[d].scaled.shape[1]}
    if varied:
        lengths = F.size("v").isin([int(d) for d in varied])
        for d, (n, matrix) in _added(vectors.where(lengths), scatter, "double").items():
            axes[d].identity_error = float(np.abs(matrix / n - np.eye(len(matrix))).max())
    return axes


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *,
                   components: int = 32) -> DataFrame:
    """Vectors whitened along their first principal components, fitted on all of them.

    Returns a row for each usable vector: the id (under its own name), n (vectors in the
    fit), deviation (the sum over dimensions of (n * x - sum)^2, exact; null from 9e18 on),
    whitened (its coordinate on each component, by falling eigenvalue, with variance one),
    explained (each component's share of the variance) and identity_error (the largest
    entry of the whitened vectors' covariance less the identity).

    Null and empty vectors and those with a null, NaN, infinite or huge (TOO_LARGE)
    component are left out. Repeated rows and ids and null ids count like any others.
    Vectors of different lengths are fitted apart. Where vectors vary in fewer directions
    than `components`, there are fewer coordinates, and none where all are equal. Other
    columns are ignored. An empty table gives an empty result.
    """
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(
        f"size(v) > 0 and forall(v, c -> c is not null and abs(c) < {TOO_LARGE}D)")
    axes = fit_axes(usable.select("v"), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch.column(1)):
                own = axes[x.shape[1]]
                whole, fits = own.whole_deviation(x)
                repeat = lambda value: pa.array([value] * len(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), repeat(own.n), pa.array((whole ** 2).sum(axis=1), mask=~fits),
                     pa.array(list(own.centred(x) @ own.scaled), pa.list_(pa.float64())),
                     pa.array([own.explained] * len(x), pa.list_(pa.float64())), repeat(own.identity_error)],
                    names=["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, "id long, n long, deviation long, whitened array<double>, explained array<double>, "
                                      "identity_error double").withColumnRenamed("id", id_column)
