"""Whitening of embeddings: uncorrelated components of variance 1, from an exact covariance.

Tasks only add up squares: of every dimension, and of the sum of every two dimensions. As
var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these variances give every covariance.
Vectors are first put on a grid of whole numbers, so all sums are exact, whatever the order in which
tasks end; only the eigenvectors are rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Grid steps in a unit, and where 0 lies on the grid.
STEPS, ZERO = 64, 1_000_000
#: Entries of greater magnitude count as this one; all sums then fit 38 digits.
FARTHEST = float(1 << 34)
#: Components with less than this share of the greatest variance are rounding errors.
FLAT = 1e-12
EXACT = "decimal(38,0)"


def _grid(column: pa.Array) -> np.ndarray:
    """One row of whole numbers per vector; all vectors of the column are equally long."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries = np.clip(entries, -FARTHEST, FARTHEST).reshape(len(column), -1)
    return np.floor(entries * STEPS).astype(np.int64) + ZERO


def _added(rows: np.ndarray) -> np.ndarray:
    """Exact column sums: 64-bit where they surely fit, else Python's whole numbers."""
    fits = not rows.size or float(np.abs(rows).max()) * len(rows) < 2**62
    return rows.sum(axis=0) if fits else rows.astype(object).sum(axis=0)


def _squares(rows: np.ndarray) -> np.ndarray:
    """Squares of whole numbers, exact."""
    return rows * rows if not rows.size or np.abs(rows).max() < 2**31 else rows.astype(object) ** 2


def _exact(values: list[int]) -> pa.Array:
    return pa.array([str(int(v)) for v in values])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors and sum of every dimension, over a task."""
    n, total = 0, None
    for batch in batches:
        if len(batch):
            more = _added(_grid(batch.column(0))).astype(object)
            n, total = n + len(batch), more if total is None else total + more
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), _exact(total)], ["i", "n", "total"])


def _pair_squares(centre: np.ndarray):
    """Sum of squares of every dimension (i = j) and of every sum of two, less their centres, over a task."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = _grid(batch.column(0)) - centre
            found = [_added(_squares(np.hstack([rows[:, i : i + 1], rows[:, i + 1 :] + rows[:, i : i + 1]]))).astype(object) for i in range(len(centre))]
            held = found if held is None else [a + b for a, b in zip(held, found, strict=True)]
        for i, row in enumerate(held or []):
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(row), pa.int32()), pa.array(range(i, i + len(row)), pa.int32()), _exact(row)], ["i", "j", "squares"])

    return squares


class Fit:
    """What all vectors have in common: their number, sums, exact covariance and its components."""

    def __init__(self, n: int, sums: list[int], centre: np.ndarray, squares: dict[tuple[int, int], int], components: int) -> None:
        self.n, self.centre = n, centre
        self.off = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]  # what the whole-number centre misses, times n
        d = len(sums)
        #: n * n times each variance: of a dimension, or of a sum of two
        varied = {(i, j): n * q - (self.off[i] + self.off[j] * (i != j)) ** 2 for (i, j), q in squares.items()}
        covariance = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                twice = varied[i, j] - varied[i, i] - varied[j, j] if i != j else 2 * varied[i, i]
                covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
        values, vectors = np.linalg.eigh(covariance)
        order = [k for k in np.argsort(-values) if values[k] > FLAT * max(values.max(), 0)][:components]
        self.explained = values[order] / np.trace(covariance)
        self.whitener = vectors[:, order] / np.sqrt(values[order])

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre - np.array([o / self.n for o in self.off])) @ self.whitener

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, times n * n; null beyond a 64-bit number."""
        apart, off = rows - self.centre, np.array(self.off)
        most = self.n * float(np.abs(apart).max()) + float(np.abs(off).max())
        if most * most * apart.shape[1] >= 2**62:
            apart, off = apart.astype(object), off.astype(object)
        return [int(x) if x < 2**63 else None for x in ((self.n * apart - off) ** 2).sum(axis=1)]


def _spread(fit: Fit):
    """Sums of products of whitened components over a task."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = 0
        for batch in batches:
            if len(batch):
                rows = fit.whitened(_grid(batch.column(0)))
                held = held + rows.T @ rows
        if not np.isscalar(held):
            i, j = np.indices(held.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(held.ravel())], ["i", "j", "product"])

    return products


def _projected(fit: Fit, error: float):
    k = len(fit.explained)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            rows = _grid(batch.column(1))
            many = len(rows) * k
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(many, fit.n)),
                pa.array(fit.deviations(rows), pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                pa.array(fit.whitened(rows).ravel()),
                pa.array(np.tile(fit.explained, len(rows))),
                pa.array(np.full(many, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return projected


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector in the ``components`` directions in which all vectors vary most, scaled to variance 1.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (an array of numbers); other columns are
    ignored. Returns a row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors that took part), ``deviation`` (squared distance from the mean on the
    grid, times n * n, exact; null if it exceeds a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, at most).

    Vectors that are null or empty, or hold null or non-finite entries, are left out, as are those
    of another length than most. Rows that repeat a vec_id, or have none, each count and return.
    Directions in which nothing varies have no component, so equal vectors, or a single one, return
    nothing. The driver holds one number for every two dimensions, never vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("size(embedding) > 0").where(finite)
    kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], kind)
    usable = usable.where(F.size("embedding") == lengths["length"])
    entries = usable.select("embedding")

    sums = entries.mapInArrow(_sums, "i int, n long, total string").groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast(EXACT)).alias("total")).orderBy("i").collect()
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    squares = entries.mapInArrow(_pair_squares(centre), "i int, j int, squares string").groupBy("i", "j").agg(F.sum(F.col("squares").cast(EXACT)).alias("squares")).collect()
    fit = Fit(n, totals, centre, {(r["i"], r["j"]): int(r["squares"]) for r in squares}, components)

    products = entries.mapInArrow(_spread(fit), "i int, j int, product double").groupBy("i", "j").agg((F.sum("product") / n).alias("covariance"))
    apart = products.agg(F.max(F.abs(F.col("covariance") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)))).first()[0]
    return usable.mapInArrow(_projected(fit, apart or 0.0), kind)
