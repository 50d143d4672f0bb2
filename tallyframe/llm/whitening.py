"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are scaled to whole numbers, so every sum is exact and does not depend on how the rows
are dealt out. The covariances come from variances alone (polarisation): for two dimensions

    2 cov(x, y) = var(x + y) - var(x) - var(y)

so one pass adds up squared centred values for every dimension and for the sum of every two.
Vectors are centred before squaring at the whole number nearest to the mean; what is left of
the mean is taken off the totals exactly. Only totals, never vectors, reach the driver: one
number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import materialize, read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Larger entries, which no embedding should have, count as this.
_LARGEST = 2.0**40
# Smaller eigenvalues, as a share of the largest, are rounding errors.
_SMALLEST = 1e-11
_BLOCK = 2048


def _vectors(batch: pa.RecordBatch, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, scaled vectors) of the usable vectors of a batch, in blocks of one size."""
    column = batch.column(1)
    lengths = np.where(column.is_null().to_numpy(False), -1, column.value_lengths().fill_null(0).to_numpy(False))
    values = column.flatten().cast(pa.float64()).to_numpy(False)
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])[:-1]
    for n in np.unique(lengths[lengths > 0]):
        if size is not None and n != size:
            continue
        rows = np.flatnonzero(lengths == n)
        for i in range(0, len(rows), _BLOCK):
            some = rows[i : i + _BLOCK]
            block = values[starts[some][:, None] + np.arange(n)]
            finite = np.isfinite(block).all(axis=1)
            scaled = np.clip(np.floor(block[finite] * SCALE), -_LARGEST, _LARGEST).astype(np.int64)
            if finite.any():
                yield some[finite], scaled + OFFSET


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values``, as Python integers where the sum of ``terms`` of their squares might overflow."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values if largest * largest * terms < 2**63 else values.astype(object)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(size, n, totals) of this task's vectors of each size."""
    counts: dict[int, int] = {}
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for rows, x in _vectors(batch):
            size = x.shape[1]
            counts[size] = counts.get(size, 0) + len(rows)
            sums[size] = sums.get(size, 0) + x.sum(axis=0).astype(object)
    totals = pa.array([[int(v) for v in sums[s]] for s in counts], pa.list_(pa.decimal128(38, 0)))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64()), totals], ["size", "n", "totals"])


def _squares(centre: np.ndarray):
    """A task that adds up squares for each dimension, then for each pair of dimensions."""
    size = len(centre)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pairs = np.zeros(size, object), [np.zeros(size - 1 - i, object) for i in range(size)]
        for batch in batches:
            for _, x in _vectors(batch, size):
                z = _exact(np.ascontiguousarray((x - centre).T), 4 * len(x))
                own += (z * z).sum(axis=1)
                for i in range(size - 1):
                    both = z[i + 1 :] + z[i]
                    pairs[i] += (both * both).sum(axis=1)
        totals = [int(v) for part in (own, *pairs) for v in part]
        yield pa.RecordBatch.from_arrays([pa.array([totals], pa.list_(pa.decimal128(38, 0)))], ["totals"])

    return task


def _added(tasks: DataFrame, column: str = "totals") -> list:
    """The tasks' arrays, added entry by entry."""
    entries = tasks.select(F.posexplode(column).alias("at", "value"))
    return [r["value"] for r in entries.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]


@dataclass
class Whitening:
    """What :func:`fit` learned: ``n`` vectors with the sums ``totals`` and their covariance;
    ``directions`` has one column for each component, scaled to unit variance."""

    n: int
    totals: list[int]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, with the whole part taken off first to keep all digits."""
        whole = [round(Fraction(s, self.n)) for s in self.totals]
        rest = np.array([float(Fraction(s, self.n) - w) for s, w in zip(self.totals, whole)])
        return (x - np.array(whole, np.int64)).astype(float) - rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - total) ** 2 over the dimensions; None where it exceeds 64 bits."""
        whole = np.array([round(Fraction(s, self.n)) for s in self.totals], np.int64)
        rest = np.array([s - self.n * int(w) for s, w in zip(self.totals, whole)], object)
        z = x - whole
        largest = self.n * (int(np.abs(z).max(initial=0)) + 1)
        scaled = z * self.n - rest.astype(np.int64) if largest**2 * x.shape[1] < 2**63 else z.astype(object) * self.n - rest
        return [int(d) if d < 2**63 else None for d in (scaled * scaled).sum(axis=1)]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening from all of ``vectors`` (id, vector); None if there are none.

    Vectors that are NULL or empty, or hold NULL, infinite or NaN entries, are left out, and so
    are those of another size than most. Components come by falling variance; directions without
    any variance have none, so there may be fewer than asked for.
    """
    sizes = vectors.mapInArrow(_totals, "size int, n long, totals array<decimal(38,0)>")
    sizes = materialize(sizes, vectors.sparkSession, "vector_totals")
    most = sizes.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    n, size = most["n"], most["size"]
    totals = [int(v) for v in _added(sizes.where(F.col("size") == size))]
    whole = [round(Fraction(s, n)) for s in totals]
    rest = [s - n * w for s, w in zip(totals, whole)]

    squares = [int(v) for v in _added(vectors.mapInArrow(_squares(np.array(whole, np.int64)), "totals array<decimal(38,0)>"))]
    spread = lambda total, left: n * total - left * left  # n ** 2 times the variance, exactly
    own = [spread(squares[i], rest[i]) for i in range(size)]
    pairs = iter(squares[size:])
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = float(Fraction(own[i], n * n))
        for j in range(i + 1, size):
            both = spread(next(pairs), rest[i] + rest[j])
            covariance[i, j] = covariance[j, i] = float(Fraction(both - own[i] - own[j], 2 * n * n))

    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None], 0) < 0, -1, 1)
    real = values > max(values[0], 0) * _SMALLEST
    return Whitening(n, totals, covariance, values[real], axes[:, real] / np.sqrt(values[real]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(model.eigenvalues)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(k), np.zeros((k, k))
        for batch in batches:
            for _, x in _vectors(batch, len(model.totals)):
                w = model.centred(x) @ model.directions
                total += w.sum(axis=0)
                products += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([[*total, *products.ravel()]], pa.list_(pa.float64()))], ["totals"])

    added = np.array(_added(vectors.mapInArrow(task, "totals array<double>"))) / model.n
    mean, products = added[:k], added[k:].reshape(k, k)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector of ``vectors`` (id, vector) and component.

    Columns: the id, ``component`` from 1, ``n`` (vectors fitted), ``deviation`` (the vector's exact
    squared distance from the mean, times n squared; NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``. Vectors left out
    by :func:`fit` have no rows; the table is empty if there is no variance.
    """
    name = vectors.columns[0]
    schema = f"`{name}` {vectors.schema[0].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(vectors, components)
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, model)
    k = len(model.eigenvalues)
    explained = model.eigenvalues / np.trace(model.covariance)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _vectors(batch, len(model.totals)):
                m = len(rows)
                columns = [
                    batch.column(0).take(pa.array(np.repeat(rows, k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, model.n)),
                    pa.array(model.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array((model.centred(x) @ model.directions).ravel()),
                    pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [name, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(task, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row of ``embeddings``, whitened on all of them."""
    return whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
