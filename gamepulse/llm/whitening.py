"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first rounded down to whole 64ths, so that all sums are exact. The covariance
comes from variances alone: the variance of the sum of two dimensions, less the variance
of each, is twice their covariance. Each task adds up the squares of the centred values of
every dimension and of every sum of two; only these totals, one for each pair of
dimensions, reach the Spark driver, which finds the eigenvectors.

Equal vectors count once in all statistics, so that a vector repeated often doesn't bend
them. Vectors that are null, empty, of another length than most, or that hold null,
non-finite or huge entries (``LARGEST`` or more) are dropped. A component without
variance has the value null. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import staged

STEPS = 64
OFFSET = 1_000_000
LARGEST = float(1 << 40)
COMPONENTS = 16
TOTALS = "i int, j int, total decimal(38,0)"


def whole_entries(vector: Column) -> Column:
    """The entries as whole numbers of 64ths plus an offset; null if one can't be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + F.lit(OFFSET))
    return F.when(usable & (F.size(vector) > 0), whole)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a type that holds a sum of ``terms`` squares of sums of two of them."""
    top = int(np.abs(values).max(initial=0))
    return values if (2 * top) ** 2 * terms < 1 << 63 else values.astype(object)


def _totals(fit: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], int]:
    """Exact totals over all rows of the matrix that ``of_batch`` gives for each batch."""

    def add_up(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of_batch(matrix(batch.column(0))).astype(object)
        if np.ndim(total):
            i, j = np.indices(total.shape)
            sums = pa.array([Decimal(int(t)) for t in total.flat], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), sums], ["i", "j", "total"]
            )

    summed = fit.select("x").mapInArrow(add_up, TOTALS).groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r.i, r.j): int(r.total) for r in summed.collect()}


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension (diagonal) and of each sum of two (above it)."""
    d = exact(x - centre, len(x))
    out = np.zeros((d.shape[1], d.shape[1]), dtype=d.dtype)
    for i in range(d.shape[1]):
        out[i, i] = (d[:, i] ** 2).sum()
        out[i, i + 1 :] = ((d[:, i : i + 1] + d[:, i + 1 :]) ** 2).sum(axis=0)
    return out


class Whitening(NamedTuple):
    n: int
    centre: np.ndarray  # whole numbers next to the means
    rest: np.ndarray  # what the sums have beyond n times the centre
    components: np.ndarray  # one unit vector in each column
    variances: np.ndarray  # by component
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest.astype(float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The values of each row in each component; NaN where it has no variance."""
        # Below this, a variance is only the rounding of the others.
        real = self.variances > 1e-12 * self.total_variance
        return self.centred(x) @ self.components / np.sqrt(np.where(real, self.variances, np.nan))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times n squared; None beyond 64 bits."""
        d = x - self.centre
        top = self.n * int(np.abs(d).max(initial=0)) + max(map(abs, self.rest.tolist()))
        kind = np.int64 if top**2 * d.shape[1] < 1 << 63 else object
        sums = ((d.astype(kind) * self.n - self.rest.astype(kind)) ** 2).sum(axis=1).tolist()
        return [s if s < 1 << 63 else None for s in sums]


def covariance(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from exact variances of dimensions and of their sums."""
    dims = len(rest)
    spread = lambda i, j: n * squares[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2
    own = [spread(i, i) for i in range(dims)]
    out = np.empty((dims, dims))
    for i in range(dims):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, dims):
            out[i, j] = out[j, i] = (spread(i, j) - own[i] - own[j]) / (2 * n**2)
    return out


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The components of the vectors ``x``, each row counted once; None without rows."""
    n = fit.count()
    if not n:
        return None
    sums = _totals(fit, lambda x: exact(x, len(x)).sum(axis=0)[None, :])
    total = [sums[0, i] for i in range(len(sums))]
    centre = np.array([t // n for t in total], dtype=np.int64)
    rest = [t % n for t in total]
    v = covariance(n, rest, _totals(fit, lambda x: _squares(x, centre)))
    variances, vectors = np.linalg.eigh(v)
    vectors, variances = vectors[:, ::-1][:, :components], variances[::-1][:components]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return Whitening(n, centre, np.array(rest, dtype=np.int64), vectors * signs, variances, float(np.trace(v)))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most in any entry."""

    def add_up(batches):
        total = np.zeros((model.components.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                w = np.nan_to_num(model.whitened(matrix(batch.column(0))))
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    parts = fit.select("x").mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums").alias("at", "part"))
    sums = {r.at: r.total for r in parts.groupBy("at").agg(F.sum("part").alias("total")).collect()}
    size = model.components.shape[1]
    found = np.array([sums[k] for k in range(size**2)]).reshape(size, size) / model.n
    real = ~np.isnan(model.whitened(model.centre[None, :])[0])
    return float(np.abs(found - np.eye(size))[np.ix_(real, real)].max(initial=0.0))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component, the component of largest variance first.

    ``deviation`` is the squared distance from the mean in whole numbers, ``whitened`` the
    value in the component, ``explained`` the component's share of the variance.
    """
    rows = vectors.select(vectors[key].alias("key"), whole_entries(vectors[vector]).alias("x")).where("x IS NOT NULL")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    rows = rows.where(F.size("x") == (lengths.dims if lengths else 0))
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    error = identity_error(fit, model) if model else 0.0

    def project(batches):
        for batch in batches:
            x = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(model.centre)), dtype=np.int64)
            values = model.whitened(x)
            size = values.shape[1]
            row = np.repeat(np.arange(len(x)), size)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()),
                pa.array(np.full(len(row), model.n), pa.int64()),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(row)),
                pa.array(values.ravel(), from_pandas=True),
                pa.array(np.tile(model.variances / (model.total_variance or 1.0), len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading components of every embedding, whitened over the distinct ones."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
