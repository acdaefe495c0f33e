"""Whitening of embeddings, with leading components found by slicing the spectrum.

Each component is a unit eigenvector of the vectors' covariance.  How many eigenvalues lie
above a number follows from the signs in an LDLᵀ factorisation of the covariance less that
number, which reflections have made tridiagonal first.  Such counts halve an interval until it holds one wanted eigenvalue, Rayleigh quotient
iteration then converges on it, and two more counts certify which one it is.

Sums and products are gathered over all rows by Spark.  Only the covariance, whose size is
the square of the vectors' length and does not grow with the table, comes to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading components that are kept by default.
COMPONENTS = 8
# A component with a smaller share of the variance than this is rounding noise and isn't whitened.
LEAST_SHARE = 1e-13
# Steps of Rayleigh quotient iteration; it triples the right digits with each.
STEPS = 12


class Whitening(NamedTuple):
    """What whitens vectors of one length: a component per row, by falling variance, which is ``values``.

    ``sums`` of the ``rows`` vectors are exact for whole numbers while they stay below 2**53.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    rest = matrix.copy()
    for at in range(len(rest) - 2):
        normal = rest[at + 1 :, at].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        if length := np.linalg.norm(normal):
            normal /= length
            rest[at + 1 :] -= 2 * np.outer(normal, normal @ rest[at + 1 :])
            rest[:, at + 1 :] -= 2 * np.outer(rest[:, at + 1 :] @ normal, normal)
    return np.diagonal(rest).copy(), np.diagonal(rest, 1) ** 2


def eigenvalues_above(bands: tuple[np.ndarray, np.ndarray], limit: float, noise: float) -> int:
    """How many eigenvalues exceed ``limit``: the positive pivots of the LDLᵀ factorisation of the matrix less that limit.

    ``bands`` are those of ``tridiagonal``, so that a factorisation takes one step a row.
    """
    above, pivot = 0, 1.0
    for entry, beside in zip(bands[0].tolist(), [0.0, *bands[1].tolist()], strict=True):
        pivot = entry - limit - beside / pivot
        if abs(pivot) < noise:
            pivot = -noise
        above += pivot > 0
    return above


def _converged(matrix: np.ndarray, start: float, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, which is orthogonal to the rows of ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value, one = start, np.eye(len(matrix))
    for step in range(STEPS):
        try:
            vector = np.linalg.solve(matrix - value * one, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + noise) * one, vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step:  # the first step at the middle of the interval settles which eigenvalue is meant
            value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= noise:
            break
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Equal eigenvalues share their vectors in any orthogonal choice.
    """
    width = len(matrix)
    size = float(np.abs(matrix).sum(axis=1).max())
    if size == 0:
        return np.zeros(min(count, width)), np.eye(min(count, width), width)
    matrix, noise = matrix / size, 4 * np.finfo(float).eps * width
    bands = tridiagonal(matrix)
    counted = lambda limit: eigenvalues_above(bands, limit, np.finfo(float).eps * noise)
    values, vectors = np.zeros(0), np.zeros((0, width))
    for number in range(1, min(count, width) + 1):
        low, high = -1 - noise, 1 + noise  # the eigenvalue with this number lies between them
        above_low, above_high = width, 0
        while True:
            middle = (low + high) / 2
            alone = above_low == number and above_high == number - 1
            if alone or high - low <= 2 * noise:
                value, vector = _converged(matrix, middle, vectors, noise)
                if high - low <= 2 * noise or (low < value <= high and counted(value - 2 * noise) >= number > counted(value + 2 * noise)):
                    break
            above = counted(middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values * size, vectors


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch that have this length."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(sizes[sizes > 0]).tolist():
            yield _matrix(batch.filter(pa.array(sizes == width)), width)


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number and sums of the vectors of each length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for rows in _by_width(batches):
            total[rows.shape[1]] = total.get(rows.shape[1], 0) + np.append(rows.sum(axis=0), len(rows))
        for width, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, width)), pa.array(np.arange(width + 1)), pa.array(sums)], names=["width", "at", "sum"])

    sums = vectors.mapInArrow(add, "width bigint, at bigint, sum double").groupBy("width", "at").agg(F.sum("sum").alias("sum"))
    found: dict[int, np.ndarray] = {}
    for width, at, value in sums.collect():
        found.setdefault(width, np.zeros(width + 1))[at] = value
    return {width: (int(s[-1]), s[:-1]) for width, s in found.items()}


def covariances(df: DataFrame, vector: str) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Number, sums and covariance (by that number) of the vectors of each length, centred before they are multiplied."""
    vectors = df.select(F.col(vector).cast("array<double>"))
    known = _sums(vectors)
    means = {width: sums / rows for width, (rows, sums) in known.items()}

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for rows in _by_width(batches):
            centred = rows - means[rows.shape[1]]
            total[rows.shape[1]] = total.get(rows.shape[1], 0) + centred.T @ centred
        for width, products in total.items():
            for at, row in enumerate(products):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(width - at, x)) for x in (width, at)] + [pa.array(np.arange(at, width)), pa.array(row[at:])], names=["width", "i", "j", "sum"])

    products = vectors.mapInArrow(multiply, "width bigint, i bigint, j bigint, sum double").groupBy("width", "i", "j").agg(F.sum("sum").alias("sum"))
    found = {width: np.zeros((width, width)) for width in known}
    for width, i, j, value in products.collect():
        found[width][i, j] = found[width][j, i] = value / known[width][0]
    return {width: (*known[width], matrix) for width, matrix in found.items()}


def fit_whitening(df: DataFrame, vector: str, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of vector in ``df``, fitted on all its rows; see ``usable`` for which may take part."""
    fitted = {}
    for width, (rows, sums, covariance) in covariances(df.where(usable(F.col(vector))), vector).items():
        values, vectors = leading_components(covariance, components)
        fitted[width] = Whitening(rows, sums, vectors, values, float(np.trace(covariance)))
    return fitted


def whiten(df: DataFrame, vector: str, fitted: dict[int, Whitening]) -> DataFrame:
    """``df`` with ``whitened``: each vector less the mean, on the components, in standard deviations.

    It is null for a vector that is null, empty, not finite or of a length that was not fitted.
    Components without variance give null entries.  A column of ``df`` named ``whitened`` is replaced.
    """
    scales = {}
    for width, model in fitted.items():
        varies = model.values > LEAST_SHARE * max(model.trace, np.finfo(float).tiny)
        scales[width] = model.sums / model.rows, (model.components / np.sqrt(np.where(varies, model.values, 1))[:, None]).T, varies

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        parts, order = [pa.nulls(int((~np.isin(sizes, list(scales))).sum()), pa.list_(pa.float64()))], [np.flatnonzero(~np.isin(sizes, list(scales)))]
        for width, (mean, axes, varies) in scales.items():
            at = np.flatnonzero(sizes == width)
            rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            values = pa.array(((rows - mean) @ axes).ravel(), mask=~np.tile(varies, len(at)))
            parts.append(pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(varies), pa.int32()), values))
            order.append(at)
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order), kind="stable")))

    return df.withColumn("whitened", projected(F.when(usable(F.col(vector)), F.col(vector).cast("array<double>"))))


def identity_error(whitened: DataFrame) -> float | None:
    """The largest absolute entry of the covariance of ``whitened`` less the identity; None if nothing varies.

    Components without variance, whose entries are null, are left out.
    """
    varying = whitened.select(F.filter("whitened", lambda x: x.isNotNull()).alias("whitened")).where("whitened is not null")
    found = covariances(varying, "whitened")
    return max((float(np.abs(c - np.eye(len(c))).max()) for _, _, c in found.values()), default=None)
