"""Whitening of embeddings: centred vectors are turned and scaled so that their
components are uncorrelated and have variance 1.

The centred rows, a matrix far too tall for one machine, are orthogonalised by
shifted Cholesky QR: each pass over the rows sums their Gram matrix (as wide as
a vector is long), whose Cholesky factor makes the rows more nearly orthogonal
through a triangular solve.  The shift keeps the first factor defined however
ill-conditioned the rows are.  The product R of all factors has the singular
values and right singular vectors of the rows, without ever squaring their
condition number as an eigendecomposition of the covariance would.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Passes needed: one for well-conditioned rows and one to confirm, a few more if
# some directions hardly vary.
MOST_PASSES = 8
# Directions in which vectors vary less than this, beside the widest, hold rounding only.
LEAST_SPREAD = 1e-11
_EPSILON = float(np.finfo(np.float64).eps)


@dataclasses.dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums`` for each dimension; ``axes`` (one a row) are
    the directions of greatest variance, ``variances`` those along them, and
    ``total`` that of all directions."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        # Exact up to the division for vectors of whole numbers.
        return (self.n * rows - self.sums) / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes.T / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is as long as the longest and has neither null nor
    infinite entries nor NaN."""
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))  # NaN is greater than infinity
    whole = vectors.where(F.forall(column, entry))
    length = whole.select(F.max(F.size(column))).first()[0] or 0
    return whole.where((F.size(column) == length) & (F.size(column) > 0))


def as_rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    entries = pc.list_flatten(batch.column(column)).cast(pa.float64()).to_numpy()
    return entries.reshape(batch.num_rows, -1)


def total(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over blocks of rows, whose size doesn't depend on
    the number of rows.  Each task sends one partial sum."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = 0.0
        for batch in batches:
            if batch.num_rows:
                found = found + measure(as_rows(batch, column)).ravel()
        if np.ndim(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])

    sums = vectors.select(column).mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = {r["at"]: r["value"] for r in sums.collect()}
    return np.array([found[at] for at in range(len(found))])


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular factor of ``gram`` with at least ``shift`` on its
    diagonal; more if rounding has left it indefinite."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _EPSILON * np.trace(gram), np.finfo(np.float64).tiny)


def fit(vectors: DataFrame, column: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``usable`` vectors, with at most so many components; None
    if there are no vectors.

    Directions in which the vectors don't vary beyond rounding have no
    component, so equal vectors have none at all.
    """
    first = total(vectors, column, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(first):
        return None
    model = Whitening(int(first[-1]), first[:-1], np.zeros((0, len(first) - 1)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows)
        for factor in factors:
            rows = solved(rows, factor)
        return rows.T @ rows

    width = len(model.sums)
    product = np.eye(width)
    spread = 0.0
    for _ in range(MOST_PASSES):
        found = total(vectors, column, gram).reshape(width, width)
        if not found.any():
            break
        spread = spread or float(np.trace(found))
        shift = 0.0 if factors else 100 * width * _EPSILON * float(np.linalg.norm(found, 2))
        factors.append(cholesky(found, shift))
        product = factors[-1] @ product
        lengths = np.linalg.eigvalsh(found)
        # Rows as close to orthonormal as this are so up to rounding after their factor.
        if np.all((np.abs(lengths - 1) < 0.5) | (lengths < width * _EPSILON)):
            break
    _, lengths, axes = np.linalg.svd(product)
    kept = lengths > LEAST_SPREAD * lengths[0] if factors else np.zeros(width, bool)
    kept[components:] = False
    return dataclasses.replace(model, axes=axes[kept], variances=lengths[kept] ** 2 / model.n, total=spread / model.n)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity: its
    entry that is furthest off."""
    if not len(model.axes):
        return 0.0

    def moments(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = total(vectors, column, moments).reshape(-1, len(model.axes)) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(model.axes))).max())


def whitened(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """The rows with their whitened vector in place of ``column``."""
    schema = ", ".join(f"`{f.name}` {'array<double>' if f.name == column else f.dataType.simpleString()}" for f in vectors.schema)

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = model.whiten(as_rows(batch, column))
                ends = np.arange(0, white.size + 1, white.shape[1], np.int32) if white.size else np.zeros(len(white) + 1, np.int32)
                yield batch.set_column(batch.schema.get_field_index(column), column, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))

    return vectors.mapInArrow(turn, schema)
