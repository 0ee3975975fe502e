"""Whitening of embeddings: uncorrelated components of variance one.

Spark sums the vectors, then the products of their centred entries; only these
sums, whose number depends on the length of a vector alone, reach the driver.
There, eigenvectors in single precision are a cheap start, which a few rounds
of matrix products in extended precision correct (Ogita and Aishima, 2018).
Eigenvalues that lie too close together for this are solved again among
themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.vectors import comparable_vectors

#: A component with a smaller share of the variance cannot be told from rounding, so it has no whitened value.
LEAST_SHARE = 1e-11
#: The error is squared in each round of corrections, so three suffice, and three more for close eigenvalues.
MOST_ROUNDS = 6


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


@dataclass
class Centre:
    """The mean of each entry as a whole number and the rest, so that large entries lose no digits."""

    whole: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, sums: list, n: int) -> Centre:
        means = [Fraction(s) / n for s in sums]
        return cls(np.array([round(m) for m in means], float), np.array([float(m - round(m)) for m in means]))

    def away(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest


def entry_sums(vectors: DataFrame, column: str) -> list:
    """The sum of each entry over all rows; exact for whole numbers."""
    sums = vectors.select(F.posexplode(column).alias("k", "x")).groupBy("k").agg(F.sum("x").alias("total"))
    return [r["total"] for r in sums.orderBy("k").collect()]


def covariance(vectors: DataFrame, column: str, centre: Centre, n: int) -> np.ndarray:
    """The covariance of the entries over all ``n`` rows, divisor ``n``.

    Each task adds up the products of its own rows, and Spark adds these sums.
    ``centre`` may be slightly off: what is left of the mean is taken out.
    """
    length = len(centre.whole)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length))
        for batch in batches:
            rows = centre.away(_matrix(batch.column(0), length))
            total[:length] += rows.T @ rows
            total[length] += rows.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int64)), pa.array(total.ravel())], ["place", "part"])

    parts = vectors.select(column).mapInArrow(products, "place long, part double")
    sums = parts.groupBy("place").agg(F.sum("part").alias("total")).toArrow().sort_by("place")
    total = sums["total"].to_numpy().reshape(length + 1, length) / n
    return total[:length] - np.outer(total[length], total[length])


def _close_runs(values: np.ndarray, near: float) -> list[slice]:
    """Stretches of at least two falling values, each within ``near`` of the next."""
    cuts = np.flatnonzero(values[:-1] - values[1:] > near) + 1
    edges = [0, *cuts.tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, to double precision.

    The largest entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(np.longdouble) / scale
    found = np.linalg.eigh(exact.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    rounding = len(matrix) * np.finfo(np.longdouble).eps * np.linalg.norm(exact)
    for _ in range(MOST_ROUNDS):
        skew = one - found.T @ found
        inner = found.T @ exact @ found
        inner = (inner + inner.T) / 2  # otherwise its rounding would tilt eigenvectors of close values towards each other
        values = np.diag(inner) / (1 - np.diag(skew))
        near = rounding + 2 * (np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(exact) * np.linalg.norm(skew))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        change = np.where(apart, (inner + skew * values[None, :]) / np.where(apart, gaps, 1), skew / 2)
        found = found + found @ change
        order = np.argsort(-values, kind="stable")
        found, values = found[:, order], values[order]
        for run in _close_runs(values, near):
            part = found[:, run]
            middle = values[run].mean()
            among = part.T @ (exact @ part - middle * part)  # small entries, so that doubles tell these values apart
            found[:, run] = part @ np.linalg.eigh(((among + among.T) / 2).astype(float))[1][:, ::-1]
        if np.abs(change).max() < np.finfo(float).eps / 4:
            break
    found = found / np.sqrt((found * found).sum(axis=0))
    values = ((found * (exact @ found)).sum(axis=0) * scale).astype(float)
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(found))])
    return values, (found * signs).astype(float)


@dataclass
class Whitening:
    """What whitening needs to know: number of vectors, sums of their entries, and the leading components."""

    n: int
    sums: list
    centre: Centre
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance; 0 if all vectors are equal."""
        return self.variances / self.total_variance if self.total_variance > 0 else np.zeros(len(self.variances))

    @property
    def usable(self) -> np.ndarray:
        return self.explained > LEAST_SHARE

    def apply(self) -> Callable[[Column | str], Column]:
        """A column function: a vector to its whitened components, NaN for those without variance."""
        centre, usable = self.centre, self.usable
        scaled = np.where(usable, self.directions / np.sqrt(np.where(usable, self.variances, 1)), np.nan)

        def whitened(vectors: pa.Array) -> pa.Array:
            out = centre.away(_matrix(vectors, len(centre.whole))) @ scaled
            ends = pa.array(np.arange(len(out) + 1, dtype=np.int32) * scaled.shape[1])
            return pa.ListArray.from_arrays(ends, pa.array(out.ravel()))

        return F.arrow_udf(whitened, "array<double>")


def fit_whitening(vectors: DataFrame, column: str, components: int) -> tuple[DataFrame, Whitening]:
    """The rows that can be whitened and the whitening of their vectors, fitted on all of them.

    ``column`` holds arrays of whole or floating-point numbers. Null vectors
    and those with null, NaN or infinite entries or an unusual length are left
    out (:func:`comparable_vectors`); repeated rows count as often as they
    occur, and other columns are kept. There are at most as many components as
    entries in a vector. An empty table gives no rows and no components.
    """
    rows, n, length = comparable_vectors(vectors, column)
    if n == 0 or length == 0:
        return rows.limit(0), Whitening(0, [], Centre(np.zeros(0), np.zeros(0)), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = entry_sums(rows, column)
    centre = Centre.of(sums, n)
    spread = covariance(rows, column, centre, n)
    values, directions = eigenvectors(spread)
    return rows, Whitening(n, sums, centre, values[:components], directions[:, :components], float(np.trace(spread)))


def identity_error(whitened: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry.

    It is measured over all rows. Components without variance do not count.
    """
    size = len(model.variances)
    if not model.usable.any():
        return 0.0
    spread = covariance(whitened, column, Centre(np.zeros(size), np.zeros(size)), model.n)
    kept = np.ix_(model.usable, model.usable)
    return float(np.abs(spread[kept] - np.eye(size)[kept]).max())
