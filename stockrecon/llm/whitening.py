"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Each partition keeps the eigendecomposition of its own scatter matrix and corrects it for
one vector after the other. A correction adds one centred outer product: the new
eigenvalues are the roots of a secular equation, and directions that the vector does not
touch, or that share an eigenvalue, are deflated. Two partitions' spectra are combined in
the same way, one eigenvector after the other. A Rayleigh-Ritz step over all vectors then
takes the rounding of all these steps out of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.vectors import matrix
from stockrecon.sinks.tables import stored

EPS = np.finfo(float).eps
#: Spectra that one task combines.
MERGED = 8
SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, and ``poles`` less each root.

    ``poles`` ascend strictly and ``weights`` are positive, so one root lies between two
    neighbouring poles and one above the last. Each is measured from the nearer pole, as it
    may be closer to it than the pole's own rounding. All are found at once: the terms on
    both sides of a root are replaced by one pole each, and bisection takes over where
    that leaves the interval.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(1)
    upper = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.where(upper, np.append(poles[1:], 0), poles)
    apart, left = poles - origin[:, None], np.tri(len(poles))
    start = np.where(upper, -gaps, 0)
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, np.where(middle < 0, gaps, gaps / 2))
    x = (low + high) / 2
    for _ in range(200):
        away = apart - x[:, None]
        terms = weights / away
        f, rounding = 1 + terms.sum(1), 8 * EPS * (1 + np.abs(terms).sum(1))
        found = np.abs(f) <= rounding
        if found.all():
            break
        slopes = terms / away
        slope, slope_left = slopes.sum(1), np.einsum("ij,ij->i", slopes, left)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        below, above = start - x, start + gaps - x
        a = (below + above) * f - below * above * slope
        b = below * above * f
        c = f - below * slope_left - above * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        inside = (new > low) & (new < high)
        x = np.where(found, x, np.where(inside, new, (low + high) / 2))
    return origin + x, apart - x[:, None]


def add_outer_product(values: np.ndarray, vectors: np.ndarray, v: np.ndarray, factor: float
                      ) -> tuple[np.ndarray, np.ndarray]:
    """The eigendecomposition (ascending) after ``factor`` times the outer product of ``v`` is added."""
    z = vectors.T @ v
    square = factor * (z @ z)
    if square <= 0:
        return values, vectors
    tiny = 8 * EPS * max(values[-1], square)
    close = np.diff(values) <= tiny
    if close.any():
        # Turn each shared eigenspace so that one of its directions carries all of v.
        vectors = vectors.copy()
        for run in np.split(np.arange(len(values)), np.flatnonzero(~close) + 1):
            length = np.sqrt(z[run] @ z[run])
            if len(run) > 1 and length > 0:
                mirror = z[run].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                vectors[:, run] -= np.outer(vectors[:, run] @ mirror, 2 / (mirror @ mirror) * mirror)
                z[run[:-1]], z[run[-1]] = 0, -np.copysign(length, z[run[-1]])
    touched = np.flatnonzero(factor * np.abs(z) * np.sqrt(z @ z) > tiny)
    poles = values[touched]
    roots, away = secular_roots(poles, factor * z[touched] ** 2)
    # The weights that have exactly these roots keep the new eigenvectors orthogonal.
    ratio = poles[:, None] - poles
    np.fill_diagonal(ratio, 1)
    exact = np.copysign(np.sqrt(np.abs((away / ratio).prod(0))), z[touched])
    turn = (exact / away).T
    turn /= np.sqrt((turn ** 2).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[touched] = roots
    vectors[:, touched] = vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and eigendecomposed scatter matrix of some vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        away = x - self.mean
        self.values, self.vectors = add_outer_product(self.values, self.vectors, away, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = add_outer_product(self.values, self.vectors, vector, max(value, 0))
        away, n = other.mean - self.mean, self.n + other.n
        self.values, self.vectors = add_outer_product(self.values, self.vectors, away, self.n * other.n / n)
        self.n, self.mean = n, self.mean + away * other.n / n

    def row(self, part: int) -> dict:
        return {"part": [part], "n": [self.n], "mean": [self.mean], "eigenvalues": [self.values],
                "eigenvectors": [self.vectors.ravel()]}


def _total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all vectors; only its fixed number of entries reaches the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [measure(matrix(b.column(0), width)).ravel() for b in batches if b.num_rows]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0)])], ["total"])

    parts = vectors.select("vector").mapInArrow(partial, f"total array<{kind}>").select(F.posexplode("total"))
    return np.array([r.total for r in parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def combined_spectrum(vectors: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> Spectrum:
    """One spectrum for each partition, then one for every few of them, until one is left."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in batches:
            for x in centred(matrix(batch.column(0), width)):
                spectrum.add(x)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(spectrum.row(TaskContext.get().partitionId()))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spectrum = Spectrum.empty(width)
        for r in rows.sort_values("part").itertuples():
            spectrum.merge(Spectrum(r.n, r.mean, r.eigenvalues, r.eigenvectors.reshape(width, width)))
        return pd.DataFrame(spectrum.row(rows["part"].min() // MERGED))

    rows, cores = vectors.select("vector"), vectors.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:  # little data, but much work for each row
        rows = rows.repartition(cores)
    parts = stored(rows.mapInArrow(follow, SPECTRUM), "spectra")
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.expr(f"part div {MERGED}")).applyInPandas(merge, SPECTRUM), "spectra")
    one = parts.first()
    return Spectrum(one.n, np.array(one.mean), np.array(one.eigenvalues), np.array(one.eigenvectors).reshape(width, width))


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: the mean as exact sums, and components with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The share of each component in the total variance."""
        return (self.variances / self.total_variance).tolist()


def _centred(n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda x: (n * x - sums) / n


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn the whitening of ``vector`` (whole numbers), each distinct one once.

    Shorter vectors count as filled up with zeros. Components without variance are left
    out, so there may be fewer than asked for, or none. Without any vector the result is None.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return None
    sums = _total(distinct, width, lambda x: x.sum(0), "long")
    centred = _centred(n, sums)
    basis = np.linalg.qr(combined_spectrum(distinct, width, centred).vectors)[0]

    def products(x: np.ndarray, to: np.ndarray) -> np.ndarray:
        y = centred(x) @ to
        return y.T @ y

    # Rayleigh-Ritz: the covariance within the basis found so far, once more over all vectors.
    inner = _total(distinct, width, lambda x: products(x, basis), "double").reshape(width, width) / n
    variances, turn = np.linalg.eigh(inner)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > width * 1e3 * EPS * max(variances.max(), 0)]
    found, kept = (basis @ turn[:, order]).T, variances[order]
    error = 0.0
    if len(kept):
        white = found.T / np.sqrt(kept)
        covariance = _total(distinct, width, lambda x: products(x, white), "double").reshape(len(kept), -1) / n
        error = float(np.abs(covariance - np.eye(len(kept))).max())
    return Whitening(n, sums.tolist(), found, kept, float(np.trace(inner)), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id`` and ``whitened``, the vector's components divided by their standard deviations."""
    width, centred = len(model.sums), _centred(model.n, np.array(model.sums))
    to = model.components.T / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = centred(matrix(batch.column("vector"), width)) @ to
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(list(y), pa.list_(pa.float64()))], ["id", "whitened"])

    rows = vectors.select("id", "vector")
    return rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>")
