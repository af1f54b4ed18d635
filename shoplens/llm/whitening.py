"""Whitened embeddings: the strongest principal components, each scaled to variance one.

Spark adds up the covariance of the distinct vectors. Its largest eigenvalues are found by contour
integration (FEAST): a circle in the complex plane is drawn around them, and solves with the
covariance shifted to points of the circle project random vectors onto their eigenvectors.
Rayleigh-Ritz extracts the components from that small space, and the inertia of the shifted
covariance tells how many there must be, so none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.vectors import matrix, scaled_vectors, summed
from shoplens.sources.tables import read_table

EPS = np.finfo(float).eps


def _tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of symmetric ``a`` at every
    shift, by Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (size := np.linalg.norm(v)) > 0:
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _count_above(tridiagonal: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix."""
    diagonal, beside = tridiagonal
    least = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, above = np.full(len(shifts), np.inf), np.zeros(len(shifts), int)
    for d, b in zip(diagonal, np.r_[0, beside]):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        above += pivot > 0
    return above


def _contour(tridiagonal, top: float, count: int, clear: float = 1e-8) -> tuple[float, float, int]:
    """The ends of an interval that holds the ``count`` largest eigenvalues, and how many it holds.

    Its lower end lies in the widest gap below the last wanted eigenvalue or one of the eight after
    it, so that the contour keeps away from its neighbours. Where these are all but equal, it lies
    below all that are equal to them."""
    wanted = np.r_[1, np.arange(count, len(tridiagonal[0]) + 1)]
    low, high = np.full(len(wanted), -top), np.full(len(wanted), top)
    for _ in range(60):
        middle = (low + high) / 2
        enough = _count_above(tridiagonal, middle) >= wanted
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    values = np.r_[low[1:], -top]
    gaps = values[:-1] - values[1:]
    place = np.argmax(gaps[:9]) if gaps[:9].max() > clear * top else np.argmax(gaps > clear * top)
    end = (values[place] + values[place + 1]) / 2
    return end, high[0] + (high[0] - end) / 10, int(_count_above(tridiagonal, np.array([end]))[0])


def largest_eigenpairs(a: np.ndarray, count: int, nodes: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the covariance ``a``, falling, and their unit eigenvectors
    as columns. There are fewer if the others are zero within rounding. Raises if the space found
    lacks a component that inertia counts."""
    size = len(a)
    bound = float(np.abs(a).sum(1).max(initial=0)) * 1.01  # no eigenvalue is larger in size
    tridiagonal = _tridiagonal(a)
    count = min(count, int(_count_above(tridiagonal, np.array([size * EPS * bound]))[0])) if bound else 0
    if not count:
        return np.zeros(0), np.zeros((size, 0))
    end, top, inside = _contour(tridiagonal, bound, count)
    centre, radius = (top + end) / 2, (top - end) / 2
    # Gauss-Legendre points on the upper half circle; the lower half is its mirror image
    x, weights = np.polynomial.legendre.leggauss(nodes)
    turn = np.exp(1j * np.pi * (1 - x) / 2)
    resolvents = [np.linalg.inv((centre + radius * t) * np.eye(size) - a) for t in turn]
    width, random = min(size, inside + inside // 2 + 4), np.random.default_rng(0)
    while True:
        space, settled = random.standard_normal((size, width)), False
        for _ in range(20):
            projected = sum(w / 2 * radius * (t * (r @ space)).real
                            for w, t, r in zip(weights, turn, resolvents))
            basis = np.linalg.qr(projected)[0]
            ritz, turned = np.linalg.eigh(basis.T @ a @ basis)
            space = basis @ turned
            found = np.flatnonzero(ritz > end)[::-1]
            rest = a @ space[:, found] - space[:, found] * ritz[found]
            if settled and len(found) == inside:
                return ritz[found][:count], space[:, found][:, :count]
            settled = np.abs(rest).max(initial=0) <= 20 * size * EPS * bound  # one more round sharpens
        if width == size:
            raise ArithmeticError(f"{inside} eigenvalues lie above {end}, {len(found)} were found")
        width = min(size, 2 * width)  # neighbours too close to the contour: take them in


@dataclass(frozen=True)
class Whitening:
    """``directions`` maps a centred vector to its whitened components, one a column."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / max(self.n, 1)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on the one column of ``vectors``: arrays of bigint, all of one length, without nulls.

    Components without variance are left out, so there may be fewer. The driver holds the
    covariance, which grows with the square of the vectors' length and not with their number."""
    both = summed(vectors, lambda x: np.r_[len(x), x.sum(0)].astype(np.int64), "bigint")
    if not len(both):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    fit = Whitening(int(both[0]), both[1:], np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    covariance = fit_covariance(vectors, fit.centred, fit.n)
    values, unit = largest_eigenpairs(covariance, components)
    return Whitening(fit.n, fit.sums, values, values / (np.trace(covariance) or 1),
                     unit / np.sqrt(values))


def fit_covariance(vectors: DataFrame, centred, n: int) -> np.ndarray:
    """The covariance, divisor ``n``, of what ``centred`` makes of the vectors."""

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    cells = summed(vectors, products, "double")
    size = int(round(len(cells) ** 0.5))
    return cells.reshape(size, size) / n


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of ``vector``, strongest first, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        y = model.centred(matrix(vectors)) @ model.directions
        ends = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(y.ravel()))

    return project(vector)


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """The sum of ``(n * x - S) ** 2`` over the entries of ``vector``, exact; null beyond 64 bits."""

    @F.arrow_udf("bigint")
    def deviation(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        apart = np.abs(model.n * x.astype(float) - model.sums).max(initial=0)
        if model.n * float(np.abs(x).max(initial=0)) < 2 ** 62 and apart ** 2 * x.shape[1] < 2 ** 62:
            return pa.array(((model.n * x - model.sums) ** 2).sum(1))
        sums = ((model.n * x.astype(object) - model.sums.astype(object)) ** 2).sum(1)
        return pa.array([v if v < 2 ** 63 else None for v in sums], pa.int64())

    return deviation(vector)


def whitened_embeddings(spark: SparkSession, base: str, components: int = 16) -> DataFrame:
    """Each usable row of ``embeddings`` with its whitened components, one row for each.

    Vectors are taken in steps of 1/64, and each distinct one counts once in the fit. ``deviation``
    is the exact squared distance from the mean, times n squared: null if it needs more than 64 bits.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity."""
    rows = scaled_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding"),
                          "embedding", scale=64, offset=1_000_000)
    distinct = saved(rows.select("embedding").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    k = len(model.variances)
    if not k:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                     "whitened double, explained double, identity_error double")
    after = fit_covariance(distinct, lambda x: model.centred(x) @ model.directions, model.n)
    error = float(np.abs(after - np.eye(k)).max())
    n = F.lit(model.n).cast("bigint")
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (rows.select("vec_id", squared_deviation(F.col("embedding"), model).alias("deviation"),
                        F.posexplode(whitened(F.col("embedding"), model)).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), n.alias("n"),
                    "deviation", "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(error).alias("identity_error")))
