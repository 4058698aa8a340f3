"""Distributed minimum covariance determinant (MCD) estimation for many groups of any size.

The MCD estimate is the mean and covariance of the half of a group's points whose covariance has the
smallest determinant, which makes it robust to outliers in the other half. Fitting follows FAST-MCD
(Rousseeuw and Van Driessen, 1999): evaluate many random starts on a bounded sample, refine the best
with concentration steps (C-steps) on all points until convergence, then reweight to include every
inlier. A fixed ridge term keeps the covariance invertible when a coordinate is mostly constant.

A C-step needs the closest half of a group. To avoid sorting the group in a single task, Spark
pre-aggregates the points' moments into narrow distance bins (``ring``) before the shuffle. The
closest half then consists of the lowest bins plus the required fraction of the next one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.tasks import ship_package
from casetide.operators.frames import union_by_name
from casetide.operators.skew import join_lookup
from casetide.sources.folders import materialize

INITIAL_SAMPLE_SIZE = 1_000
NUM_RANDOM_STARTS = 40
NUM_BEST_CANDIDATES = 5
TOLERANCE = 1e-3
"""Stop iterating when a step reduces the log-determinant by less than this."""

BINS_PER_LOG_UNIT = 64
REWEIGHT_QUANTILE = 0.975
MODEL_SCHEMA = "pool string, center array<double>, whitener array<double>, log_det double, final boolean"


@dataclass(frozen=True)
class Ellipsoid:
    """A mean vector and a covariance matrix."""

    center: np.ndarray
    scatter: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, ridge: np.ndarray) -> Self:
        center = points.mean(axis=0)
        return cls(
            center, (points - center).T @ (points - center) / len(points) + ridge
        )

    @classmethod
    def of_moments(
        cls, moments: np.ndarray, ridge: np.ndarray, factor: float = 1.0
    ) -> Self:
        """Build from the upper triangle of the summed outer products of ``(1, *point)``."""
        means = np.zeros((len(ridge) + 1,) * 2)
        means[np.triu_indices_from(means)] = moments / moments[0]
        means += np.triu(means, 1).T
        center = means[0, 1:]
        return cls(center, (means[1:, 1:] - np.outer(center, center)) * factor + ridge)

    @property
    def log_det(self) -> float:
        return np.linalg.slogdet(self.scatter)[1]

    @property
    def whitener(self) -> np.ndarray:
        """The lower triangular matrix that turns Mahalanobis distances into Euclidean ones."""
        return np.linalg.inv(np.linalg.cholesky(self.scatter))

    def concentrated(self, points: np.ndarray, ridge: np.ndarray) -> Self:
        """Run one C-step and return the ellipsoid fitted to the closest half of the points."""
        distances = np.square((points - self.center) @ self.whitener.T).sum(axis=1)
        return self.around(
            points[np.argsort(distances)[: _support_size(*points.shape)]], ridge
        )

    def as_model(self, pool: str, log_det: float, is_final: bool) -> pd.DataFrame:
        return pd.DataFrame(
            [(pool, self.center, self.whitener.ravel(), log_det, is_final)]
        )


def fit_ellipsoids(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Fit a ``center`` and ``whitener`` per ``pool`` from materialized ``vector`` rows.

    Vectors must be finite and distinct within each pool. ``min_stddevs`` gives one standard
    deviation per coordinate, whose square is added to the covariance as the ridge term.
    """
    ship_package(points.sparkSession)
    ridge = np.diag(np.square(min_stddevs))
    terms = ["1D", *(f"vector[{axis}]" for axis in range(len(ridge)))]
    sums = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    moments = F.expr(f"array({', '.join(sums)}) AS moments")
    distance_bin = F.floor(
        F.log1p(squared_distance(len(ridge))) * BINS_PER_LOG_UNIT
    ).alias("ring")

    final_models = []
    active_models = materialize(_fit_initial_estimates(points, ridge))
    while not active_models.isEmpty():
        bins = (
            join_lookup(points, active_models, "pool")
            .groupBy("pool", "log_det", distance_bin)
            .agg(moments)
        )
        models = materialize(
            bins.groupBy("pool").applyInPandas(
                lambda pdf: _refine_estimate(pdf, ridge), MODEL_SCHEMA
            )
        )
        final_models.append(models.where("final"))
        active_models = models.where("NOT final")
    return union_by_name(final_models or [active_models]).select(
        "pool", "center", "whitener"
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``center`` and ``whitener``."""
    whitened = (
        " + ".join(
            f"whitener[{row * dimensions + axis}] * (vector[{axis}] - center[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"power({value}, 2)" for value in whitened))


def fast_mcd(points: np.ndarray, ridge: np.ndarray) -> Ellipsoid:
    """Run FAST-MCD in memory and return the best estimate from several random starts."""
    rng = np.random.default_rng(0)

    def init_candidate() -> Ellipsoid:
        initial = Ellipsoid.around(
            points[rng.permutation(len(points))[: len(ridge) + 1]], ridge
        )
        return initial.concentrated(points, ridge).concentrated(points, ridge)

    def refine(best: Ellipsoid) -> Ellipsoid:
        while (refined := best.concentrated(points, ridge)).log_det < best.log_det:
            best = refined
        return best

    candidates = sorted(
        (init_candidate() for _ in range(NUM_RANDOM_STARTS)), key=lambda c: c.log_det
    )
    return min(map(refine, candidates[:NUM_BEST_CANDIDATES]), key=lambda c: c.log_det)


def _fit_initial_estimates(points: DataFrame, ridge: np.ndarray) -> DataFrame:
    """Fit each pool on about ``INITIAL_SAMPLE_SIZE`` points, sampled by hash during the scan."""

    def fit_sample(sample: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(sample.sort_values("draw")["vector"])
        return fast_mcd(vectors, ridge).as_model(sample["pool"].iloc[0], np.inf, False)

    points_with_counts = join_lookup(
        points, materialize(points.groupBy("pool").count()), "pool"
    )
    hashed = points_with_counts.withColumn("draw", F.xxhash64("vector"))
    samples = hashed.where(F.pmod("draw", "count") < INITIAL_SAMPLE_SIZE)
    return samples.groupBy("pool").applyInPandas(fit_sample, MODEL_SCHEMA)


def _refine_estimate(bins: pd.DataFrame, ridge: np.ndarray) -> pd.DataFrame:
    """Run one C-step for a pool, then apply the final reweighting if it has converged."""
    bins = bins.sort_values("ring")
    pool, prev_log_det = bins.iloc[0][["pool", "log_det"]]
    moments = np.stack(bins["moments"])
    dimensions = len(ridge)
    counts = moments[:, 0]
    support_size = _support_size(int(counts.sum()), dimensions)
    support_weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
    refined = Ellipsoid.of_moments(support_weights @ moments, ridge)

    # A pool that fit entirely in the initial sample has already converged.
    if (
        counts.sum() > INITIAL_SAMPLE_SIZE
        and refined.log_det < prev_log_det - TOLERANCE
    ):
        return refined.as_model(pool, refined.log_det, False)

    cutoff = _consistency_factor(
        support_size / counts.sum(), dimensions
    ) * _chi2_quantile(REWEIGHT_QUANTILE, dimensions)
    inlier_weights = np.maximum(
        support_weights, np.expm1(bins["ring"].to_numpy() / BINS_PER_LOG_UNIT) <= cutoff
    )
    reweighted = Ellipsoid.of_moments(
        inlier_weights @ moments,
        ridge,
        _consistency_factor(REWEIGHT_QUANTILE, dimensions),
    )
    return reweighted.as_model(pool, reweighted.log_det, True)


def _support_size(num_points: int, dimensions: int) -> int:
    """Return the subset size that maximizes the breakdown point."""
    return min(num_points, (num_points + dimensions + 1) // 2)


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the covariance correction for a Gaussian truncated to its central ``fraction``."""
    if fraction >= 1:
        return 1.0
    scaled_cutoff = _chi2_quantile(fraction, dimensions) / (dimensions + 2)
    return fraction / _wilson_hilferty_distribution(dimensions + 2).cdf(
        scaled_cutoff ** (1 / 3)
    )


def _chi2_quantile(quantile: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(quantile) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to the cube root of chi-square divided by ``dof``."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)
