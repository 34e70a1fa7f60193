"""Fit Gaussian mixtures by expectation-maximisation (Dempster, Laird and Rubin, 1977).

MLlib's estimator adds a small constant to every density. With a few dozen slots or more, that constant
dominates the densities, all posteriors become equal and every row is assigned to one cluster. This
module uses log densities instead and regularises covariances with a small ridge. A new fit is
initialized from the k-means clusters of all rows.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmill.functions.gaussians import (
    diagonal_sums,
    expectation_sums,
    symmetric_from_lower_triangle,
)
from segmill.operators.kmeans import KMEANS_STOPPING, points_for_centres, seeded_kmeans
from segmill.operators.manifest import Manifest
from segmill.operators.mixture import DiagonalMixture, Mixture
from segmill.operators.points import (
    FitCoroutine,
    AggregationPass,
    Points,
    Stopping,
    cached_points,
)
from segmill.operators.stored_fits import Step, fit_with_stored_state

# A fit has converged when the total log-likelihood changes by at most the tolerance.
MIXTURE_STOPPING = Stopping(max_iterations=100, tolerance=0.01)

# Added to every variance, since one-hot and constant slots would make covariances singular.
RIDGE = 1e-6

_ROUNDING_NOISE = 1e-12

# Maximum number of covariance entries, since the model is broadcast on every iteration.
MAX_COVARIANCE_CELLS = 2**24

# Covariances with more entries than this stay on the executors until the fit finishes.
_MOST_COLLECTED_CELLS = 2**18

# A mixture has collapsed if one cluster holds at least _DOMINANT_SHARE of the rows, or if the mean
# top posterior, rescaled so that 0 is uniform and 1 is certain, is below _MIN_CONFIDENCE.
_DOMINANT_SHARE = 0.99
_MIN_CONFIDENCE = 0.05


@dataclass(frozen=True)
class MixtureFit:
    """A fitted mixture and its metrics on the training data."""

    mixture: Mixture | DiagonalMixture
    cluster_rows: tuple[int, ...]
    log_likelihood: float
    mean_top_probability: float
    iterations: int

    @property
    def row_count(self) -> int:
        """The total number of rows across all clusters."""
        return sum(self.cluster_rows)

    @property
    def bic(self) -> float:
        """The Bayesian information criterion; lower is better."""
        return float(
            self.mixture.free_parameters * np.log(self.row_count)
            - 2 * self.log_likelihood
        )

    @property
    def collapse(self) -> str | None:
        """The reason the mixture is considered collapsed, or ``None`` if it is not."""
        uniform_prob = 1 / len(self.cluster_rows)
        if self.mean_top_probability - uniform_prob < _MIN_CONFIDENCE * (
            1 - uniform_prob
        ):
            return "posteriors are nearly even"
        if max(self.cluster_rows) >= _DOMINANT_SHARE * self.row_count:
            return "one cluster holds nearly all rows"
        return None


def fit_mixture(
    features: DataFrame, k: int, seed: int, stopping: Stopping = MIXTURE_STOPPING
) -> MixtureFit:
    """Fit ``k`` components with full covariances; fewer only if the table has fewer distinct vectors."""
    return fit_mixture_runs(features, [(k, seed)], stopping)[0]


def fit_mixture_runs(
    features: DataFrame,
    runs: Sequence[tuple[int, int]],
    stopping: Stopping = MIXTURE_STOPPING,
) -> list[MixtureFit]:
    """Fit one mixture per ``(k, seed)`` pair. All runs share each pass over the data."""
    component_count = sum(k for k, _ in runs)
    with _points_for_components(features, component_count) as points:
        slots = np.flatnonzero(points.extent.low < points.extent.high)
        coroutines = [
            seeded_kmeans(points.origin, points.unit, k, seed, KMEANS_STOPPING)
            for k, seed in runs
        ]
        kmeans_fits = points.fit_together(
            coroutines, 8 * component_count * len(points.origin)
        )
        starts = [
            _init_narrow_mixture(centres[:, slots]) for centres, *_ in kmeans_fits
        ]
        fits = _refine_mixtures(
            features.sparkSession, points, slots, starts, stopping, RIDGE
        )
    return [_with_constant_slots(fit, slots, points.extent.mean) for fit in fits]


def fit_diagonal_mixture(
    features: DataFrame, k: int, seed: int, stopping: Stopping = MIXTURE_STOPPING
) -> MixtureFit:
    """Fit ``k`` components with diagonal covariances. All slots are used, and one-hot slots stay sparse."""

    def run_fit() -> FitCoroutine:
        centres, *_ = yield from seeded_kmeans(
            points.origin, points.unit, k, seed, KMEANS_STOPPING
        )
        weights = np.full(len(centres), 1 / len(centres))
        initial_mixture = DiagonalMixture(
            weights, centres, np.full_like(centres, RIDGE), points.level_slots
        )
        return (
            yield from _run_em(
                initial_mixture, _diagonal_e_step, _diagonal_m_step, stopping
            )
        )

    with points_for_centres(features, k) as points:
        return points.fit_together([run_fit()], 8 * k * len(points.origin))[0]


def refine_mixture(
    features: DataFrame,
    start: Mixture,
    stopping: Stopping = MIXTURE_STOPPING,
    ridge: float = RIDGE,
) -> MixtureFit:
    """Warm-start EM from ``start``. The fit is deterministic and preserves component ids.

    With a ``ridge`` of 0, only covariances that become singular are regularised.
    """
    with _points_for_components(features, len(start.weights)) as points:
        return _refine_mixtures(
            features.sparkSession,
            points,
            np.arange(start.means.shape[1]),
            [start],
            stopping,
            ridge,
        )[0]


def _refine_mixtures(
    spark: SparkSession,
    points: Points,
    slots: np.ndarray,
    starts: Sequence[Mixture],
    stopping: Stopping,
    ridge: float,
) -> list[MixtureFit]:
    """Run EM over ``slots`` from each mixture in ``starts``, sharing passes over the data."""
    e_step = partial(_e_step, slots)
    m_step = partial(_m_step, ridge=ridge)
    result_bytes = (
        4 * sum(len(start.weights) for start in starts) * (len(slots) + 2) ** 2
    )
    if sum(start.covariances.size for start in starts) <= _MOST_COLLECTED_CELLS:
        return points.fit_together(
            [_run_em(start, e_step, m_step, stopping) for start in starts], result_bytes
        )

    def build_step(mixture: Mixture, history: list[tuple]) -> Step:
        return (vars(mixture), history), e_step(mixture).parameters

    def advance(state: tuple, sums: tuple) -> Step:
        fields, history = state[0], [*state[1], sums[:3]]
        if _should_stop(history, stopping):
            return (fields, history), None
        return build_step(m_step(Mixture(**fields), *sums[3:]), history)

    final_states = fit_with_stored_state(
        spark,
        points,
        [build_step(start, []) for start in starts],
        expectation_sums,
        advance,
        result_bytes,
    )
    return [
        _build_mixture_fit(Mixture(**fields), history)
        for fields, history in final_states
    ]


def _points_for_components(
    features: DataFrame, component_count: int
) -> AbstractContextManager[Points]:
    width = Manifest.of(features).width
    covariance_cells = component_count * width**2
    if covariance_cells > MAX_COVARIANCE_CELLS:
        raise ValueError(
            f"{component_count} full covariances of {width:,} slots are too large to broadcast; "
            "choose diagonal covariances or k-means, or set max_levels or principal_components"
        )
    row_cost = component_count * (width + 8) + covariance_cells // 128
    return cached_points(
        features, row_cost, bundled=covariance_cells > _MOST_COLLECTED_CELLS
    )


def _init_narrow_mixture(centres: np.ndarray) -> Mixture:
    """Initialize with tiny variances, so the first iteration hard-assigns each row to its nearest centre."""
    k, width = centres.shape
    return Mixture(
        np.full(k, 1 / k), centres, np.tile(RIDGE * np.eye(width), (k, 1, 1))
    )


def _with_constant_slots(
    fit: MixtureFit, fitted_slots: np.ndarray, mean: np.ndarray
) -> MixtureFit:
    """Restore the constant slots, which were excluded from the fit because they cannot affect a posterior."""
    full_mixture = _init_narrow_mixture(np.tile(mean, (len(fit.mixture.weights), 1)))
    full_mixture.weights[:] = fit.mixture.weights
    full_mixture.means[:, fitted_slots] = fit.mixture.means
    full_mixture.covariances[:, fitted_slots[:, None], fitted_slots] = (
        fit.mixture.covariances
    )
    constant_log_density = (
        -(len(mean) - len(fitted_slots)) * np.log(2 * np.pi * RIDGE) / 2
    )
    return replace(
        fit,
        mixture=full_mixture,
        log_likelihood=float(fit.log_likelihood + fit.row_count * constant_log_density),
    )


def _run_em(
    mixture: Mixture | DiagonalMixture,
    e_step: Callable,
    m_step: Callable,
    stopping: Stopping,
) -> FitCoroutine:
    history = []
    while True:
        sums = yield e_step(mixture)
        history.append(sums[:3])
        if _should_stop(history, stopping):
            return _build_mixture_fit(mixture, history)
        mixture = m_step(mixture, *sums[3:])


def _should_stop(history: Sequence[tuple], stopping: Stopping) -> bool:
    """Return whether to stop: at the iteration limit, or one iteration after the change is within tolerance.

    ``history`` holds the log-likelihood, sum of top posteriors and cluster sizes of each pass.
    """
    iterations = len(history) - 1
    change = abs(history[-2][0] - history[-3][0]) if iterations > 1 else np.inf
    return iterations >= stopping.max_iterations or (
        iterations > 0 and change <= stopping.tolerance
    )


def _build_mixture_fit(
    mixture: Mixture | DiagonalMixture, history: Sequence[tuple]
) -> MixtureFit:
    (log_likelihood, top_prob_sum, sizes), iterations = history[-1], len(history) - 1
    return MixtureFit(
        mixture,
        tuple(map(int, sizes)),
        float(log_likelihood),
        float(top_prob_sum / sizes.sum()),
        iterations,
    )


def _e_step(slots: np.ndarray, mixture: Mixture) -> AggregationPass:
    return AggregationPass(
        expectation_sums,
        (slots, [tuple(component) for component in mixture.components()]),
    )


def _m_step(
    mixture: Mixture,
    masses: np.ndarray,
    firsts: np.ndarray,
    seconds: np.ndarray,
    ridge: float,
) -> Mixture:
    """Update the mixture from posterior-weighted moments. A zero-mass component keeps its mean and covariance."""
    means = mixture.means.copy()
    covariances = mixture.covariances.copy()
    for i in np.flatnonzero(masses):
        mean_delta = firsts[i] / masses[i]
        moment_about_old_mean = symmetric_from_lower_triangle(
            seconds[i] / masses[i], len(mean_delta)
        )
        covariance = moment_about_old_mean - np.outer(mean_delta, mean_delta)
        has_variance = (
            covariance.diagonal() > _ROUNDING_NOISE * moment_about_old_mean.diagonal()
        )
        covariance *= np.outer(has_variance, has_variance)
        effective_ridge = ridge or (
            RIDGE if np.linalg.eigvalsh(covariance)[0] < RIDGE**2 else 0
        )
        means[i] += mean_delta
        covariances[i] = covariance + effective_ridge * np.eye(len(mean_delta))
    return Mixture(_weights(masses), means, covariances, mixture.ids)


def _diagonal_e_step(mixture: DiagonalMixture) -> AggregationPass:
    return AggregationPass(diagonal_sums, mixture.factors())


def _diagonal_m_step(
    mixture: DiagonalMixture, masses: np.ndarray, *sums: np.ndarray
) -> DiagonalMixture:
    """Like :func:`_m_step`, for diagonal covariances. A one-hot slot with mean p has variance p (1 - p)."""
    means = mixture.means.copy()
    variances = mixture.variances.copy()
    active = np.flatnonzero(masses)
    level_probs, mean_deltas, second_moments = (
        total[active] / masses[active, None] for total in sums
    )
    means[active] = np.hstack(
        [level_probs, means[active, mixture.level_slots :] + mean_deltas]
    )
    variances[active] = (
        np.maximum(
            np.hstack(
                [level_probs * (1 - level_probs), second_moments - mean_deltas**2]
            ),
            0,
        )
        + RIDGE
    )
    return DiagonalMixture(_weights(masses), means, variances, mixture.level_slots)


def _weights(masses: np.ndarray) -> np.ndarray:
    return np.maximum(masses / masses.sum(), np.finfo(float).tiny)
