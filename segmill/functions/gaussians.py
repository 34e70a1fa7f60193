"""NumPy routines for Gaussian mixtures on a single matrix of points.

Densities are computed in log space because they underflow to zero in hundreds of dimensions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from segmill.functions.blocks import Block
from segmill.functions.lloyd import squared_norms

# Posteriors this far below a row's maximum in log space are set to zero, to keep subnormals out of the sums.
_NEGLIGIBLE_LOG_PROB = -400.0

# Below this log probability, a double underflows to exactly 0.
_UNDERFLOW_LOG_PROB = -750.0

# Number of correlated slots used to bound a score, and number whitened per panel.
_BOUNDING_SLOTS = 96
_PANEL_SLOTS = 128

# Group rows by category combination if there are at least this many rows per combination and per slot.
_MIN_GROUP_ROWS = 4


class Component(NamedTuple):
    """A weighted Gaussian, factored for scoring.

    The lower triangular ``whitener`` decorrelates the correlated slots in ``linked``, which are sorted
    by ascending variance. All other slots are independent and only need an entry in ``precisions``,
    which saves most of the computation when many slots are constant.
    """

    log_scale: float
    mean: np.ndarray
    linked: np.ndarray
    whitener: np.ndarray
    precisions: np.ndarray


def factored(weight: float, mean: np.ndarray, covariance: np.ndarray) -> Component:
    """Build a component for scoring by Cholesky-factoring its positive definite covariance."""
    variances = covariance.diagonal()
    if (variances <= 0).any():
        raise np.linalg.LinAlgError("a covariance is not positive definite")
    is_independent = np.count_nonzero(covariance, axis=0) == 1
    correlated = np.flatnonzero(~is_independent)[
        np.argsort(variances[~is_independent], kind="stable")
    ]
    cholesky_factor = np.linalg.cholesky(covariance[np.ix_(correlated, correlated)])
    log_determinant = (
        2 * np.log(cholesky_factor.diagonal()).sum()
        + np.log(variances[is_independent]).sum()
    )
    log_scale = np.log(weight) - (len(mean) * np.log(2 * np.pi) + log_determinant) / 2
    return Component(
        log_scale,
        mean,
        correlated,
        _invert_lower_triangular(cholesky_factor),
        is_independent / variances,
    )


def log_scores(points: np.ndarray, components: Sequence[Component]) -> np.ndarray:
    """Return ``log(weight * density)``, with one row per component and one column per point."""
    scores = np.empty((len(components), len(points)))
    for i, (log_scale, mean, correlated, whitener, precisions) in enumerate(components):
        diffs = points - mean
        sq_distances = np.zeros(len(points))
        correlated_diffs = diffs.take(correlated, axis=1)
        for end in range(_PANEL_SLOTS, len(correlated) + _PANEL_SLOTS, _PANEL_SLOTS):
            sq_distances += squared_norms(
                correlated_diffs[:, :end] @ whitener[end - _PANEL_SLOTS : end, :end].T
            )
        if len(correlated) < len(mean):
            sq_distances += np.square(diffs, out=diffs) @ precisions
        scores[i] = log_scale - sq_distances / 2
    return scores


def pruned_log_scores(
    points: np.ndarray,
    components: Sequence[Component],
    margin: float = _UNDERFLOW_LOG_PROB,
) -> np.ndarray:
    """Like :func:`log_scores`, but scores below a point's maximum plus ``margin`` may be pruned to ``-inf``.

    The squared Mahalanobis distance is a sum of squares, so a partial sum gives an upper bound on the score.
    Each point is fully scored against a likely component, then against any whose bound is within the margin.
    """
    if points.shape[1] <= _PANEL_SLOTS:
        return log_scores(points, components)
    columns = np.ascontiguousarray(points.T)
    bounds = np.array(
        [_score_bounds(columns, Component(*component)) for component in components]
    )
    log_scales, means = (
        np.array([component[field] for component in components]) for field in (0, 1)
    )
    proximity = (
        bounds + means @ columns - (log_scales + squared_norms(means) / 2)[:, None]
    )
    scores = np.full_like(bounds, -np.inf)

    def fill_scores(mask: np.ndarray) -> None:
        for i, rows in enumerate(map(np.flatnonzero, mask)):
            (scores[i, rows],) = log_scores(points.take(rows, axis=0), [components[i]])

    fill_scores(
        is_top_candidate := proximity.argmax(axis=0) == np.arange(len(bounds))[:, None]
    )
    fill_scores(~is_top_candidate & (bounds >= scores.max(axis=0) + margin))
    return scores


def diagonal_log_scores(
    block: Block,
    log_scales: np.ndarray,
    level_costs: np.ndarray,
    means: np.ndarray,
    precisions: np.ndarray,
) -> np.ndarray:
    """Like :func:`log_scores` for diagonal covariances. Each parameter array has one row per component.

    ``log_scales`` assumes all one-hot slots are 0; each active slot subtracts its entry in ``level_costs``.
    ``means`` and ``precisions`` cover the numeric features only.
    """
    sq_distances = np.array(
        [
            np.square(block.numbers - mean) @ precision
            for mean, precision in zip(means, precisions)
        ]
    )
    return log_scales[:, None] - block.level_products(level_costs) - sq_distances / 2


def expectation_sums(
    block: Block, slots: np.ndarray, components: Sequence[Component]
) -> tuple:
    """Compute a block's additive sufficient statistics for one EM iteration. ``slots`` must be ascending.

    Returns the log-likelihood and the sum of each row's maximum posterior, followed by, per component:
    the number of assigned rows, the posterior mass, the weighted first moments and the lower triangle
    of the weighted second moments. Moments are centred on the component's current mean.
    """
    if len(block.hot):
        order = np.lexsort(block.hot.astype(np.min_scalar_type(block.level_slots)))
        starts = np.flatnonzero(
            np.diff(block.hot.take(order, axis=1), prepend=-1).any(axis=0)
        )
        if len(order) >= _MIN_GROUP_ROWS * max(len(starts), len(slots)):
            return _grouped_expectation_sums(
                block.take(order), starts, slots, components
            )
    points = block.dense().take(slots, axis=1)
    *totals, posteriors = _posteriors(
        pruned_log_scores(points, components, _NEGLIGIBLE_LOG_PROB)
    )
    tril_mask = np.tri(len(slots), dtype=bool)
    first_moments = np.empty((len(components), len(slots)))
    second_moments = np.empty((len(components), tril_mask.sum()))
    for i, ((_, mean, *_), posterior) in enumerate(zip(components, posteriors)):
        members = np.flatnonzero(posterior)
        sqrt_weights = np.sqrt(posterior[members])
        weighted = (points.take(members, axis=0) - mean) * sqrt_weights[:, None]
        first_moments[i], second_moments[i] = (
            sqrt_weights @ weighted,
            (weighted.T @ weighted)[tril_mask],
        )
    return *totals, first_moments, second_moments


def diagonal_sums(
    block: Block,
    log_scales: np.ndarray,
    level_costs: np.ndarray,
    means: np.ndarray,
    precisions: np.ndarray,
) -> tuple:
    """Like :func:`expectation_sums`, but ending with the one-hot sums and the numeric first and second moments."""
    *totals, posteriors = _posteriors(
        diagonal_log_scores(block, log_scales, level_costs, means, precisions)
    )
    first_moments = np.empty_like(means)
    second_moments = np.empty_like(means)
    for i, posterior in enumerate(posteriors):
        diffs = block.numbers - means[i]
        first_moments[i], second_moments[i] = posterior @ diffs, posterior @ diffs**2
    return *totals, block.level_sums(posteriors), first_moments, second_moments


def symmetric_from_lower_triangle(entries: np.ndarray, width: int) -> np.ndarray:
    """Build a symmetric matrix from its lower triangle, given in row-major order."""
    matrix = np.empty((width, width))
    tril_mask = np.tri(width, dtype=bool)
    matrix[tril_mask] = matrix.T[tril_mask] = entries
    return matrix


def _grouped_expectation_sums(
    block: Block, starts: np.ndarray, slots: np.ndarray, components: Sequence[Component]
) -> tuple:
    """Compute :func:`expectation_sums` for rows grouped by category combination.

    ``starts`` holds the group offsets. Only the numeric features require per-row computation.
    """
    split = np.searchsorted(slots, block.level_slots)
    sizes = np.diff(starts, append=len(block.numbers))
    one_hot = block.take(starts).dense().T[slots[:split]]
    numeric = block.numbers.T.take(slots[split:] - block.level_slots, axis=0)
    num_numeric = len(numeric)
    scores = np.empty((len(components), len(block.numbers)))
    for i, (log_scale, mean, correlated, whitener, precisions) in enumerate(components):
        full_whitener = np.diag(np.sqrt(precisions))
        full_whitener[correlated[:, None], correlated] = whitener
        # The QR rotation preserves distances and confines the numeric features to the first few terms.
        r_factor = np.linalg.qr(
            np.hstack([full_whitener[:, split:], full_whitener[:, :split]]), mode="r"
        )
        shifts = r_factor[:, num_numeric:] @ (one_hot - mean[:split, None])
        terms = r_factor[:num_numeric, :num_numeric] @ (
            numeric - mean[split:, None]
        ) + shifts[:num_numeric].repeat(sizes, axis=1)
        scores[i] = (log_scale - squared_norms(shifts[num_numeric:].T) / 2).repeat(
            sizes
        ) - squared_norms(terms.T) / 2
    *totals, posteriors = _posteriors(scores)
    tril_mask = np.tri(len(slots), dtype=bool)
    scatter = np.zeros((len(slots), len(slots)))
    first_moments = np.empty((len(components), len(slots)))
    second_moments = np.empty((len(components), tril_mask.sum()))
    for i, ((_, mean, *_), posterior) in enumerate(zip(components, posteriors)):
        one_hot_diffs = one_hot - mean[:split, None]
        numeric_diffs = numeric - mean[split:, None]
        weighted = numeric_diffs * posterior
        sums = np.vstack(
            [
                one_hot_diffs * np.add.reduceat(posterior, starts),
                np.add.reduceat(weighted, starts, axis=1),
            ]
        )
        scatter[:, :split], scatter[split:, split:] = (
            sums @ one_hot_diffs.T,
            weighted @ numeric_diffs.T,
        )
        first_moments[i], second_moments[i] = sums.sum(axis=1), scatter[tril_mask]
    return *totals, first_moments, second_moments


def _score_bounds(columns: np.ndarray, component: Component) -> np.ndarray:
    """Return score upper bounds using only the independent slots and the lowest-variance correlated slots.

    ``columns`` has one column per point.
    """
    independent = np.flatnonzero(component.precisions)
    leading = component.linked[:_BOUNDING_SLOTS]
    selected_slots = np.concatenate([leading, independent])
    diffs = columns[selected_slots]
    diffs -= component.mean[selected_slots, None]
    diffs[: len(leading)] = (
        component.whitener[: len(leading), : len(leading)] @ diffs[: len(leading)]
    )
    weights = np.concatenate([np.ones(len(leading)), component.precisions[independent]])
    return component.log_scale - weights @ np.square(diffs, out=diffs) / 2


def _posteriors(scores: np.ndarray) -> tuple:
    """Return the first four statistics of :func:`expectation_sums`, followed by the posteriors."""
    max_scores = scores.max(axis=0)
    shifted_scores = scores - max_scores
    exp_scores = np.exp(np.maximum(shifted_scores, _NEGLIGIBLE_LOG_PROB))
    exp_scores *= shifted_scores > _NEGLIGIBLE_LOG_PROB
    totals = exp_scores.sum(axis=0)
    posteriors = exp_scores / totals
    cluster_sizes = np.bincount(scores.argmax(axis=0), minlength=len(scores))
    return (
        (max_scores + np.log(totals)).sum(),
        (1 / totals).sum(),
        cluster_sizes,
        posteriors.sum(axis=1),
        posteriors,
    )


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    """Invert a lower triangular matrix by recursive block inversion.

    Avoids ``np.linalg.inv``, which can deadlock in OpenBLAS 0.3.30 after the process has forked, as
    it does when PySpark starts the JVM.
    """
    if len(lower) <= 1:
        return 1 / lower
    half = len(lower) // 2
    inverse = np.zeros_like(lower)
    inverse[:half, :half] = _invert_lower_triangular(lower[:half, :half])
    inverse[half:, half:] = _invert_lower_triangular(lower[half:, half:])
    inverse[half:, :half] = -inverse[half:, half:] @ (
        lower[half:, :half] @ inverse[:half, :half]
    )
    return inverse
