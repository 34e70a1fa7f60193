"""Fit k-means from scratch, for several settings at once, or warm-started from given centres.

MLlib's estimator cannot start from given centres, cannot share passes between models, and gives
results that depend on how the rows are partitioned. This module therefore implements Lloyd's
algorithm, keeping one-hot slots sparse at any vector width.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from segmill.functions.lloyd import (
    assignment_sums,
    update_centres,
    nearest_centres,
    squared_norms,
)
from segmill.operators.centres import Centres
from segmill.operators.manifest import Manifest
from segmill.operators.points import (
    FitCoroutine,
    AggregationPass,
    Points,
    Stopping,
    cached_points,
)
from segmill.operators.seeding import initialize_centres

# A fit has converged when no centre moves farther than the tolerance.
KMEANS_STOPPING = Stopping(max_iterations=20, tolerance=1e-4)

# Maximum number of values across all centres, since the model is broadcast on every iteration.
MAX_CENTRE_CELLS = 2**24


@dataclass(frozen=True)
class KMeansFit:
    """Fitted centres, cluster sizes, and the within-cluster sum of squared distances."""

    centres: Centres
    cluster_rows: tuple[int, ...]
    squared_error: float
    iterations: int


def fit_kmeans(
    features: DataFrame, k: int, seed: int, stopping: Stopping = KMEANS_STOPPING
) -> KMeansFit:
    """Fit ``k`` centres to a feature table; fewer only if it has fewer distinct vectors."""
    return fit_kmeans_runs(features, [(k, seed)], stopping)[0]


def fit_kmeans_runs(
    features: DataFrame,
    runs: Sequence[tuple[int, int]],
    stopping: Stopping = KMEANS_STOPPING,
) -> list[KMeansFit]:
    """Fit one model per ``(k, seed)`` pair. All runs share each pass over the data."""
    centre_count = sum(k for k, _ in runs)
    with points_for_centres(features, centre_count) as points:
        coroutines = [
            seeded_kmeans(points.origin, points.unit, k, seed, stopping)
            for k, seed in runs
        ]
        fits = points.fit_together(coroutines, 8 * centre_count * len(points.origin))
    return [KMeansFit(Centres(centres), *rest) for centres, *rest in fits]


def refine_centres(
    features: DataFrame, start: Centres, stopping: Stopping = KMEANS_STOPPING
) -> KMeansFit:
    """Warm-start Lloyd's algorithm from ``start``. Cluster ids are preserved, and empty clusters keep their centres."""
    with points_for_centres(features, len(start.points)) as points:
        coroutine = _run_lloyd(points.origin, start.points - points.origin, stopping)
        ((centres, *rest),) = points.fit_together([coroutine], 8 * start.points.size)
    return KMeansFit(replace(start, points=centres), *rest)


def seeded_kmeans(
    origin: np.ndarray, unit: float, k: int, seed: int, stopping: Stopping
) -> FitCoroutine:
    """Initialize and fit k-means. Return the centres as a matrix, followed by the other :class:`KMeansFit` fields."""
    centres, candidates = yield from initialize_centres(origin, unit, k, seed)
    return (yield from _run_lloyd(origin, centres, stopping, candidates))


def points_for_centres(
    features: DataFrame, centre_count: int
) -> AbstractContextManager[Points]:
    """The cached vectors, unless that many centres of their width would be too large to broadcast."""
    manifest = Manifest.of(features)
    if centre_count * manifest.width > MAX_CENTRE_CELLS:
        description = f"{centre_count} centres of {manifest.width:,} slots"
        raise ValueError(f"{description} are too large to broadcast; set max_levels")
    return cached_points(
        features,
        row_cost=3 * (manifest.width - manifest.level_slots) + 4 * centre_count,
    )


def _run_lloyd(
    origin: np.ndarray,
    centres: np.ndarray,
    stopping: Stopping,
    candidates: np.ndarray | None = None,
) -> FitCoroutine:
    """Run Lloyd's algorithm from ``centres``, which are relative to ``origin``.

    If ``candidates`` is given, an empty cluster is reseeded at the candidate farthest from its nearest centre.
    """
    sizes, sums, squared_error = yield AggregationPass(
        assignment_sums, (origin, centres)
    )
    iterations = 0
    while iterations < stopping.max_iterations:
        previous_centres = centres
        centres = update_centres(centres, sizes, sums)
        if candidates is not None:
            for empty_cluster in np.flatnonzero(sizes == 0):
                squared_distances = squared_norms(
                    candidates - centres[nearest_centres(candidates, centres)]
                )
                centres[empty_cluster] = candidates[squared_distances.argmax()]
        iterations += 1
        if np.array_equal(centres, previous_centres):
            break
        sizes, sums, squared_error = yield AggregationPass(
            assignment_sums, (origin, centres)
        )
        if squared_norms(centres - previous_centres).max() <= stopping.tolerance**2:
            break
    return centres + origin, tuple(map(int, sizes)), float(squared_error), iterations
