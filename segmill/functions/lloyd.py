"""NumPy routines for k-means on a single matrix or block of points."""

import numpy as np

from segmill.functions.blocks import Block

# Distances within this relative tolerance are treated as equal, so ties resolve to the first centre.
_TIE_TOLERANCE = 1e-13


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Points should be zero-centred for numerical accuracy."""
    return _argmin_with_tiebreak(squared_norms(centres), centres @ points.T)


def nearest_centres_with_distances(
    block: Block, centres: np.ndarray, lots: np.ndarray | None = None
) -> tuple:
    """Like :func:`nearest_centres`, but also return squared distances. ``lots`` holds a tie-breaker per point."""
    one_hot_centres, numeric_centres = np.hsplit(centres, [block.level_slots])
    products = block.level_products(centres)
    nearest = _argmin_with_tiebreak(
        squared_norms(centres), products + numeric_centres @ block.numbers.T, lots
    )
    num_active = (block.hot < block.level_slots).sum(axis=0)
    one_hot_sq_distances = (
        num_active
        + squared_norms(one_hot_centres)[nearest]
        - 2 * products[nearest, np.arange(len(nearest))]
    )
    return nearest, one_hot_sq_distances + squared_norms(
        block.numbers - numeric_centres[nearest]
    )


def assignment_sums(
    block: Block,
    origin: np.ndarray,
    centres: np.ndarray,
    lots: np.ndarray | None = None,
) -> tuple:
    """Return each cluster's point count and sum, and the total squared error, all relative to ``origin``."""
    centred = block.about(origin)
    nearest, sq_distances = nearest_centres_with_distances(centred, centres, lots)
    sizes, sums = cluster_sums(centred.numbers, nearest, len(centres))
    num_bins = block.level_slots + 1
    counts = np.bincount(
        (nearest * num_bins + block.hot).ravel(), minlength=len(centres) * num_bins
    )
    return (
        sizes,
        np.hstack([counts.reshape(-1, num_bins)[:, :-1], sums]),
        sq_distances.sum(),
    )


def cluster_sums(
    points: np.ndarray, nearest: np.ndarray, k: int, weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and the weighted sum of points for each of ``k`` clusters."""
    membership = np.zeros((k, len(points)))
    membership[nearest, np.arange(len(points))] = weights
    return membership.sum(axis=1), membership @ points


def update_centres(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Recompute each centre as the mean of its points. Empty clusters keep their previous centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Select up to ``k`` distinct initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed % 2**64)
    num_trials = 2 + int(np.log(k))
    centre_indices, sq_distances, sampling_weights = (
        [],
        np.full(len(points), np.inf),
        weights,
    )
    while len(centre_indices) < k and sampling_weights.any():
        candidates = rng.choice(
            len(points),
            num_trials if centre_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_distances = np.stack(
            [
                np.minimum(sq_distances, squared_norms(points - points[i]))
                for i in candidates
            ]
        )
        best = (trial_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        sq_distances = trial_sq_distances[best]
        sampling_weights = weights * sq_distances
    return points[centre_indices]


def weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit centres to weighted points. Returns fewer than ``k`` only if there are fewer distinct points."""
    centres = init_kmeans_plus_plus(points, weights, k, seed)
    for _ in range(max_iterations):
        prev_centres = centres
        nearest = nearest_centres(points, prev_centres)
        centres = update_centres(
            prev_centres, *cluster_sums(points, nearest, len(prev_centres), weights)
        )
        if squared_norms(centres - prev_centres).max() <= tolerance**2:
            break
    return centres


def _argmin_with_tiebreak(
    sq_norms: np.ndarray, products: np.ndarray, lots: np.ndarray | None = None
) -> np.ndarray:
    partial_distances = sq_norms[:, None] - 2 * products
    min_distances = partial_distances.min(axis=0)
    is_tied = partial_distances <= min_distances + _TIE_TOLERANCE * (
        np.abs(min_distances) + sq_norms.min()
    )
    return (
        is_tied if lots is None else is_tied.cumsum(axis=0) > lots % is_tied.sum(axis=0)
    ).argmax(axis=0)
