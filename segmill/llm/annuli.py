"""Distance bounds for a pivot-based vector index, and top-k search within a shard."""

from typing import NamedTuple

import numpy as np

from segmill.functions.lloyd import squared_norms
from segmill.llm.arrays import concat_ranges, run_starts

_ANNULUS_ROWS = 512

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


class Annuli(NamedTuple):
    """Groups of vectors, each at a distance between ``inner`` and ``outer`` from its ``pivot``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


class PivotSpace(NamedTuple):
    """A space that reduces maximum inner product search to nearest-neighbour search (Bachrach et al., 2014).

    An extra dimension gives every indexed vector the norm ``reach``, and is 0 for queries.
    The squared distance is then the sum of the squared norms minus twice the inner product.
    """

    pivots: np.ndarray
    reach: float

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each indexed vector's nearest pivot and its distance to that pivot."""
        distances = self._distances(augment_vectors(vectors, self.reach))
        return distances.argmin(axis=1), distances.min(axis=1)

    def gaps(
        self, queries: np.ndarray, annuli: Annuli
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot distance and a lower bound on the distance to any member, per query and annulus."""
        pivot_dist = self._distances(np.pad(queries, ((0, 0), (0, 1))))[:, annuli.pivot]
        return pivot_dist, np.maximum(
            0, np.maximum(pivot_dist - annuli.outer, annuli.inner - pivot_dist)
        )

    def ceilings(self, queries: np.ndarray, annuli: Annuli) -> np.ndarray:
        """Return an upper bound on the score of any member, per query and annulus."""
        norm_sums = squared_norms(queries)[:, None] + self.reach**2
        return (
            norm_sums - self.gaps(queries, annuli)[1] ** 2
        ) / 2 + _BOUND_TOLERANCE * norm_sums

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            squared_norms(points)[:, None]
            + squared_norms(self.pivots)
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(squared_distances, 0))


def augment_vectors(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    """Append a dimension that brings each vector's norm to ``target_norm``."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(target_norm**2 - squared_norms(vectors), 0))]
    )


class Shard:
    """Vectors sorted by pivot and pivot distance, and split into annuli."""

    def __init__(
        self,
        space: PivotSpace,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        distances: np.ndarray,
    ):
        self._space = space
        self._ids = ids
        self._vectors = vectors
        starts = run_starts(
            pivots,
            (np.arange(len(pivots)) - np.searchsorted(pivots, pivots)) // _ANNULUS_ROWS,
        )
        self._bounds = np.append(starts, len(ids))
        self._annuli = Annuli(
            pivots[starts], distances[starts], distances[self._bounds[1:] - 1]
        )
        self.scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and scores for each query's top ``k`` matches that meet its threshold.

        Annuli are scanned in descending order of mean upper bound. A query's threshold rises to its
        k-th best score, and annuli with an upper bound below it are pruned for that query.
        """
        upper_bounds = self._space.ceilings(queries, self._annuli)
        thresholds = thresholds.copy()
        query_idx = np.zeros(0, np.int64)
        hit_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        for annulus in np.argsort(-upper_bounds.mean(axis=0)):
            active = np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
            if not len(active):
                continue
            members = slice(*self._bounds[annulus : annulus + 2])
            products = queries[active] @ self._vectors[members].T
            self.scored += products.size
            not_self = ids[active, None] != self._ids[members]
            rows, columns = np.nonzero(
                (products >= thresholds[active, None]) & not_self
            )
            query_idx = np.append(query_idx, active[rows])
            hit_ids = np.append(hit_ids, self._ids[members][columns])
            scores = np.append(scores, products[rows, columns])
            order = np.lexsort((hit_ids, -scores, query_idx))
            counts = np.bincount(query_idx)
            ranks = concat_ranges(np.zeros_like(counts), counts)
            thresholds[query_idx[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
            top_k = order[ranks < k]
            query_idx = query_idx[top_k]
            hit_ids = hit_ids[top_k]
            scores = scores[top_k]
        return ids[query_idx], hit_ids, scores
