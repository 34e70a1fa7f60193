"""Initialize cluster centres from the full dataset with k-means|| (Bahmani et al., 2012)."""

from collections.abc import Sequence

import numpy as np

from segmill.functions.blocks import Block
from segmill.functions.lloyd import (
    cluster_sums,
    update_centres,
    nearest_centres_with_distances,
    weighted_kmeans,
)
from segmill.operators.points import FitCoroutine, AggregationPass, added

_SAMPLING_ROUNDS = 2
_POINTS_PER_CLUSTER = 2
_ITERATIONS = 30

# Points are quantized to a grid this much finer than their spread, so rounding noise does not affect their hash.
_QUANTIZATION_SCALE = 2**24


def initialize_centres(
    origin: np.ndarray, unit: float, k: int, seed: int
) -> FitCoroutine:
    """Return up to ``k`` initial centres and the sampled candidate points, relative to ``origin``.

    After the first candidate, each pass samples 2k distinct points, weighted by squared distance to the
    nearest existing candidate. Sampling uses a hash of each point's values, so it is independent of row order
    and partitioning. A final pass aggregates rows by nearest candidate, and those groups are clustered.
    """
    drawn = []
    for round_index, size in enumerate(
        [1, *[_POINTS_PER_CLUSTER * k] * _SAMPLING_ROUNDS]
    ):
        _, new_candidates, _ = yield AggregationPass(
            _sample_candidates,
            (origin, unit, tuple(drawn), (seed % 2**64, round_index), size),
            _merge_samples,
        )
        drawn.append(new_candidates)
    row_counts, numeric_sums, flat_indices, level_counts = yield AggregationPass(
        _shares, (origin, unit, drawn), _merge_candidate_stats
    )
    candidates = _joined(drawn).dense()
    sums = np.zeros(candidates.shape)
    sums.put(flat_indices, level_counts)
    sums[:, len(origin) - numeric_sums.shape[1] :] = numeric_sums
    return (
        weighted_kmeans(
            update_centres(candidates, row_counts, sums),
            row_counts,
            k,
            seed,
            _ITERATIONS,
            tolerance=0,
        ),
        candidates,
    )


def _sample_candidates(
    block: Block,
    origin: np.ndarray,
    unit: float,
    earlier: Sequence[tuple],
    salt: tuple,
    size: int,
) -> tuple:
    """Return a block's ``size`` lowest sampling priorities, their points, and ``size`` (Efraimidis and Spirakis, 2006)."""
    centred = block.about(origin)
    squared_distances = (
        _find_nearest_candidates(centred, _joined(earlier))[1]
        if earlier
        else np.ones(len(block.numbers))
    )
    eligible = np.flatnonzero(squared_distances > 0)
    hashes = _hash_points(centred, unit, salt)[eligible]
    priorities = np.rec.fromarrays(
        [-np.log((hashes + 1.0) / 2.0**64) / squared_distances[eligible], hashes],
        names="priority,hash",
    )
    selected = _lowest_priority_indices(priorities, size)
    return priorities[selected], tuple(centred.take(eligible[selected])), size


def _shares(
    block: Block, origin: np.ndarray, unit: float, drawn: Sequence[tuple]
) -> tuple:
    """Aggregate by nearest candidate: row counts, numeric sums, and the flat indices and counts of one-hot entries.

    Rows with many rare levels are equidistant from most candidates, so ties are broken by hash to avoid skew.
    """
    centred = block.about(origin)
    candidates = _joined(drawn)
    nearest, _ = _find_nearest_candidates(
        centred, candidates, _hash_points(centred, unit, ()).view(np.int64)
    )
    flat_indices = (nearest * len(origin) + block.hot)[block.hot < block.level_slots]
    return *cluster_sums(centred.numbers, nearest, len(candidates.numbers)), *np.unique(
        flat_indices, return_counts=True
    )


def _joined(drawn: Sequence[tuple]) -> Block:
    """Concatenate candidates, which are serialized as block fields so their size is independent of cardinality."""
    return Block.joined([Block(*fields) for fields in drawn])


def _find_nearest_candidates(
    centred: Block, candidates: Block, tie_breakers: np.ndarray | None = None
) -> tuple:
    if candidates.level_slots:
        active_slots = np.unique(
            candidates.hot[candidates.hot < candidates.level_slots]
        )
        centred = centred.over_levels(active_slots)
        candidates = candidates.over_levels(active_slots)
    return nearest_centres_with_distances(centred, candidates.dense(), tie_breakers)


def _hash_points(centred: Block, unit: float, salt: tuple) -> np.ndarray:
    coefficients = (
        np.random.default_rng(salt).integers(2**62, size=centred.numbers.shape[1] + 1)
        | 1
    )
    level_hashes = sum(
        _splitmix64_finalize(slots + 1).view(np.int64) * (slots < centred.level_slots)
        for slots in centred.hot
    )
    quantized = np.rint(centred.numbers * (_QUANTIZATION_SCALE / unit)).astype(np.int64)
    return _splitmix64_finalize(
        quantized @ coefficients[1:] + level_hashes + coefficients[0]
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    bits = values.astype(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _merge_samples(left: tuple, right: tuple) -> tuple:
    priorities = np.concatenate([left[0], right[0]])
    candidates = _joined([left[1], right[1]])
    selected = _lowest_priority_indices(priorities, left[2])
    return priorities[selected], tuple(candidates.take(selected)), left[2]


def _merge_candidate_stats(left: tuple, right: tuple) -> tuple:
    flat_indices, inverse = np.unique(
        np.concatenate([left[2], right[2]]), return_inverse=True
    )
    return (
        *added(left[:2], right[:2]),
        flat_indices,
        np.bincount(inverse, np.concatenate([left[3], right[3]])),
    )


def _lowest_priority_indices(priorities: np.ndarray, size: int) -> np.ndarray:
    unique_indices = np.unique(priorities["hash"], return_index=True)[1]
    return unique_indices[np.argsort(priorities["priority"][unique_indices])[:size]]
