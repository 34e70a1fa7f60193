"""SimHash fingerprints (Charikar, 2002) and an index for exact search within a Hamming radius."""

from collections.abc import Iterator, Sequence

import numpy as np

from segmill.llm.arrays import Ragged, lengths_to_offsets

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_BLOCK_OFFSETS = _BLOCK_VALUES * np.arange(_BLOCKS)[:, None]

# Number of windows processed at once; their bit counts should fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**13


def fingerprint(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash fingerprint: the bits that are set in more than half of the hashes."""
    return _pack_majority_bits(_unpack_bits(hashes).sum(axis=0), len(hashes))[0]


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Fingerprint all sliding windows of each size, yielding batches of (window size, start offset, fingerprints).

    A window's bit counts are the difference of two prefix sums. Several counters are packed into each
    64-bit word; any overflow from one counter into the next cancels out in the subtraction.
    """
    lane_dtype = np.min_scalar_type(max(sizes))
    for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        bits = (
            _unpack_bits(hashes[start : start + _WINDOWS_PER_BATCH + max(sizes) - 1])
            .astype(lane_dtype, copy=False)
            .view(np.uint64)
        )
        prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size in sizes:
            if len(end_sums := prefix_sums[size : size + _WINDOWS_PER_BATCH]):
                yield size, start, _pack_majority_bits(
                    (end_sums - prefix_sums[: len(end_sums)]).view(lane_dtype), size
                )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Two fingerprints within ``radius`` have at least one block that differs in at most ``radius // 4`` bits.
    Each entry is indexed under all block values within that distance, so four lookups find every match.
    A radius below 3 needs only ``radius + 1`` blocks, since one of those must match exactly.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = min(_BLOCKS, radius + 1)
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (_block_keys(fingerprints, self._blocks)[:, None] ^ flip_masks).ravel()
        bucket_sizes = np.bincount(keys, minlength=self._blocks * _BLOCK_VALUES)
        entries = np.argsort(keys) // len(flip_masks) % len(fingerprints)
        self._lists = Ragged(
            entries.astype(np.int32), lengths_to_offsets(bucket_sizes).astype(np.int32)
        )
        self._occupied = bucket_sizes > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all pairs within the radius. A pair may appear up to four times."""
        keys = _block_keys(queries, self._blocks)
        hits = np.flatnonzero(self._occupied.take(keys))
        candidates = self._lists.take(keys[hits])
        query_indices = np.repeat(hits % len(queries), candidates.lengths)
        is_match = (
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints.take(candidates.values)
            )
            <= self._radius
        )
        return query_indices[is_match], candidates.values[is_match]


def _unpack_bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)


def _pack_majority_bits(counts: np.ndarray, n_hashes: int) -> np.ndarray:
    return np.packbits(counts.ravel() > n_hashes // 2, bitorder="little").view(
        np.uint64
    )


def _block_keys(fingerprints: np.ndarray, n_blocks: int) -> np.ndarray:
    values = fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
    return np.add(values[:n_blocks], _BLOCK_OFFSETS[:n_blocks], order="C").ravel()
