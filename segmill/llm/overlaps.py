"""Find all text windows whose weighted shingle overlap with an item makes them candidate matches."""

from collections.abc import Callable, Iterator

import numpy as np

from segmill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    run_starts,
)

_HITS_PER_BATCH = 2**19
_SLOT_BITS = 22

# Added to every upper bound, so that rounding error never prunes a window.
_BOUND_TOLERANCE = 1e-6


class OverlapIndex:
    """An inverted index of item shingles that gives an upper bound on weighted Jaccard similarity.

    A window's similarity is at most the fraction of the item's weight that it contains. An item's most common
    shingles, up to half the weight required for a match, are not indexed and are assumed to be in every window.
    """

    def __init__(
        self,
        items: Ragged,
        weight_fn: Callable[[np.ndarray], np.ndarray],
        least_similarity: float,
    ):
        self._lengths = items.lengths
        self._least = least_similarity
        item_ids = items.owners
        weights = weight_fn(items.values)
        order = np.lexsort((items.values, weights, item_ids))
        shingles = items.values[order]
        norm_weights = weights[order] / items.sums(weights)[item_ids]
        cum_weights = np.append(0, np.cumsum(norm_weights))
        is_indexed = (
            cum_weights[1:] - cum_weights[items.offsets[item_ids]]
            > least_similarity / 2
        )
        self._granted = items.sums(norm_weights * ~is_indexed) + _BOUND_TOLERANCE
        entries = np.flatnonzero(is_indexed)[
            run_starts(item_ids[is_indexed], shingles[is_indexed])
        ]
        self._items = item_ids[entries]
        self._shares = norm_weights[entries]
        self._known, self._shingles = np.unique(shingles[entries], return_inverse=True)
        self._occupied = np.zeros(2**_SLOT_BITS, bool)
        self._occupied[_hash_slots(self._known)] = True

    def search(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text, item, start) rows, with upper bounds, for all windows that may meet the threshold.

        A window is as long as its item and may extend past either end of its text. An item's windows share one batch.
        """
        positions = self._places(texts.values)
        counts = positions.lengths[self._shingles]
        entries = np.flatnonzero(counts)
        by_item = Ragged(
            entries, np.append(run_starts(self._items[entries]), len(entries))
        )
        for batch in split_by_size(
            by_item.sums(counts[entries]).astype(np.int64), _HITS_PER_BATCH
        ):
            batch_entries = by_item.take(batch).values
            hits = positions.take(self._shingles[batch_entries])
            yield self._windows(texts, batch_entries[hits.owners], hits.values)

    def _places(self, shingles: np.ndarray) -> Ragged:
        """Return the positions in ``shingles`` of each indexed shingle."""
        positions = np.flatnonzero(self._occupied[_hash_slots(shingles)])
        ids = np.minimum(
            np.searchsorted(self._known, shingles[positions]), len(self._known) - 1
        )
        is_match = self._known[ids] == shingles[positions]
        positions = positions[is_match]
        ids = ids[is_match]
        return Ragged(
            positions[np.argsort(ids)],
            lengths_to_offsets(np.bincount(ids, minlength=len(self._known))),
        )

    def _windows(
        self, texts: Ragged, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate windows by mapping all hits onto one axis, padded so no window spans two texts or items."""
        item_ids, text_ids, gap = (
            self._items[entries],
            texts.owners[positions],
            self._lengths.max(),
        )
        coords = (
            item_ids * (len(texts.values) + gap * len(texts.offsets))
            + text_ids * gap
            + positions
        )
        order = np.argsort(coords)
        coords, item_ids, text_ids, positions = (
            coords[order],
            item_ids[order],
            text_ids[order],
            positions[order],
        )
        sizes = self._lengths[item_ids]
        cum_weights = np.append(0, np.cumsum(self._shares[entries[order]]))

        def compute_bounds(hits: np.ndarray, shifts: np.ndarray | int) -> np.ndarray:
            ends = np.searchsorted(coords, coords[hits] - shifts + sizes[hits])
            return cum_weights[ends] - cum_weights[hits] + self._granted[item_ids[hits]]

        # Among windows with the same first hit, the one starting at that hit has the highest bound.
        first_hits = np.flatnonzero(
            compute_bounds(np.arange(len(coords)), 0) >= self._least
        )
        counts = np.minimum(np.diff(coords, prepend=-gap), sizes)[first_hits]
        hits = np.repeat(first_hits, counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        bounds = compute_bounds(hits, shifts)
        mask = bounds >= self._least
        return (
            np.column_stack([text_ids[hits], item_ids[hits], positions[hits] - shifts])[
                mask
            ],
            bounds[mask],
        )


def _hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _SLOT_BITS).view(np.int64)
