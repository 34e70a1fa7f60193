"""Compact blocks of a few thousand feature vectors, used for model fitting.

This class is serialized to the executors on every pass. Arrow type annotations are quoted here and in
the functions it calls; otherwise each worker would import Arrow just to deserialize them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from segmill.functions.vectors import to_coo_entries, to_matrix


class Block(NamedTuple):
    """A batch of vectors whose first ``level_slots`` slots are one-hot. Memory use is independent of that count.

    ``numbers`` holds the numeric features, one row per vector. ``hot`` holds the active one-hot
    indices, one column per vector, padded with ``level_slots``.
    """

    hot: np.ndarray
    numbers: np.ndarray
    level_slots: int

    @classmethod
    def of(cls, vectors: "pa.StructArray", width: int, level_slots: int) -> "Block":
        """Build a block from an Arrow batch of dense or sparse vectors."""
        if not level_slots:
            return cls.of_numbers(to_matrix(vectors, width))
        rows, slots, values = to_coo_entries(vectors)
        is_numeric = slots >= level_slots
        numeric = np.zeros((len(vectors), width - level_slots))
        numeric[rows[is_numeric], slots[is_numeric] - level_slots] = values[is_numeric]
        active = np.flatnonzero(~is_numeric & (values != 0))
        counts = np.bincount(rows[active], minlength=len(vectors))
        hot_indices = np.full((counts.max(), len(vectors)), level_slots, np.int32)
        hot_indices[
            np.arange(len(active)) - (np.cumsum(counts) - counts)[rows[active]],
            rows[active],
        ] = slots[active]
        return cls(hot_indices, numeric, level_slots)

    @classmethod
    def of_numbers(cls, numeric: np.ndarray) -> "Block":
        """Build a block with numeric features only."""
        return cls(np.zeros((0, len(numeric)), np.int32), numeric, 0)

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks with the same feature layout, preserving order."""
        if len(blocks) == 1:
            return blocks[0]
        numeric = np.vstack([block.numbers for block in blocks])
        level_slots = blocks[0].level_slots
        hot_indices = np.full(
            (max(len(block.hot) for block in blocks), len(numeric)),
            level_slots,
            np.int32,
        )
        start = 0
        for block in blocks:
            hot_indices[: len(block.hot), start : start + len(block.numbers)] = (
                block.hot
            )
            start += len(block.numbers)
        return cls(hot_indices, numeric, level_slots)

    def take(self, rows: np.ndarray | slice) -> "Block":
        """Return a block containing the selected rows."""
        return Block(self.hot[:, rows], self.numbers[rows], self.level_slots)

    def about(self, origin: np.ndarray) -> "Block":
        """Centre the vectors on ``origin``, whose one-hot slots are assumed to be 0."""
        return Block(
            self.hot, self.numbers - origin[self.level_slots :], self.level_slots
        )

    def over_levels(self, selected_slots: np.ndarray) -> "Block":
        """Keep the selected one-hot slots and map the rest to a single "other" slot after them."""
        index_map = np.full(self.level_slots + 1, len(selected_slots), np.int32)
        index_map[selected_slots], index_map[-1] = (
            np.arange(len(selected_slots)),
            len(selected_slots) + 1,
        )
        return Block(index_map[self.hot], self.numbers, len(selected_slots) + 1)

    def dense(self) -> np.ndarray:
        """Return a dense matrix with one row per vector."""
        if not self.level_slots:
            return self.numbers
        one_hot = np.zeros((len(self.numbers), self.level_slots + 1))
        one_hot[np.arange(len(one_hot)), self.hot] = 1
        return np.hstack([one_hot[:, :-1], self.numbers])

    def level_products(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``matrix`` with each vector, over the one-hot slots only."""
        products = np.zeros((len(matrix), len(self.numbers)))
        for slots in self.hot:
            products += matrix.take(slots, axis=1, mode="clip") * (
                slots < self.level_slots
            )
        return products

    def level_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the one-hot slots for each row of ``weights`` (one weight per vector)."""
        slots = self.hot.ravel().astype(np.intp)
        num_bins = self.level_slots + 1
        return np.array(
            [
                np.bincount(slots, np.tile(row, len(self.hot)), num_bins)[:-1]
                for row in weights
            ],
            float,
        )
