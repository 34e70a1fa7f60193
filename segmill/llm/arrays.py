"""Ragged arrays: variable-length sequences stored as a flat array of values with start offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list column without nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary column without nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def at(self, index: int) -> np.ndarray:
        """Return the sequence at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at ``indices``, in the given order."""
        return gather_slices(
            self.values, self.offsets[indices], self.offsets[indices + 1]
        )

    def padded(self, width: int, fill_value: int) -> np.ndarray:
        """Return a matrix of the sequences, truncated to ``width`` or right-padded with ``fill_value``."""
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.values, (0, width)), width
        )
        return np.where(
            np.arange(width) < self.lengths[:, None],
            windows[self.offsets[:-1]],
            fill_value,
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by sequence. ``terms`` must have one entry per value."""
        return np.bincount(self.owners, terms, len(self.offsets) - 1).astype(
            float, copy=False
        )

    def sets(self) -> "Ragged":
        """Return a copy with each sequence sorted and deduplicated."""
        sorted_seqs = Ragged(self.values.copy(), self.offsets)
        for index in range(len(self.offsets) - 1):
            sorted_seqs.at(index).sort()
        unique_idx = run_starts(sorted_seqs.owners, sorted_seqs.values)
        return Ragged(
            sorted_seqs.values[unique_idx], np.searchsorted(unique_idx, self.offsets)
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column with the raw bytes of each sequence."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def gather_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Copy each slice ``values[start:end]`` into a new ragged array."""
    return Ragged(
        values[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. A new run starts wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def split_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into one or more consecutive batches that each total about ``target_size``."""
    return np.split(
        np.arange(len(sizes)),
        run_starts(lengths_to_offsets(sizes)[:-1] // target_size)[1:],
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
