"""Split texts into stretches (runs of consecutive windows that share an anchor) and find repeated windows.

A window is a fixed-length byte substring. Its anchor, or minimizer, is a position determined only by its
content, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical windows therefore have their
anchors at the same offset, so only the suffixes that start at anchors need to be sorted.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from segmill.llm.arrays import (
    Ragged,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from segmill.llm.suffix_sort import deep_shallow_sort

STRETCHES_SCHEMA = (
    "doc_id bigint, start int, size int, anchor int, bucket bigint, digest binary"
)
SPANS_SCHEMA = "doc_id bigint, start int, size int"

_MIN_WINDOW_BYTES = 16


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``size`` bytes, each anchored at one of its first ``band ** 2`` positions."""

    size: int

    def __post_init__(self) -> None:
        if self.size < _MIN_WINDOW_BYTES:
            raise ValueError(
                f"repeats must have at least {_MIN_WINDOW_BYTES} bytes, not {self.size}"
            )

    @property
    def band(self) -> int:
        """The largest band that keeps every anchor at least ``size / 8`` and at least 8 bytes from the window's end."""
        return isqrt(self.size - max(7, self.size // 8))

    def stretches(self, chunks: pa.RecordBatch, width: int) -> pa.RecordBatch:
        """Group the windows of each chunk (the ``text`` at offset ``start`` in ``doc_id``) into stretches.

        A stretch is a run of windows with the same anchor, whose offset within the window falls in the same
        bin of ``width`` positions. Its ``bucket`` hashes the bytes that all such windows must share; a smaller
        width gives a longer key, up to the full window. Its ``digest`` hashes the entire stretch.

        Padding and other periodic text produce runs of identical stretches. Only the first and last
        of a run within each window length are returned, since they cover the rest.
        """
        texts = Ragged.of_bytes(chunks["text"])
        window_starts = concat_ranges(texts.offsets[:-1], texts.lengths - self.size + 1)
        anchors = self._anchors(texts.values)[window_starts]
        offsets = (anchors - window_starts) // width * width
        boundaries = run_starts(anchors, offsets)
        starts, sizes = (
            window_starts[boundaries],
            np.diff(boundaries, append=len(window_starts)) + self.size - 1,
        )
        anchors, offsets, data = (
            anchors[boundaries],
            offsets[boundaries],
            texts.values.tobytes(),
        )
        digests = [
            xxh3_128_digest(data[start : start + size])
            for start, size in _pairs(starts, sizes)
        ]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        runs = run_starts(
            rows,
            starts // self.size,
            *np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T,
        )
        endpoints = np.union1d(runs, np.append(runs[1:], len(starts)) - 1)
        rows, starts, sizes, anchors, offsets = (
            col[endpoints] for col in (rows, starts, sizes, anchors, offsets)
        )
        key_size = self.size - width + 1
        buckets = (
            xxh3_64_intdigest(data[i : i + key_size], seed)
            for i, seed in _pairs(anchors - offsets, offsets)
        )
        return pa.record_batch(
            {
                "doc_id": chunks["doc_id"].take(rows),
                "start": (
                    chunks["start"].to_numpy()[rows] + starts - texts.offsets[rows]
                ).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": (anchors - starts).astype(np.int32),
                "bucket": np.fromiter(buckets, np.uint64).view(np.int64),
                "digest": pa.array(digests, pa.binary()).take(endpoints),
            }
        )

    def repeated_spans(self, stretches: pa.RecordBatch) -> pa.RecordBatch:
        """Return the span of each stretch covered by windows that also occur in another stretch.

        The batch must contain complete buckets and include each stretch's ``text``.

        The suffixes starting at the anchors are sorted, as are the reversed prefixes before them. Two windows
        that start ``offset`` bytes before their anchors are equal if and only if they are in the same run of
        prefixes sharing ``offset`` bytes and in the same run of suffixes sharing the remaining bytes.
        """
        n_rows = stretches.num_rows
        anchors = stretches["anchor"].to_numpy()
        anchored_texts = list(zip(stretches["text"].to_numpy(False), anchors.tolist()))
        bucket_starts = run_starts(stretches["bucket"].to_numpy())
        suffixes = _SortedSide(
            [text[anchor:] for text, anchor in anchored_texts], bucket_starts
        )
        prefixes = _SortedSide(
            [text[:anchor][::-1] for text, anchor in anchored_texts], bucket_starts
        )
        candidates = np.flatnonzero(
            prefixes.longest_match() + suffixes.longest_match() >= self.size
        )
        min_offset = np.full(n_rows, self.size)
        max_offset = np.full(n_rows, -1)
        for offset in range(anchors.max() + 1):
            run_ids = prefixes.runs(offset, candidates) * (n_rows + 1) + suffixes.runs(
                self.size - offset, candidates
            )
            order = np.argsort(run_ids, kind="stable")
            candidates = candidates[order]
            ties = np.flatnonzero(np.diff(run_ids[order]) == 0)
            repeated = candidates[np.append(ties, ties + 1)]
            min_offset[repeated], max_offset[repeated] = (
                np.minimum(min_offset[repeated], offset),
                offset,
            )
        matched = np.flatnonzero(max_offset >= 0)
        return pa.record_batch(
            {
                "doc_id": stretches["doc_id"].take(matched),
                "start": (stretches["start"].to_numpy() + anchors - max_offset)[
                    matched
                ].astype(np.int32),
                "size": (self.size + max_offset - min_offset)[matched].astype(np.int32),
            }
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of each sliding window: the leftmost candidate position with the minimum hash."""
        n_candidates = self.band**2
        ngrams = uint64_windows(data)
        gap = self.size - n_candidates - 7
        hashes = (
            ngrams[: len(ngrams) - gap] * 0x9E3779B97F4A7C15 + ngrams[gap:]
        ) * 0xBF58476D1CE4E5B9
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & 0xFFFFFFFF).view(np.int64)


class _SortedSide:
    """Sort ranks and longest common prefix (LCP) array for a list of strings."""

    def __init__(self, strings: list[bytes], bucket_starts: np.ndarray):
        packed = Ragged(
            np.frombuffer(b"".join(strings), np.uint8),
            lengths_to_offsets(list(map(len, strings))),
        )
        order, self._common = deep_shallow_sort(packed, bucket_starts)
        self._ranks = np.argsort(order)

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix each string shares with a neighbour in sort order."""
        return np.maximum(self._common, np.append(self._common[1:], 0))[self._ranks]

    def runs(self, prefix_length: int, strings: np.ndarray) -> np.ndarray:
        """Return a run id for each string index in ``strings``.

        Within a bucket, two strings have the same id if and only if they share their first ``prefix_length`` bytes.
        """
        return np.cumsum(self._common < prefix_length)[self._ranks[strings]]


def _pairs(left: np.ndarray, right: np.ndarray) -> zip:
    return zip(left.tolist(), right.tolist())
