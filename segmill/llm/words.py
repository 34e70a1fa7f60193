"""Split a text column into words and shingles without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from segmill.llm.arrays import (
    Ragged,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_ALL_BYTES = bytes(range(256))
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# These translation tables map each byte to its normalized form, or to a space if it is a word delimiter.
PRESERVE_CASE = bytes(_SPACE if byte in _WHITE_SPACE else byte for byte in _ALL_BYTES)
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in _ALL_BYTES
).lower()


class Words(NamedTuple):
    """The bytes of each word in a batch of texts. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    spellings: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split a string or binary column into words. The input must not contain nulls."""
        raw = Ragged.of_bytes(texts)
        data = np.frombuffer(
            raw.values.tobytes().translate(translation_table), np.uint8
        )
        in_word = data != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[raw.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            Ragged(data[in_word], lengths_to_offsets(ends + 1 - starts)),
            np.searchsorted(starts, raw.offsets),
        )

    def numbered(self) -> tuple[pa.Array, Ragged]:
        """Dictionary-encode the words, returning the distinct words and each text's indices into them."""
        encoded = self.spellings.to_binary().dictionary_encode()
        return encoded.dictionary, Ragged(encoded.indices.to_numpy(), self.offsets)

    def hashed(self) -> Ragged:
        """Return the 64-bit word hashes of each text. Every byte of a word contributes to its hash."""
        data, byte_offsets = self.spellings
        chunk_counts = (self.spellings.lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
            byte_offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts
        )
        remaining = (np.repeat(byte_offsets[1:], chunk_counts) - positions).view(
            np.uint64
        )
        chunks = uint64_windows(data)[positions] << 64 - 8 * np.minimum(remaining, 8)
        return Ragged(
            np.add.reduceat(
                mix64(mix64(chunks) + remaining * _HASH_MULTIPLIER), chunk_offsets[:-1]
            ),
            self.offsets,
        )

    def shingles(self, width: int) -> Ragged:
        """Return 64-bit hashes of each text's ``width``-word shingles.

        A text with at least one word but fewer than ``width`` yields a single shingle.
        """
        word_hashes = self.hashed()
        starts = word_hashes.offsets[:-1] + (width - 1) * np.arange(
            len(word_hashes.lengths)
        )
        padded = np.zeros(
            len(word_hashes.values) + (width - 1) * len(word_hashes.offsets), np.uint64
        )
        padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
        shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += padded[shift : shift + len(shingle_hashes)]
        counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
        return Ragged(
            mix64(shingle_hashes[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )
