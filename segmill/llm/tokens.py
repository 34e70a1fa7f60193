"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from segmill.llm.arrays import Ragged, mix64, lengths_to_offsets, gather_slices
from segmill.llm.tasks import cache_per_worker
from segmill.llm.words import PRESERVE_CASE, Words

TOKEN_BLOCK_BYTES = 2**20

# The cache holds one word per slot. A word must be shorter than a key and within the id limit to be cached.
_SLOTS = 2**21
_KEY_BYTES = 24
_MAX_CACHED_IDS = 8

_WORDS_PER_CALL = 64
_WORD_END = -1
_SEPARATOR = b" ^ "

_PUNCTUATION = ".,;:!?#$%&*"
_SMALL, _CAPITAL, _MARK, _SPACE, _OTHER = range(5)
_CHAR_CLASS_MEMBERS = {
    _SMALL: ascii_lowercase,
    _CAPITAL: ascii_uppercase,
    _MARK: _PUNCTUATION,
    _SPACE: " \n",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            kind
            for kind in _CHAR_CLASS_MEMBERS
            if chr(byte) in _CHAR_CLASS_MEMBERS[kind]
        ),
        _OTHER,
    )
    for byte in range(256)
)
_PROBE_TEXT = f"one Two,  three.\n\nFour's\t{'a'.join(_PUNCTUATION)} B{_PUNCTUATION}\r\n 78 é... \x0b\x0c9,\n"


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], "TokenEncoder"]:
    """Return an encoder getter for use in tasks. The file is broadcast, so executors need no local copy."""
    return cache_per_worker(
        spark, TokenEncoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


class TokenEncoder:
    """Encodes texts without added special tokens, truncation or padding, and appends ``end_id`` to each.

    A tokenizer that ignores case and whitespace and splits on punctuation encodes each word
    independently of its context. If a probe text confirms this, token ids are cached per word and
    the tokenizer runs only on cache misses.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memory = _WordCache(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._divider = self._ids(_SEPARATOR)
        self.by_words = len(self._divider) == 1 and np.array_equal(
            self._encode_words(pa.array([_PROBE_TEXT])).values,
            self._ids(_PROBE_TEXT.encode()),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the 32-bit token ids of each text. The input must not contain nulls."""
        ids, offsets = (
            self._encode_words(texts) if self.by_words else self._encode_singly(texts)
        )
        return Ragged(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _encode_words(self, texts: pa.Array) -> Ragged:
        words, word_indices = Words.of(
            _normalize_texts(texts), PRESERVE_CASE
        ).numbered()
        tokens = self._memory.ids_of(words, self._encode_together).take(
            word_indices.values
        )
        return Ragged(tokens.values, tokens.offsets[word_indices.offsets])

    def _encode_together(self, words: pa.Array) -> Ragged:
        """Encode words in separator-joined batches, at half the cost of one tokenizer call per word.

        A batch falls back to per-word calls if any of its words contains the separator token.
        """
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), _SEPARATOR
        )
        chunks = [np.zeros(0, np.int32)]
        for text, (start, end) in zip(joined.to_pylist(), pairwise(bounds)):
            ids = self._ids(text)
            ids[separator_positions := np.flatnonzero(ids == self._divider[0])] = (
                _WORD_END
            )
            if len(separator_positions) != end - start - 1:
                ids, offsets = self._encode_singly(words[start:end])
                ids = np.insert(ids, offsets[1:-1], _WORD_END)
            chunks.append(np.append(ids, _WORD_END))
        delimited_ids = np.concatenate(chunks)
        word_ends = np.flatnonzero(delimited_ids == _WORD_END)
        return Ragged(
            np.delete(delimited_ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_singly(self, texts: pa.Array) -> Ragged:
        ids = [self._ids(text) for text in texts.cast(pa.binary()).to_pylist()]
        return Ragged(np.concatenate(ids), lengths_to_offsets(list(map(len, ids))))

    def _ids(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, np.int32)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids, keyed by each word's space-padded bytes."""

    def __init__(self, id_dtype: np.dtype):
        self._keys = np.zeros((_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_SLOTS, _MAX_CACHED_IDS), id_dtype)
        self._sizes = np.zeros(_SLOTS, np.uint8)

    def ids_of(self, words: pa.Array, encode: Callable[[pa.Array], Ragged]) -> Ragged:
        """Return token ids for distinct words. Misses go to ``encode`` and, if cacheable, overwrite their slots."""
        word_bytes = Ragged.of_bytes(words)
        keys = word_bytes.padded(_KEY_BYTES, ord(" ")).view(np.uint64)
        fits_key = word_bytes.lengths < _KEY_BYTES
        slots = (
            reduce(lambda acc, x: mix64(acc + x), keys.T, 0) % len(self._keys)
        ).view(np.int64)
        cached_ids = self._ids.take(slots, axis=0)
        sizes = self._sizes[slots].astype(np.int64)
        misses = np.flatnonzero(
            (self._keys.take(slots, axis=0) != keys).any(axis=1) | ~fits_key
        )
        encoded = encode(words.take(misses))
        cacheable = np.flatnonzero(
            fits_key[misses] & (encoded.lengths <= _MAX_CACHED_IDS)
        )
        self._remember(
            slots[misses[cacheable]], keys[misses[cacheable]], encoded.take(cacheable)
        )
        starts = np.arange(0, cached_ids.size, _MAX_CACHED_IDS)
        starts[misses], sizes[misses] = (
            cached_ids.size + encoded.offsets[:-1],
            encoded.lengths,
        )
        return gather_slices(
            np.append(cached_ids, encoded.values).astype(np.int32),
            starts,
            starts + sizes,
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: Ragged) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        self._keys[slots], self._sizes[slots] = (
            keys[first_indices],
            ids.lengths[first_indices],
        )
        self._ids[slots] = ids.padded(_MAX_CACHED_IDS, 0)[first_indices]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the first letter of capitalized words and insert a space before punctuation that follows a letter."""
    data, offsets = Ragged.of_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    data = data.copy()
    data[1:-1][
        (classes[:-2] == _SPACE) & (classes[1:-1] == _CAPITAL) & (classes[2:] == _SMALL)
    ] += ord("a") - ord("A")
    punct_positions = (
        np.flatnonzero((classes[:-1] <= _CAPITAL) & (classes[1:] == _MARK)) + 1
    )
    return Ragged(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    ).to_binary()
