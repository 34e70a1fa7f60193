"""Learn word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per text.

Each word has two sparse random index vectors, one for left context and one for right. A word's
context vector is the sum of the index vectors of all its neighbours in the corpus. Context vectors
are accumulated in a fixed-size table, keyed both by word hash and by word shape, so that rare and
out-of-vocabulary words also get a meaningful vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmill.functions.vectors import to_list_array
from segmill.llm.arrays import Ragged, mix64, run_starts
from segmill.llm.corpus import prepare_documents
from segmill.llm.tasks import iter_text_blocks, iter_text_slices
from segmill.llm.words import PRESERVE_CASE, Words

DIMENSIONS = 64

# Pooled features: mean word vector, mean cosine similarity of adjacent words, norm of the mean vector, log word count.
POOLED_SIZE = DIMENSIONS + 3

_WORD_ROWS = 2**15
_SHAPE_ROWS = 2**12
_ROWS = _WORD_ROWS + _SHAPE_ROWS
_INDEX_ENTRIES = 4
_MAX_SHAPE_LENGTH = 8
_POOLING_BATCH_WORDS = 2**12

# A word's shape is its length and the classes of its first and last bytes. Each punctuation mark is its own class.
_CHAR_CLASS_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_CLASS_TABLE[ord("0") : ord("9") + 1] = ord("0")
_CHAR_CLASS_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASS_TABLE[ord("a") : ord("z") + 1] = _CHAR_CLASS_TABLE[128:] = ord("a")


def learn_word_vectors(df: DataFrame) -> np.ndarray:
    """Build the embedding table from all words in a corpus. Each task emits one table of integer partial sums."""
    partial_sums_df = prepare_documents(df).mapInArrow(
        _compute_context_sums, "row bigint, sums array<int>"
    )
    sum_exprs = (expr(f"sum(sums[{dim}]) AS sum_{dim}") for dim in range(DIMENSIONS))
    active_rows, *sums = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("row").agg(*sum_exprs).toArrow().columns
    )
    embeddings = np.zeros((_ROWS, DIMENSIONS), np.float32)
    if len(active_rows):
        contexts = np.column_stack(sums).astype(np.float32)
        embeddings[active_rows] = _l2_normalize(contexts) - _l2_normalize(
            contexts.sum(axis=0, keepdims=True)
        )
    return embeddings


def pool_word_vectors(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return ``POOLED_SIZE`` features per text, or zeros if it has no words. The input must not contain nulls."""
    sums = np.zeros((len(texts), DIMENSIONS + 1))
    counts = np.zeros(len(texts))
    for chunk in iter_text_slices(texts):
        hashes, word_rows, shape_rows = _look_up_words(texts[chunk])
        text_indices, counts[chunk] = hashes.owners + chunk.start, hashes.lengths
        for batch_start in range(0, len(text_indices), _POOLING_BATCH_WORDS):
            batch = slice(batch_start, batch_start + _POOLING_BATCH_WORDS + 1)
            vectors = embeddings.take(word_rows[batch], 0) + embeddings.take(
                shape_rows[batch], 0
            )
            batch_text_indices = text_indices[batch]
            unit_vectors = _l2_normalize(vectors)
            cosines = np.einsum("ij,ij->i", unit_vectors[1:], unit_vectors[:-1]) * (
                batch_text_indices[1:] == batch_text_indices[:-1]
            )
            np.add.at(
                sums[:, DIMENSIONS], batch_text_indices[1:], cosines.astype(float)
            )
            starts = run_starts(batch_text_indices[:_POOLING_BATCH_WORDS])
            for text_index, text_vectors in zip(
                batch_text_indices[starts],
                np.split(vectors[:_POOLING_BATCH_WORDS], starts[1:]),
            ):
                sums[text_index, :DIMENSIONS] += text_vectors.sum(axis=0, dtype=float)
    means = sums / np.maximum(counts, 1)[:, None]
    return np.column_stack(
        [means, np.linalg.norm(means[:, :DIMENSIONS], axis=1), np.log1p(counts)]
    )


def _look_up_words(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each word's hash, along with its word row and shape row in the embedding table."""
    words = Words.of(texts, PRESERVE_CASE)
    hashes, (data, offsets) = words.hashed(), words.spellings
    lengths = np.minimum(words.spellings.lengths, _MAX_SHAPE_LENGTH).view(np.uint64)
    shapes = mix64(
        _CHAR_CLASS_TABLE[data[offsets[:-1]]] << 16
        | _CHAR_CLASS_TABLE[data[offsets[1:] - 1]] << 8
        | lengths
    )
    word_rows = mix64(hashes.values) % _WORD_ROWS
    shape_rows = _WORD_ROWS + shapes % _SHAPE_ROWS
    return hashes, word_rows.view(np.int64), shape_rows.view(np.int64)


def _compute_context_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate the context vectors of one partition.

    Each byte of a word's hash encodes one index vector entry: a dimension, with the sign in the top bit.
    """
    sums = np.zeros(_ROWS * DIMENSIONS, np.int32)
    for block in iter_text_blocks(batches):
        hashes, word_rows, shape_rows = _look_up_words(block["text"])
        entries = hashes.values.view(np.uint8).reshape(-1, 2, _INDEX_ENTRIES)
        bigram_starts = np.flatnonzero(np.diff(hashes.owners) == 0)
        for side, (targets, neighbours) in enumerate(
            [(bigram_starts, bigram_starts + 1), (bigram_starts + 1, bigram_starts)]
        ):
            context_entries = entries[:, side].take(neighbours, axis=0)
            dimensions = (context_entries % DIMENSIONS).ravel()
            signs = 1 - 2 * (context_entries >> 7).ravel().astype(np.int32)
            for rows in (word_rows, shape_rows):
                np.add.at(
                    sums,
                    np.repeat(rows[targets] * DIMENSIONS, _INDEX_ENTRIES) + dimensions,
                    signs,
                )
    sums = sums.reshape(_ROWS, DIMENSIONS)
    active_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": active_rows, "sums": to_list_array(sums[active_rows])}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )
