"""Detect documents that contain a verbatim, lightly edited or partial copy of a benchmark item.

Item-sized windows slide over each document one word at a time, and matches are decided by the exact
weighted similarity between item and window shingles. An upper bound prunes nearly all windows with no
false negatives. In the remaining documents, a multi-index over SimHash fingerprints finds
near-duplicates, which are verified first, followed by every window whose upper bound shows that it
could score as well. An additional passage-sized window detects documents that quote only part of
an item.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from segmill.llm.arrays import (
    Ragged,
    split_by_size,
    concat_ranges,
    run_starts,
    gather_slices,
)
from segmill.llm.corpus import prepare_documents, filter_ids, deduplicate_by_key
from segmill.llm.item_statistics import (
    ShingleWeights,
    find_common_passages,
    hash_passages,
    hash_shingles,
)
from segmill.llm.overlaps import OverlapIndex
from segmill.llm.simhash import HammingIndex, fingerprint, window_fingerprints
from segmill.llm.tasks import iter_text_blocks
from segmill.runtime import create_local_df
from segmill.sources.scratch import materialize

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, similarity double"

# Estimated index memory per item and per character of item text.
_ITEM_BYTES = 4096
_CHARACTER_BYTES = 8

_SHINGLES_PER_BATCH = 2**19

_NO_ALIGNMENTS = np.zeros((0, 3), np.int64)


@dataclass(frozen=True)
class MatchSettings:
    """Matching options. Text is compared in shingles of ``shingle_words`` words, ignoring case and punctuation.

    Every item with a window scoring at least ``least_similarity`` is found. Windows within a Hamming distance of
    ``radius`` (out of 64 bits) are verified first to prune weaker candidates; the radius does not affect the result.

    Items of similar length share a window size: their length rounded down to ``size_bits`` significant bits.
    This keeps the number of sizes logarithmic. Each item is indexed by its first and last window of that
    size, so a verbatim copy is always at distance 0. Verification uses the item's full length.

    If ``passage_words`` is set, a document also matches when it quotes that many consecutive words of an item,
    regardless of similarity. Boilerplate, such as an instruction, is excluded: text shorter than two passages
    that occurs in more than ``passage_holders`` items, counting exact and near-duplicates once. If such
    common text makes up at least half of an item, all of that item's passages count.

    Each index is limited to roughly ``index_bytes``; larger benchmarks take multiple passes, with the same
    result. All passes share one benchmark-wide table, which uses 16 bytes per shingle found in multiple items.
    """

    shingle_words: int = 2
    radius: int = 11
    least_similarity: float = 0.6
    size_bits: int = 3
    passage_words: int | None = None
    passage_holders: int = 3
    index_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < self.shingle_words:
            raise ValueError("a passage must have at least as many words as a shingle")

    @property
    def passage_size(self) -> int | None:
        """The number of shingles in a passage."""
        return self.passage_words and self.passage_words - self.shingle_words + 1


def find_benchmark_items(
    df: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best window's 0-based ``first_word`` and ``similarity`` per matching ``doc_id`` and ``item_id``.

    Similarity is the weighted Jaccard index of the two shingle multisets, with shingles weighted by inverse
    item frequency. Ties go to the earliest window. In both inputs, texts that are null or have no words
    match nothing, rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. An empty input yields no rows. Matching does not shuffle the text.
    """
    spark = df.sparkSession
    docs = prepare_documents(df).withColumn("text", make_valid_utf8("text"))
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id",
        "make_valid_utf8(ifnull(text, '')) AS text",
    )
    items = deduplicate_by_key(items, "item_id")
    weights = ShingleWeights.of(items, settings.shingle_words)
    common = np.zeros(0, np.uint64)
    if settings.passage_words:
        common = find_common_passages(
            items,
            settings.shingle_words,
            settings.passage_size,
            settings.passage_holders,
        )
    broadcast_stats = spark.sparkContext.broadcast((weights, common))

    def match_item_batch(item_batch: list[tuple[int, str]]) -> DataFrame:
        broadcast_items = spark.sparkContext.broadcast({"items": item_batch})

        def match_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Python workers cache broadcast values across tasks, so each worker builds the index only once.
            if "index" not in (cache := broadcast_items.value):
                cache["index"] = _ItemIndex(
                    cache["items"], *broadcast_stats.value, settings
                )
            return map(cache["index"].matches, iter_text_blocks(batches))

        return docs.mapInArrow(match_items, _MATCHES_SCHEMA)

    match_dfs = map(match_item_batch, _batch_items(items, settings.index_bytes))
    return reduce(
        lambda acc, match_df: acc.union(match_df),
        match_dfs,
        create_local_df(spark, [], _MATCHES_SCHEMA),
    )


def drop_contaminated(
    df: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Deduplicate by ``doc_id`` and drop documents matched by :func:`find_benchmark_items`, keeping all columns."""
    contaminated_ids = (
        find_benchmark_items(df, benchmark, settings).select("doc_id").distinct()
    )
    return filter_ids(
        deduplicate_by_key(df), materialize(contaminated_ids, "contaminated"), "anti"
    )


def _batch_items(items: DataFrame, index_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """Yield batches of items in id order, ending each once its estimated index size reaches ``index_bytes``."""
    batch, batch_bytes = [], 0
    for item_id, text in items.orderBy("item_id").toLocalIterator(
        prefetchPartitions=True
    ):
        batch.append((item_id, text))
        batch_bytes += _ITEM_BYTES + _CHARACTER_BYTES * len(text)
        if batch_bytes >= index_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


class _ItemIndex:
    """Shingles for a batch of items, with a Hamming index of their first and last windows per window size."""

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        weights: ShingleWeights,
        common: np.ndarray,
        settings: MatchSettings,
    ):
        self._settings = settings
        self._ids = np.array([item_id for item_id, _ in items])
        self._items = self._shingles(pa.array([text for _, text in items]))
        self._weights = weights.weigh
        windows: dict[int, list[tuple[int, int]]] = {}
        for item, length in enumerate(self._items.lengths.tolist()):
            dropped_bits = max(0, length.bit_length() - settings.size_bits)
            if size := length >> dropped_bits << dropped_bits:
                windows.setdefault(size, []).extend(
                    (item, offset) for offset in {0, length - size}
                )
        self._windows = {size: np.array(entries) for size, entries in windows.items()}
        self._indexes = {
            size: HammingIndex(
                np.array(
                    [
                        fingerprint(self._items.at(item)[offset : offset + size])
                        for item, offset in entries
                    ]
                ),
                settings.radius,
            )
            for size, entries in windows.items()
        }
        self._overlaps = OverlapIndex(
            self._items, self._weights, settings.least_similarity
        )
        self._passages = (
            _PassageIndex(self._items, common, settings)
            if settings.passage_words
            else None
        )

    def matches(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best window per (text, item) pair that meets the similarity threshold or quotes a passage."""
        texts = self._shingles(block["text"])
        verified = [self._verified(texts, self._quoted(texts)), *self._similar(texts)]
        alignments, similarities = map(np.concatenate, zip(*verified))
        text_idx, items, starts = alignments.T
        order = np.lexsort((starts, -similarities, items, text_idx))
        best = order[run_starts(text_idx[order], items[order])]
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(text_idx[best]),
                "item_id": self._ids[items[best]],
                "first_word": np.maximum(
                    starts[best] - texts.offsets[text_idx[best]], 0
                ),
                "similarity": similarities[best],
            }
        )

    def _shingles(self, texts: pa.Array) -> Ragged:
        return hash_shingles(texts, self._settings.shingle_words)

    def _quoted(self, texts: Ragged) -> np.ndarray:
        """Return alignments (see :func:`_find_alignments`) for windows that quote a passage."""
        alignments = [_NO_ALIGNMENTS]
        if self._passages:
            for _, offset, fingerprints in window_fingerprints(
                texts.values, [self._settings.passage_size]
            ):
                alignments.extend(self._passages.quoted_in(texts, offset, fingerprints))
        return np.vstack(alignments)

    def _similar(self, texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield alignments that meet the threshold, with their similarities. Includes the best for each pair."""
        for candidates, upper_bounds in self._overlaps.search(texts):
            if not len(candidates):
                continue
            pairs, pair_idx = np.unique(self._pairs(candidates), return_inverse=True)
            simhash_hits = self._near(texts, np.unique(candidates[:, 0]))
            simhash_hits, hit_scores = self._verified(
                texts, simhash_hits[np.isin(self._pairs(simhash_hits), pairs)]
            )
            best_scores = np.zeros(len(pairs))
            np.maximum.at(
                best_scores,
                np.searchsorted(pairs, self._pairs(simhash_hits)),
                hit_scores,
            )
            alignments, similarities = self._verified(
                texts, candidates[upper_bounds >= best_scores[pair_idx]]
            )
            is_match = similarities >= self._settings.least_similarity
            yield alignments[is_match], similarities[is_match]

    def _pairs(self, alignments: np.ndarray) -> np.ndarray:
        return alignments[:, 0] * len(self._ids) + alignments[:, 1]

    def _near(self, texts: Ragged, text_idx: np.ndarray) -> np.ndarray:
        """Return alignments for windows of the selected texts that are within the Hamming radius of an item."""
        subset = texts.take(text_idx)
        alignments = list(self._short_candidates(subset))
        for size, offset, fingerprints in window_fingerprints(
            subset.values, list(self._indexes)
        ):
            probes, entries = self._indexes[size].search(fingerprints)
            alignments.append(
                _find_alignments(
                    subset, offset + probes, size, *self._windows[size][entries].T
                )
            )
        rows, items, starts = np.vstack(alignments).T
        return np.column_stack(
            [
                text_idx[rows],
                items,
                starts - subset.offsets[rows] + texts.offsets[text_idx[rows]],
            ]
        )

    def _short_candidates(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield candidate alignments for texts shorter than a window, using the fingerprint of the whole text."""
        short_idx = np.flatnonzero(
            (texts.lengths > 0) & (texts.lengths < max(self._indexes))
        )
        fingerprints = np.array(
            [fingerprint(texts.at(i)) for i in short_idx], np.uint64
        )
        for size, index in self._indexes.items():
            probes, entries = index.search(fingerprints)
            text_idx = short_idx[probes]
            items = self._windows[size][entries, 0]
            yield np.column_stack([text_idx, items, texts.offsets[text_idx]])[
                texts.lengths[text_idx] < size
            ]

    def _verified(
        self, texts: Ragged, alignments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct alignments and their exact similarities."""
        distinct = np.unique(alignments, axis=0)
        batches = split_by_size(
            self._items.lengths[distinct[:, 1]], _SHINGLES_PER_BATCH
        )
        return distinct, np.concatenate(
            [self._similarities(texts, *distinct[batch].T) for batch in batches]
        )

    def _similarities(
        self, texts: Ragged, text_idx: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        targets = self._items.take(items)
        ends = np.minimum(starts + targets.lengths, texts.offsets[text_idx + 1])
        windows = gather_slices(
            texts.values, np.maximum(starts, texts.offsets[text_idx]), ends
        )
        pairs = np.append(targets.owners, windows.owners)
        shingles = np.append(targets.values, windows.values)
        order = np.lexsort((shingles, pairs))
        group_starts = run_starts(pairs[order], shingles[order])
        item_counts = np.add.reduceat(order < len(targets.values), group_starts)
        window_counts = np.diff(group_starts, append=len(order)) - item_counts
        pairs = pairs[order[group_starts]]
        weights = self._weights(shingles[order[group_starts]])
        intersection = np.bincount(
            pairs, weights * np.minimum(item_counts, window_counts)
        )
        return intersection / np.bincount(
            pairs, weights * np.maximum(item_counts, window_counts)
        )


class _PassageIndex:
    """A Hamming index of distinct passages, with their first position in each item that contains them."""

    def __init__(self, items: Ragged, common: np.ndarray, settings: MatchSettings):
        self._items = items
        self._size = settings.passage_size
        passages = hash_passages(items, self._size)
        starts = concat_ranges(items.offsets[:-1], passages.lengths)
        hashes = passages.values
        common_idx = np.flatnonzero(np.isin(hashes, common))
        eligible = np.delete(
            np.arange(len(starts)),
            common_idx[_is_boilerplate(items, starts[common_idx], settings)],
        )
        order = eligible[np.argsort(hashes[eligible], kind="stable")]
        postings = order[run_starts(hashes[order], passages.owners[order])]
        posting_offsets = run_starts(hashes[postings])
        self._places = Ragged(
            starts[postings], np.append(posting_offsets, len(postings))
        )
        self._starts = starts[postings[posting_offsets]]
        batches = [
            fingerprints
            for _, _, fingerprints in window_fingerprints(items.values, [self._size])
        ]
        self._index = HammingIndex(
            np.concatenate([np.zeros(0, np.uint64), *batches])[self._starts], radius=0
        )

    def quoted_in(
        self, texts: Ragged, offset: int, fingerprints: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield alignments for windows that exactly match a passage. ``fingerprints`` starts at shingle ``offset``."""
        probes, entries = self._index.search(fingerprints)
        starts = offset + probes
        sources = self._starts[entries]
        shifts = np.arange(self._size)
        equal = (
            texts.values[starts[:, None] + shifts]
            == self._items.values[sources[:, None] + shifts]
        ).all(axis=1)
        starts = starts[equal]
        entries = entries[equal]
        posting_offsets = self._places.offsets
        for batch in split_by_size(
            posting_offsets[entries + 1] - posting_offsets[entries], _SHINGLES_PER_BATCH
        ):
            postings = self._places.take(entries[batch])
            items = np.searchsorted(self._items.offsets, postings.values, "right") - 1
            offsets = postings.values - self._items.offsets[items]
            yield np.unique(
                _find_alignments(
                    texts, starts[batch][postings.owners], self._size, items, offsets
                ),
                axis=0,
            )


def _is_boilerplate(
    items: Ragged, starts: np.ndarray, settings: MatchSettings
) -> np.ndarray:
    """Flag the common passages at ``starts`` that belong to a short phrase in a mostly unique item."""
    item_idx = items.owners[starts]
    phrase_starts = run_starts(
        item_idx, np.cumsum(np.diff(starts, prepend=0) > settings.passage_words)
    )
    counts = np.diff(phrase_starts, append=len(starts))
    phrase_words = (
        starts[phrase_starts + counts - 1]
        - starts[phrase_starts]
        + settings.passage_words
    )
    item_words = items.lengths + settings.shingle_words - 1
    is_mostly_unique = (
        2 * np.bincount(item_idx[phrase_starts], phrase_words, len(item_words))
        < item_words
    )
    return (
        np.repeat(phrase_words < 2 * settings.passage_words, counts)
        & is_mostly_unique[item_idx]
    )


def _find_alignments(
    texts: Ragged, starts: np.ndarray, size: int, items: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return (text index, item index, implied start shingle) rows, skipping windows that cross a text boundary."""
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    return np.column_stack([text_idx, items, starts - offsets])[
        starts + size <= texts.offsets[text_idx + 1]
    ]
