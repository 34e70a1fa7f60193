"""Shingle and passage frequencies across all benchmark items, computed with Spark."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode

from segmill.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from segmill.llm.tasks import iter_text_blocks
from segmill.llm.words import LETTERS_AND_DIGITS, Words
from segmill.sources.scratch import working_tables


class ShingleWeights(NamedTuple):
    """The number of ``items``, the sorted shingles that occur in multiple items, and their item frequencies."""

    items: int
    shared: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, items_df: DataFrame, shingle_words: int) -> "ShingleWeights":
        """Compute shingle frequencies from a DataFrame with one ``text`` per item."""

        def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                shingles = hash_shingles(block["text"], shingle_words).sets()
                yield pa.record_batch({"shingle": shingles.values.view(np.int64)})

        counts_df = (
            items_df.mapInArrow(hash_items, "shingle bigint").groupBy("shingle").count()
        )
        table = counts_df.filter(col("count") > 1).toArrow()
        shared = table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shared)
        return cls(items_df.count(), shared[order], table["count"].to_numpy()[order])

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's inverse item frequency (IDF). Unseen shingles get a frequency of 1."""
        frequencies = np.ones(len(shingles))
        if len(self.shared):
            indices = np.minimum(
                np.searchsorted(self.shared, shingles), len(self.shared) - 1
            )
            frequencies = np.where(
                self.shared[indices] == shingles, self.holders[indices], 1
            )
        return np.log1p(self.items / frequencies)


def hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Hash the shingles of each text, ignoring case and punctuation."""
    return Words.of(pc.utf8_lower(texts), LETTERS_AND_DIGITS).shingles(shingle_words)


def hash_passages(shingles: Ragged, size: int) -> Ragged:
    """Hash every window of ``size`` consecutive shingles in each text."""
    counts = np.maximum(shingles.lengths - size + 1, 0)
    starts = concat_ranges(shingles.offsets[:-1], counts)
    hashes = reduce(
        lambda acc, shift: mix64(acc + shingles.values[starts + shift]), range(size), 0
    )
    return Ragged(hashes, lengths_to_offsets(counts))


def find_common_passages(
    items_df: DataFrame, shingle_words: int, size: int, max_frequency: int
) -> np.ndarray:
    """Return the hashes of ``size``-shingle passages that occur in more than ``max_frequency`` unrelated items.

    Items that share at least half of their shingles are near-duplicates and count once. For each passage,
    every iteration removes the lowest-id item and its near-duplicates, avoiding an all-pairs comparison.
    """

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = hash_shingles(block["text"], shingle_words)
            hash_sets = {
                "shingles": _to_hash_sets(shingles),
                "passages": _to_hash_sets(hash_passages(shingles, size)),
            }
            yield pa.record_batch({"item_id": block["item_id"], **hash_sets})

    with working_tables(items_df.sparkSession, "holders") as store:
        hashed_df = store(
            items_df.mapInArrow(
                hash_items,
                "item_id bigint, shingles array<bigint>, passages array<bigint>",
            )
        )
        postings_df = hashed_df.select("item_id", explode("passages").alias("passage"))
        for threshold in range(max_frequency, 0, -1):
            counts_df = postings_df.groupBy("passage").agg(
                F.min("item_id").alias("leader"), count("*").alias("holders")
            )
            frequent_df = store(counts_df.filter(col("holders") > threshold))
            if frequent_df.isEmpty():
                return np.zeros(0, np.uint64)
            postings_df = postings_df.join(frequent_df, "passage")
            unrelated_df = (
                postings_df.groupBy("item_id", "leader")
                .agg(collect_list("passage").alias("passages"))
                .join(hashed_df.selectExpr("item_id", "shingles AS ours"), "item_id")
                .join(
                    hashed_df.selectExpr("item_id AS leader", "shingles AS theirs"),
                    "leader",
                )
                .filter(
                    "2 * size(array_intersect(ours, theirs)) < greatest(size(ours), size(theirs))"
                )
            )
            postings_df = store(
                unrelated_df.select("item_id", explode("passages").alias("passage"))
            )
        return (
            postings_df.select("passage")
            .distinct()
            .toArrow()["passage"]
            .to_numpy()
            .view(np.uint64)
        )


def _to_hash_sets(hashes: Ragged) -> pa.Array:
    return Ragged(hashes.values.view(np.int64), hashes.offsets).sets().to_lists()
