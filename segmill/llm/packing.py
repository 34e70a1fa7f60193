"""Bin-pack documents into training sequences: pair up the large pieces, then fill the gaps with small ones.

Pieces of equal length are interchangeable, so the packing of the whole corpus is planned from a
histogram of piece lengths, whose size depends only on the capacity. Each piece is then assigned a
position from its global rank. The result does not depend on partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from segmill.functions import sql
from segmill.llm.arrays import Ragged, concat_ranges
from segmill.llm.corpus import prepare_documents, add_running_total
from segmill.llm.tasks import iter_text_blocks
from segmill.llm.tokens import TOKEN_BLOCK_BYTES, broadcast_encoder
from segmill.runtime import create_local_df
from segmill.sources.scratch import materialize, working_tables


class Placement(NamedTuple):
    """An assignment of ``pieces`` pieces of one ``length``, starting at ``first_rank``, to consecutive sequences.

    Starting at ``first_sequence``, every sequence receives ``each`` pieces, the first at ``offset``.
    Ranks are global across the corpus, in descending order of length.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def split_into_pieces(
    df: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize a corpus, splitting only documents over ``capacity`` tokens into full pieces and a remainder.

    Returns ``doc_id``, a zero-based ``piece``, its ``start`` in the document, its ``length`` and its ``ids``
    as little-endian 32-bit integers. A null or empty text becomes one piece with only the ``end_id``. Rows
    with a null id are dropped, document ids are deduplicated, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    get_encoder = broadcast_encoder(df.sparkSession, tokenizer_file, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
            token_ids = get_encoder().encode(block["text"])
            piece_counts = -(-token_ids.lengths // capacity)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            starts = (
                np.repeat(token_ids.offsets[:-1], piece_counts)
                + capacity * piece_indices
            )
            pieces = Ragged(
                token_ids.values.astype("<u4"), np.append(starts, len(token_ids.values))
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": capacity * piece_indices,
                    "length": pieces.lengths,
                    "ids": pieces.to_binary(),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_documents(df).mapInArrow(encode_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row with ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and each sequence is filled contiguously from offset 0. Pieces of equal length
    are placed in id order. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Empty input returns no rows; a length outside 1 to ``capacity`` raises ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rank_col, tmp_col = sql.make_unique_names(["piece_rank", "placed"], pieces.columns)
    with working_tables(spark, "pieces") as store:
        stored = store(pieces)
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(stored.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]:,} pieces have no length from 1 to {capacity:,}"
            )
        order_by = [desc("length"), "doc_id", "piece"]
        ranked = add_running_total(
            stored.withColumn(tmp_col, lit(1)),
            order_by,
            tmp_col,
            rank_col,
            partial(materialize, purpose="ranked-pieces"),
        )
    schema = ", ".join(f"`{name}` bigint" for name in Placement._fields)
    plan = create_local_df(spark, plan_packing(histogram, capacity), schema).select(
        struct("*").alias(tmp_col)
    )
    relative_rank = f"({rank_col} - {tmp_col}.first_rank)"
    join_condition = expr(
        f"length = {tmp_col}.length AND {relative_rank} BETWEEN 0 AND {tmp_col}.pieces - 1"
    )
    return (
        ranked.drop(tmp_col)
        .join(broadcast(plan), join_condition)
        .selectExpr(
            *map(sql.quoted, pieces.columns),
            f"{tmp_col}.first_sequence + {relative_rank} DIV {tmp_col}.each AS sequence_id",
            f"{tmp_col}.offset + {relative_rank} % {tmp_col}.each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, its ``ids`` and its ordered ``pieces`` (for attention masks)."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a packing from piece counts by length. Returns at most about capacity * log(capacity) placements.

    A sequence holds at most two pieces longer than a third of the capacity. The longest of those is
    paired with the longest other one that fits with it, until none remain. The smaller pieces are
    then packed by best-fit decreasing.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if plan.left[longest] > 1 else large_lengths[:-1]
        pair = [
            longest,
            *candidates[: bisect_right(candidates, capacity - longest)][-1:],
        ]
        plan.open(pair, min(plan.left[length] // pair.count(length) for length in pair))
        for length in set(pair):
            if not plan.left[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(histogram, reverse=True):
        while plan.left[length]:
            plan.fit_best(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Sequences with the same layout are stored as runs of (gap, first sequence, count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._sequences = 0
        self._next_rank, rank = {}, 0
        for length in sorted(histogram, reverse=True):
            self._next_rank[length] = rank
            rank += histogram[length]

    def open(self, lengths: list[int], count: int) -> None:
        """Open ``count`` new sequences, each with one piece of every given length."""
        gap = self._capacity
        for length in lengths:
            gap = self._place(length, 1, gap, self._sequences, count)
        insort(self._runs, (gap, self._sequences, count))
        self._sequences += count

    def fit_best(self, length: int) -> None:
        """Place pieces of this length in the smallest gaps that fit one, opening new sequences if there are none."""
        run_idx = bisect_left(self._runs, (length,))
        if run_idx == len(self._runs):
            self.open([], -(-self.left[length] // (self._capacity // length)))
        gap, first_seq, count = self._runs.pop(run_idx)
        per_seq = min(gap // length, self.left[length])
        n_filled = min(count, self.left[length] // per_seq)
        insort(
            self._runs,
            (
                self._place(length, per_seq, gap, first_seq, n_filled),
                first_seq,
                n_filled,
            ),
        )
        if n_filled < count:
            insort(self._runs, (gap, first_seq + n_filled, count - n_filled))

    def _place(
        self, length: int, per_seq: int, gap: int, first_seq: int, count: int
    ) -> int:
        n_pieces = per_seq * count
        self.placements.append(
            Placement(
                length,
                self._next_rank[length],
                n_pieces,
                first_seq,
                per_seq,
                self._capacity - gap,
            )
        )
        self._next_rank[length] += n_pieces
        self.left[length] -= n_pieces
        return gap - per_seq * length
