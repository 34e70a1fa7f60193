"""Test histogram-based packing against piece-by-piece bin packing, and check that token IDs round-trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.llm import queries
from segmill.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from tests.llm.support import (
    make_corpus,
    load_document_texts,
    make_edge_case_corpus,
    generate_text,
)


def reference_bin_sizes(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(candidate_lengths[-1])
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            piece_lengths
            for piece_lengths in bins
            if sum(piece_lengths) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def validate_and_get_sequence_sizes(pieces, capacity):
    """Assert that sequences have no gaps or overlaps and fit within capacity, then return their sorted sizes."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    assert all(sum(piece_lengths) <= capacity for piece_lengths in sequences.values())
    return sorted(map(sum, sequences.values()))


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_plan_matches_reference_pairing_and_best_fit_packing(case):
    capacity, lengths = case
    placements = {
        rank
        + i: (
            sequence_id + i // pieces_per_sequence,
            offset + i % pieces_per_sequence * length,
            length,
        )
        for length, rank, num_pieces, sequence_id, pieces_per_sequence, offset in plan_packing(
            Counter(lengths), capacity
        )
        for i in range(num_pieces)
    }
    assert [placements[rank][2] for rank in range(len(lengths))] == sorted(
        lengths, reverse=True
    )
    assert validate_and_get_sequence_sizes(
        placements.values(), capacity
    ) == reference_bin_sizes(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(10**9, size=2048).tolist()
    assert len(plan_packing(dict(enumerate(counts, 1)), 2048)) < 11 * 2048


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_file, ids_of, many_partitions
):
    docs_df, texts = make_edge_case_corpus(
        spark,
        [generate_text(seed, seed % 40) for seed in range(100)] + ["a " * 63] * 50,
    )
    pieces_df = split_into_pieces(docs_df, tokenizer_file, end_id=0, capacity=64)
    packed_df = pack_pieces(
        pieces_df.selectExpr(
            "*", "7 AS placed", "7 AS part", "7 AS piece_rank", "7 AS offset"
        ),
        64,
    )
    sizes = validate_and_get_sequence_sizes(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )
    assert len(sizes) <= sum(sizes) / 64 + 2
    assert packed_df.select("placed", "part", "piece_rank").distinct().collect() == [
        (7, 7, 7)
    ]
    ids_by_piece = {}
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        ids_by_piece |= {
            (entry.doc_id, entry.piece): ids[entry.offset : entry.offset + entry.length]
            for entry in sequence.pieces
        }
    ids_by_doc = {doc_id: [*ids_of(text), 0] for doc_id, text in texts.items()}
    assert ids_by_piece == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 64)
    }


def test_packing_handles_empty_corpus_and_rejects_oversized_pieces(
    spark, tokenizer_file
):
    assert (
        pack_pieces(
            split_into_pieces(make_corpus(spark, []), tokenizer_file, 0, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(
            split_into_pieces(make_corpus(spark, ["a b c d e"]), tokenizer_file, 0, 8),
            4,
        )


def test_query_packs_all_documents_with_high_utilization(spark, tables, ids_of):
    packed_df = queries.packed_documents(spark, tables)
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in load_document_texts(tables).items()
    }
    assert sorted(packed_df.drop("sequence_id", "offset").collect()) == [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in sorted(ids_by_doc.items())
        for start in range(0, len(ids), 2048)
    ]
    sizes = validate_and_get_sequence_sizes(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert len(sizes) <= 1.005 * sum(sizes) / 2048 + 1
