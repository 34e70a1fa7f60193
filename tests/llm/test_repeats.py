"""Test suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmill.llm import queries
from segmill.llm.arrays import Ragged
from segmill.llm.repeats import cut_repeats, find_repeated_words, remove_repeats
from segmill.llm.stretches import Windows
from segmill.llm.suffix_sort import deep_shallow_sort
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    load_document_texts,
    make_edge_case_corpus,
    generate_text,
)

STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"a" * 9, b"ab" * 8]), max_size=7
).map(b"".join)


def brute_force_deduplicate_bytes(texts, size):
    """Yield each document's ID, byte length, maximal removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [hash(data[i : i + size]) for i in range(len(data) - size + 1)]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in window_hashes.values()
        for window_hash in doc_hashes
    )
    for doc_id, data in sorted(encoded.items()):
        is_repeated = np.zeros(len(data), bool)
        for i, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                is_repeated[i : i + size] = True
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            data, np.uint8
        )[~is_repeated].tobytes()


def brute_force_repeated_word_spans(texts, size):
    """Yield each document's ID and the maximal word spans covered by repeated n-grams of ``size`` words."""
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    for doc_id, words in sorted(words_by_id.items()):
        is_repeated = np.zeros(len(words), bool)
        for i, ngram in enumerate(ngrams[doc_id]):
            if counts[ngram] > 1:
                is_repeated[i : i + size] = True
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(zip(bounds[::2], bounds[1::2]))


def make_edge_case_texts(size):
    """Build near duplicates, widely shared passages near the length threshold, in-document repeats and low-entropy texts."""
    rng = random.Random(size)
    base = generate_text("base", size)
    passage = generate_text("passage", size).encode("ascii", "ignore").decode()
    texts = [apply_random_edits(base, seed, seed % 7) for seed in range(25)]
    texts += [
        f"{generate_text(seed, seed)}{passage[: size - 12 + seed % 20]}{generate_text(-seed, seed % 5)}"
        for seed in range(1, 90)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=3 * size)) for _ in range(8)]
    texts += [
        f"{generate_text(1, size)}|{generate_text(2, 9)}|{generate_text(1, size)}",
        "xy" * (size // 2),
        "uv" * (size // 2 + 1),
    ]
    full_text = generate_text("split", 2 * size)
    return [*texts, full_text, full_text[: size // 2], full_text[size // 2 : size + 2]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=25), min_size=1, max_size=3),
    st.sampled_from([0, 7, 20, 500]),
)
def test_sort_orders_each_bucket_and_computes_common_prefix_lengths(
    buckets, shallow_bytes
):
    strings = sum(buckets, [])
    starts = np.cumsum([0, *map(len, buckets)])[:-1]
    order, lcp = deep_shallow_sort(
        Ragged.of_bytes(pa.array(strings, pa.binary())), starts, shallow_bytes
    )
    expected = sum(map(sorted, buckets), [])
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == expected
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])),
    ]


@pytest.mark.parametrize(
    "size, bucket_stretches", [(16, 10**4), (50, 3), (400, 10**4), (400, 2)]
)
def test_deduplication_matches_brute_force_regardless_of_bucket_size(
    spark, size, bucket_stretches
):
    docs_df, texts = make_edge_case_corpus(
        spark,
        [*make_edge_case_texts(size), generate_text("long", 30_000)[50_000:70_000]],
    )
    assert sorted(cut_repeats(docs_df, size, bucket_stretches).collect()) == list(
        brute_force_deduplicate_bytes(texts, size)
    )


def test_deduplication_matches_brute_force_on_periodic_text(spark):
    patterns = ["a", "-=", "0, ", "é", "abcdefg", "<td></td>" * 3 + "<tr>"]
    runs = [
        (pattern * 700)[:size]
        for pattern in patterns
        for size in (49, 50, 51, 52, 99, 100, 101, 180, 700)
    ]
    texts = [
        f"{generate_text(i, i % 9)}{run}{generate_text(-i, i % 4)}"
        for i, run in enumerate(runs)
    ]
    texts += ["q" * 50, "r" * 51, f"head{' ' * 150_000}tail"]
    assert sorted(cut_repeats(make_corpus(spark, texts), 50).collect()) == list(
        brute_force_deduplicate_bytes(dict(enumerate(texts)), 50)
    )


@pytest.mark.parametrize("size, bucket_stretches", [(2, 10**4), (51, 10**4), (51, 2)])
def test_repeated_word_spans_match_brute_force_regardless_of_bucket_size(
    spark, size, bucket_stretches
):
    passage = generate_text("words", size + 2).split()
    near_threshold_texts = [
        f"from{i} {' '.join(passage[: size - 1 + i // 298])} to{i}" for i in range(300)
    ]
    periodic_texts = [
        f"{word}{count} " * count
        for word in ("a", "b c")
        for count in (size - 1, size, size + 1, 9 * size)
    ]
    excerpt = " ".join(generate_text("long", 30_000).split()[8_000:9_000])
    docs_df, texts = make_edge_case_corpus(
        spark,
        [*make_edge_case_texts(400), *near_threshold_texts, *periodic_texts, excerpt],
    )
    expected = [
        (doc_id, *span)
        for doc_id, spans in brute_force_repeated_word_spans(texts, size)
        for span in spans
    ]
    assert (
        sorted(find_repeated_words(docs_df, size, bucket_stretches).collect())
        == expected
    )


def test_padding_yields_at_most_two_rows_per_window_length():
    windows = Windows(400)
    padding = pa.record_batch({"doc_id": [1], "start": [0], "text": [b" " * 40_000]})
    assert windows.stretches(padding, windows.band**2).num_rows <= 200


def test_remove_repeats_keeps_utf8_valid_and_drops_fully_repeated_documents(spark):
    passage = generate_text("shared", 30)
    docs_df, texts = make_edge_case_corpus(
        spark, [f"one à{passage}é one", f"two Š{passage}è two", passage]
    )
    deduplicated_df = remove_repeats(docs_df, least_bytes=100)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (2, 1007)
    } | {0: "one  one", 1: "two  two"}
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == expected


def test_empty_corpus_has_no_repeats(spark):
    assert cut_repeats(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_corpus_without_words_has_no_repeated_word_spans(spark, texts):
    assert find_repeated_words(make_corpus(spark, texts)).collect() == []


def test_query_returns_hash_of_each_deduplicated_document(spark, tables):
    repeated_word_counts = {
        doc_id: sum(end - start for start, end in spans)
        for doc_id, spans in brute_force_repeated_word_spans(
            load_document_texts(tables), 51
        )
    }
    assert sorted(queries.repeated_passages(spark, tables).collect()) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, size, spans, remaining_bytes in brute_force_deduplicate_bytes(
            load_document_texts(tables), 400
        )
    ]


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic passages of 51 and 50 one-letter words, each shared by two documents.
    passage_51, passage_50 = (
        " ".join(random.Random(size).choices("abcdefgh", k=size)) for size in (51, 50)
    )
    texts = [
        f"one {passage_51} two",
        f"three {passage_51}".replace(" ", "\n"),
        f"four {passage_50} five",
        f"six {passage_50} seven",
        None,
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [(row.n_removed, row.n_repeated_words) for row in actual] == [
        (0, 51),
        (0, 51),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
