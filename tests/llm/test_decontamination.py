"""Tests for SimHash and the Hamming index against brute force, and for detecting injected benchmark items."""

import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from segmill.llm import queries
from segmill.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_items,
)
from segmill.llm.simhash import HammingIndex, fingerprint, window_fingerprints
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    load_document_texts,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import read_arrow

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    generate_text(f"item {size}", size) for size in (9, 15, 33, 47, 65, 400)
]


def make_benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("sizes", [(1, 2, 37, 255), (40, 700)])
def test_sliding_fingerprints_match_per_window_fingerprints(sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=8500, dtype=np.uint64)
    hashes[100:900] = 2**64 - 1
    chunks = list(window_fingerprints(hashes, sizes))
    for size in sizes:
        actual = np.concatenate(
            [
                fingerprints
                for window_size, _, fingerprints in chunks
                if window_size == size
            ]
        )
        assert actual.tolist() == [
            fingerprint(hashes[i : i + size]) for i in range(len(hashes) - size + 1)
        ]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(2**64, size=50, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 15, replace=False))
        for i in range(3000)
    ]
    probes = np.resize(entries, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ entries) <= radius)
    assert set(zip(*HammingIndex(entries, radius).search(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(size_bits=64, index_bytes=12_000)]
)
def test_finds_items_at_any_offset_ignoring_case_in_edge_case_corpus(spark, settings):
    texts = [
        f"{generate_text(i, 20 * i)} {item} {generate_text(-i, 50)}"
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts += [
        BENCHMARK_ITEMS[1],
        f"{generate_text(7, 20_000)} " + BENCHMARK_ITEMS[2].upper().replace(" ", ",\n"),
    ]
    texts += [f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[3]}"]
    words = BENCHMARK_ITEMS[4].split()
    corpus_df, documents = make_edge_case_corpus(
        spark, [*texts, " ".join(words[:30]), " ".join(words[30:])]
    )
    benchmark_df = make_benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            None,
            "",
            "...",
            (0, BENCHMARK_ITEMS[0]),
            (None, documents[1008]),
        ],
    )
    expected_matches = [(i, i, 20 * i) for i in range(6)] + [
        (6, 1, 0),
        (7, 2, 20_000),
        (8, 0, 47),
        (8, 3, 0),
    ]
    assert sorted(
        find_benchmark_items(corpus_df, benchmark_df, settings).collect()
    ) == [(*match, 1.0) for match in expected_matches]
    clean_df = drop_contaminated(corpus_df, benchmark_df, settings)
    assert clean_df.columns == corpus_df.columns
    assert set(collect_by_id(clean_df)) == set(documents) - set(range(9))


def test_finds_near_duplicates_with_exact_similarity_scores(spark):
    def count_bigrams(text):
        return Counter(zip(text.split(), text.split()[1:]))

    def sum_idf_weights(shingles):
        doc_freqs = {
            bigram: max(
                1, sum(bigram in count_bigrams(item) for item in BENCHMARK_ITEMS)
            )
            for bigram in shingles
        }
        return sum(
            count * math.log1p(len(BENCHMARK_ITEMS) / doc_freqs[bigram])
            for bigram, count in shingles.items()
        )

    near_duplicates = [
        apply_random_edits(BENCHMARK_ITEMS[4], seed, 1 + seed % 2) for seed in range(60)
    ] + [BENCHMARK_ITEMS[4].split(" ", 1)[1]]
    matches = collect_by_id(
        find_benchmark_items(
            make_corpus(spark, near_duplicates), make_benchmark(spark, BENCHMARK_ITEMS)
        )
    )
    assert len(matches) >= 57 and 60 in matches
    for doc_id, match in matches.items():
        doc_bigrams = count_bigrams(near_duplicates[doc_id])
        item_bigrams = count_bigrams(BENCHMARK_ITEMS[4])
        assert (
            1
            > match.similarity
            >= sum_idf_weights(doc_bigrams & item_bigrams)
            / sum_idf_weights(doc_bigrams | item_bigrams)
            - 1e-12
        )
    assert matches[60].similarity == pytest.approx(
        sum_idf_weights(count_bigrams(near_duplicates[60]))
        / sum_idf_weights(count_bigrams(BENCHMARK_ITEMS[4]))
    )


def brute_force_max_similarities(texts, items):
    """Compute each (text, item) pair's maximum weighted Jaccard similarity over all windows by brute force."""

    def sum_idf_weights(shingles):
        return sum(
            count * math.log1p(len(items) / max(1, doc_freqs[bigram]))
            for bigram, count in shingles.items()
        )

    def compute_max_similarity(text, item):
        item_bigrams = Counter(item)
        windows = (
            Counter(text[max(i, 0) : i + len(item)])
            for i in range(1 - len(item), len(text))
        )
        return max(
            sum_idf_weights(window & item_bigrams)
            / sum_idf_weights(window | item_bigrams)
            for window in windows
        )

    texts, items = (
        [list(pairwise(text.split())) for text in corpus] for corpus in (texts, items)
    )
    doc_freqs = Counter(bigram for item in items for bigram in set(item))
    return {
        (doc_id, item_id): compute_max_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(radius=0, least_similarity=0.41)]
)
def test_finds_exactly_the_items_meeting_similarity_threshold(spark, settings):
    items = [
        *BENCHMARK_ITEMS[1:5],
        f"{BENCHMARK_ITEMS[1]} {generate_text('tail', 20)}",
        f"{generate_text('refrain', 5)} " * 6,
    ]
    near_duplicates = [
        apply_random_edits(item, seed, len(item.split()) // (7 + seed % 5))
        for item in items
        for seed in range(20)
    ]
    texts = [
        f"{generate_text(i, i % 3 * 9)} {near_duplicate} {generate_text(-i, i % 2 * 9)}"
        for i, near_duplicate in enumerate(near_duplicates)
    ]
    texts += [" ".join(item.split()[3:-3]) for item in items]
    similarities = brute_force_max_similarities(texts, items)
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= settings.least_similarity
    }
    matches = find_benchmark_items(
        make_corpus(spark, texts), make_benchmark(spark, items), settings
    ).collect()
    assert len(expected) > 90
    assert {match[:2]: match.similarity for match in matches} == pytest.approx(expected)


def test_finds_all_minimum_length_passages_and_ignores_shorter_ones(spark):
    words = BENCHMARK_ITEMS[4].split()
    passages = [" ".join(words[i : i + size]) for size in (13, 12) for i in range(53)]
    texts = [
        f"{generate_text(i, 70)} before {passage} after {generate_text(-i, 70)}"
        for i, passage in enumerate(passages)
    ]
    corpus_df, _ = make_edge_case_corpus(
        spark,
        [
            *texts,
            " ".join(words[:7]),
            " ".join(words[6:13]),
            BENCHMARK_ITEMS[0],
            BENCHMARK_ITEMS[5],
        ],
    )
    matches = collect_by_id(
        find_benchmark_items(
            corpus_df,
            make_benchmark(spark, BENCHMARK_ITEMS),
            queries.CONTAMINATION_SETTINGS,
        )
    )
    assert [tuple(matches.pop(doc_id)) for doc_id in (108, 109)] == [
        (108, 0, 0, 1.0),
        (109, 5, 0, 1.0),
    ]
    assert sorted(match[:3] for match in matches.values()) == [
        (i, 4, 71 - i) for i in range(53)
    ]
    assert all(0.05 < match.similarity < 0.2 for match in matches.values())


def test_ignores_shared_boilerplate_but_flags_phrase_repeated_within_one_item(spark):
    instruction = generate_text("instruction", 14)
    repeated_phrase = generate_text("refrain", 13)
    items = [f"{instruction} {generate_text(seed, 40)}" for seed in range(4)] + [
        f"{repeated_phrase} again " * 6
    ]
    texts = [
        f"{generate_text('a', 60)} {passage} {generate_text('b', 60)}"
        for passage in (instruction, repeated_phrase, items[2])
    ]
    matches_df = find_benchmark_items(
        make_corpus(spark, texts),
        make_benchmark(spark, items),
        queries.CONTAMINATION_SETTINGS,
    )
    assert sorted(match[:2] for match in matches_df.collect()) == [(1, 4), (2, 2)]


# A synthetic paragraph, and test cases in which multiple items contain its first 20 words.
SHARED_WORDS = generate_text("shared", 40).split()
SHARED_PASSAGE_CASES = {
    "exact copies": [" ".join(SHARED_WORDS)] * 5,
    "near copies": [
        " ".join(
            [
                *SHARED_WORDS[:20],
                f"v{i}",
                apply_random_edits(generate_text("rest", 40), i, 5),
            ]
        )
        for i in range(5)
    ],
    "most of each item": [
        " ".join([*SHARED_WORDS[:20], generate_text(i, 15 + i)]) for i in range(5)
    ],
    "context of long questions": [
        " ".join([*SHARED_WORDS, generate_text(i, 90)]) for i in range(5)
    ],
}


@pytest.mark.parametrize(
    "items", SHARED_PASSAGE_CASES.values(), ids=SHARED_PASSAGE_CASES
)
def test_finds_passage_shared_by_multiple_items(spark, items):
    text = " ".join(
        [generate_text("a", 60), *SHARED_WORDS[3:16], generate_text("b", 60)]
    )
    matches_df = find_benchmark_items(
        make_corpus(spark, [text]),
        make_benchmark(spark, items),
        queries.CONTAMINATION_SETTINGS,
    )
    assert sorted(match[:3] for match in matches_df.collect()) == [
        (0, item_id, 57) for item_id in range(5)
    ]


def test_multi_pass_results_match_single_pass(spark):
    instruction = generate_text("instruction", 14)
    items = [f"{instruction} {generate_text(seed, 40)}" for seed in range(6)]
    texts = [
        *(apply_random_edits(item, 0, 3) for item in items),
        f"{generate_text('a', 60)} {instruction} {generate_text('b', 60)}",
    ]
    single_pass_matches, multi_pass_matches = (
        sorted(
            find_benchmark_items(
                make_corpus(spark, texts), make_benchmark(spark, items), settings
            ).collect()
        )
        for settings in (
            queries.CONTAMINATION_SETTINGS,
            replace(queries.CONTAMINATION_SETTINGS, index_bytes=12_000),
        )
    )
    assert [match[:2] for match in single_pass_matches] == [(i, i) for i in range(6)]
    assert multi_pass_matches == single_pass_matches


@pytest.mark.parametrize("settings", [MatchSettings(), queries.CONTAMINATION_SETTINGS])
@pytest.mark.parametrize(
    "texts, items",
    [
        ([], BENCHMARK_ITEMS),
        (BENCHMARK_ITEMS, []),
        (BENCHMARK_ITEMS, [None]),
        ([None, ""], BENCHMARK_ITEMS),
    ],
)
def test_empty_tables_and_texts_return_no_matches(spark, texts, items, settings):
    assert (
        find_benchmark_items(
            make_corpus(spark, texts), make_benchmark(spark, items), settings
        ).collect()
        == []
    )


def test_matches_whole_items_when_all_are_below_passage_length(spark):
    matches_df = find_benchmark_items(
        make_corpus(spark, BENCHMARK_ITEMS),
        make_benchmark(spark, BENCHMARK_ITEMS[:1]),
        queries.CONTAMINATION_SETTINGS,
    )
    assert matches_df.collect() == [(0, 0, 0, 1.0)]


def test_contamination_query_flags_documents_containing_benchmark_items(spark, tables):
    items = read_arrow(tables, "benchmark")["text"].to_pylist()
    results = collect_by_id(queries.benchmark_contamination(spark, tables))
    contains_item = {
        doc_id: any(item in text for item in items)
        for doc_id, text in load_document_texts(tables).items()
    }
    assert any(contains_item.values()) and results.keys() == contains_item.keys()
    assert all(
        results[doc_id].similarity == 1 for doc_id in results if contains_item[doc_id]
    )
    assert sum(
        results[doc_id].contaminated for doc_id in results if not contains_item[doc_id]
    ) <= sum(contains_item.values())
