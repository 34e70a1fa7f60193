"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from segmill.llm import queries, queries_sql
from segmill.llm.components import find_connected_components
from segmill.llm.minhash import MinHashSettings
from segmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from segmill.runtime import create_local_df
from segmill.sources.scratch import working_tables
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    lower_words,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, run_duckdb_sql


def classes_of(ids, edges):
    labels = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_duplicate_clusters(texts):
    words_by_id = {doc_id: lower_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    overlaps = {
        pair: len(shingles[pair[0]] & shingles[pair[1]])
        for pair in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        and 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in sorted(classes_of(shingles, edges).items())
    ]


def make_edge_case_texts():
    """Build a large cluster with outliers, a transitive chain, a shared passage, exact duplicates and near-threshold pairs."""
    base = generate_text("base", 100)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 400).split()
    threshold_words = generate_text("edge", 44).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(seed, 4 + seed % 20)}" for seed in range(60)]
    texts += [generate_text("copy", 30)] * 40 + [
        generate_text("copy", 30).replace(" ", "\n\t")
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:34]),
        " ".join(threshold_words[11:]),
        "just four short words",
        "just four short",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [3000, 10**6])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, tile_shingles, many_partitions
):
    docs_df, texts = make_edge_case_corpus(spark, make_edge_case_texts())
    assert sorted(
        find_near_duplicate_components(docs_df, tile_shingles=tile_shingles).collect()
    ) == brute_force_duplicate_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df, texts = make_edge_case_corpus(
        spark, [apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(4)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_by_id(deduplicated_df)) == set(texts) - {1, 2, 3, 1004}


def test_empty_corpus_has_no_clusters(spark):
    assert find_near_duplicate_components(make_corpus(spark, [])).collect() == []


def test_collision_threshold_is_derived_from_false_negative_rate():
    assert MinHashSettings().least_collisions == 71
    assert MinHashSettings(percent=100).least_collisions == 128
    with pytest.raises(ValueError, match="enough to meet"):
        MinHashSettings(coordinates=4)


def test_path_and_star_components_are_labeled_with_min_id(spark):
    ids = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((ids[100], neighbor) for neighbor in ids[100:200]),
        (ids[250], ids[251]),
    ] * 2
    with working_tables(spark, "test") as store:
        actual = dict(
            find_connected_components(
                create_local_df(spark, edges, "one bigint, other bigint"), store
            ).collect()
        )
    assert actual == {
        node: label for node, label in classes_of(ids, edges).items() if label != node
    }


def test_query_matches_reference_sql(spark, tables):
    expected = run_duckdb_sql(tables, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(
        queries.near_duplicate_components(spark, tables).toArrow(), expected
    )
