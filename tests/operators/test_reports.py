"""Tests for persona scoring, agreement scores and segment reports on small DataFrames."""

from itertools import permutations
from math import nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from segmill import Segmenter
from segmill.operators import profiles, scoring, vocabulary
from segmill.operators.agreement import agreement_scores, max_weight_matching
from segmill.operators.drift import population_shift
from segmill.runtime import create_local_df
from tests.support import adjusted_rand, normalised_mutual_information


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 5), st.integers(1, 5)).map(sorted),
        elements=st.integers(0, 9),
    )
)
def test_max_weight_matching_is_optimal(weights):
    rows, columns = map(range, weights.shape)
    matching = max_weight_matching(weights)
    assert len(set(matching)) == len(rows)
    assert weights[rows, matching].sum() == max(
        weights[rows, assignment].sum()
        for assignment in permutations(columns, len(rows))
    )


@pytest.mark.parametrize(
    "clusters, labels",
    [
        ("0001112222", "aababbccca"),
        ("0000", "aaaa"),
        ("0123", "abcd"),
        ("0000", "abab"),
        ("0011", "abab"),
        ("0", "a"),
    ],
)
def test_agreement_scores_match_reference_implementations(spark, clusters, labels):
    df = create_local_df(
        spark, [*zip(clusters, labels), ("9", None)], "cluster string, label string"
    )
    (scores,) = agreement_scores(df, "cluster", "label").collect()
    assert scores.labelled_rows == len(labels)
    assert scores.adjusted_rand == pytest.approx(adjusted_rand(clusters, labels))
    assert scores.nmi == pytest.approx(normalised_mutual_information(clusters, labels))


def test_agreement_without_labels_is_null(spark):
    df = create_local_df(spark, [(1, None)], "cluster int, label string")
    assert agreement_scores(df, "cluster", "label").collect() == [(0, None, None, None)]


@pytest.mark.parametrize(
    "setting", [None, (scoring, "TERMS_PER_MODEL", 0), (vocabulary, "INLINE_LEVELS", 1)]
)
def test_least_frequent_and_unseen_levels_encode_as_zeros_for_rows_and_personas(
    spark, monkeypatch, setting
):
    if setting:
        monkeypatch.setattr(*setting)
    train_df = create_local_df(
        spark, [(job, 5) for job in "aaabbc"], "job string, constant int"
    )
    personas_df = create_local_df(
        spark,
        [(9, "new", 1), (4, "a", 2)],
        "segment_id bigint, job string, constant int",
    )
    new_df = create_local_df(
        spark, [(job, 7) for job in "abcz"], "job string, constant int"
    )
    segmenter = Segmenter.from_personas(train_df, personas_df)
    scored_rows = sorted(segmenter.nearest(new_df).drop("constant").collect())
    assert scored_rows == [("a", 4, 0), ("b", 9, 1), ("c", 9, 0), ("z", 9, 0)]
    assert (
        sorted(segmenter.nearest(new_df, skip_unseen=True).drop("constant").collect())
        == scored_rows[:3]
    )


def test_ties_are_broken_by_lowest_persona_id(spark):
    df = create_local_df(spark, [(-1.0,), (0.0,), (1.0,)], "x double")
    personas_df = create_local_df(
        spark, [(8, -1.0), (3, 1.0)], "segment_id bigint, x double"
    )
    assert [
        row.segment_id
        for row in Segmenter.from_personas(df, personas_df).nearest(df).collect()
    ] == [8, 3, 3]


def test_population_shift_is_null_for_segment_missing_from_one_table(spark):
    old_df = create_local_df(spark, [(1, 1.0), (1, 3.0)], "segment int, gap double")
    new_df = create_local_df(spark, [(1, 5.0), (2, 4.0)], "segment int, gap double")
    assert sorted(population_shift(old_df, new_df, "segment", "gap").collect()) == [
        (1, 1.0, 2.0, 0.5, 5.0, pytest.approx(np.log(2) / 2)),
        (2, None, None, 0.5, 4.0, None),
    ]


def test_profiles_handle_single_value_and_all_null_segments(spark):
    df = create_local_df(
        spark,
        [(1, 2.0), (1, 4.0), (1, nan), (2, 5.0), (3, None)],
        "segment int, x double",
    )
    assert sorted(profiles.numeric_profile(df, "segment", ["x"]).collect()) == [
        (1, "x", 3, 1, 3.0, pytest.approx(2**0.5), 2.0, 4.0),
        (2, "x", 1, 0, 5.0, None, 5.0, 5.0),
        (3, "x", 1, 1, None, None, None, None),
    ]
    assert sorted(profiles.quartile_profile(df, "segment", ["x"]).collect())[1:] == [
        (2, "x", 1, 5.0, 5.0, 5.0),
        (3, "x", 0, None, None, None),
    ]


def test_null_target_is_preserved_but_null_category_is_filled(spark):
    df = create_local_df(
        spark, [(1, None), (1, ""), (2, None), (2, "a")], "segment int, answer string"
    )
    crosstab = {
        row[:2]: row[2:]
        for row in profiles.target_crosstab(df, "segment", "answer").collect()
    }
    assert crosstab == {
        (1, None): (1, 0.5, 0.5),
        (1, ""): (1, 0.5, 1),
        (2, None): (1, 0.5, 0.5),
        (2, "a"): (1, 0.5, 1),
    }
    profile = profiles.category_profile(df, "segment", ["answer"]).collect()
    lifts = {(row.segment, row.level_text): row.lift for row in profile}
    assert lifts == pytest.approx(
        {(1, "unknown"): 4 / 3, (2, "unknown"): 2 / 3, (2, "a"): 2}
    )
