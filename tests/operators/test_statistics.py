"""Tests for column moments, categorical level counts and the cardinality filter."""

from math import nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from segmill.operators.levels import (
    LevelGate,
    estimated_gate_report,
    frequent_levels,
    gate_report,
)
from segmill.operators.moments import Moments, column_moments, impute
from segmill.operators.roles import ColumnRoles, role_report
from segmill.operators.vocabulary import Vocabulary
from segmill.runtime import create_local_df

columns_with_nulls = st.lists(
    st.none() | st.integers(-1000, 1000).map(float), max_size=12
)


def compute_moments(values):
    non_null = np.array([value for value in values if value is not None])
    if not len(non_null):
        return Moments(len(values))
    sum_squared_deviations = non_null.var() * len(non_null)
    return Moments(
        len(values),
        len(non_null),
        non_null.mean(),
        sum_squared_deviations,
        non_null.min(),
        non_null.max(),
    )


@given(columns_with_nulls, columns_with_nulls)
def test_merged_moments_match_moments_of_combined_values(left, right):
    merged = compute_moments(left) + compute_moments(right)
    expected = compute_moments(left + right)
    assert (merged.rows, merged.present) == (expected.rows, expected.present)
    assert (merged.fill_mean, merged.deviation) == pytest.approx(
        (expected.fill_mean, expected.deviation), abs=1e-9
    )


def test_stddev_is_stable_for_large_means_and_exactly_zero_for_constants(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "id + 1e12 AS shifted", "0.1D AS constant", "INT(2147483647 - id) AS top"
    )
    moments = column_moments(df, df.columns)
    assert moments["shifted"].deviation == pytest.approx(
        np.arange(1000).std(ddof=1), rel=1e-6
    )
    assert (moments["constant"].fill_mean, moments["constant"].deviation) == (0.1, 0)
    assert moments["top"].fill_mean == 2147483647 - 499.5


def test_moments_include_zeros_in_any_position(spark):
    columns = {
        "first": [0.0, 0.0, 3.0],
        "zeros": [0.0, -0.0, 0.0],
        "mixed": [0.0, None, -4.0],
        "gaps": [None] * 3,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    assert column_moments(df, list(columns)) == {
        name: compute_moments(values) for name, values in columns.items()
    }


def test_impute_preserves_source_and_leaves_all_missing_column_null(spark):
    df = create_local_df(spark, [(1, nan), (None, None)], "n int, lost double")
    imputed_rows = impute(df, {"n": 1.5, "lost": None}).drop("lost").collect()
    assert imputed_rows == [(1, 1.0, None), (None, 1.5, None)]


@given(st.integers(0, 10**13), st.integers(-1, 1))
def test_cardinality_ratio_limit_is_exclusive_for_any_row_count(row_count, offset):
    level_count = 15 * row_count // 100 + offset
    assert (level_count <= LevelGate().most_levels(row_count)) == (
        100 * level_count < 15 * row_count
    )


@pytest.mark.parametrize("row_count", [100, 400_000])
def test_all_cardinality_checks_are_exact_at_the_limit(spark, row_count):
    limit = 15 * row_count // 100
    df = spark.range(row_count).selectExpr(
        f"STRING(id % {limit - 1}) AS below",
        f"STRING(id % {limit}) AS at",
        f"IF(id = 0, NULL, STRING(id % {limit - 1})) AS at_once_filled",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE 'unknown' END AS one_level",
        "STRING(id) AS distinct",
    )
    exact_report = gate_report(df, df.columns).collect()
    assert [row.level_count for row in exact_report] == [
        limit - 1,
        limit,
        limit,
        1,
        row_count,
    ]
    for report in (exact_report, estimated_gate_report(df, df.columns).collect()):
        assert [row.column_name for row in report if row.kept] == ["below", "one_level"]
    assert Vocabulary.fit(df, df.columns).columns == ["below", "one_level"]


def test_max_levels_limit_is_inclusive(spark):
    df = spark.range(1000).selectExpr(
        "STRING(id % 50) AS fifty", "STRING(id % 51) AS more"
    )
    assert Vocabulary.fit(df, df.columns, LevelGate(max_levels=50)).columns == ["fifty"]


def test_finds_frequent_levels_in_high_cardinality_column(spark):
    level_expr = "CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 250 = 1 THEN 'rare' WHEN id % 4 = 2 THEN '' END"
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        f"coalesce({level_expr}, STRING(id)) AS text"
    )
    estimated_counts = {
        row.level_text: row.row_estimate
        for row in frequent_levels(df, ["text"]).collect()
    }
    assert estimated_counts == pytest.approx({"edge": 2000, "unknown": 50_000}, abs=500)
    assert frequent_levels(df.limit(0), ["text"]).isEmpty()


def test_role_report_counts_only_null_nan_and_empty_string_as_missing(spark):
    rows = [(1, "", nan, nan, []), (None, " ", 0.0, None, None)]
    df = create_local_df(
        spark, rows, "n int, text string, x double, rate float, tags array<int>"
    )
    assert role_report(df, ColumnRoles.of(df.schema)).collect() == [
        ("n", "numeric", 1, 1),
        ("text", "categorical", 0, 1),
        ("x", "numeric", 0, 1),
        ("rate", "ignored", None, 2),
        ("tags", "ignored", None, 1),
    ]
