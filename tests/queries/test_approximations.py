"""Tests that sketch-based approximate queries stay within their stated error bounds."""

from collections import Counter

import numpy as np

from segmill.queries import features
from segmill.queries.common_sql import COLUMNS
from segmill.queries.features_sql import CARDINALITY_GATE
from tests.support import read_arrow, run_duckdb_sql


def test_approximate_cardinality_check_matches_exact_decisions(spark, tables):
    exact = run_duckdb_sql(tables, CARDINALITY_GATE).to_pandas()
    joined = features.cardinality_gate_approx(spark, tables).toPandas().merge(exact)
    assert len(joined) == len(exact)
    assert (
        (joined.level_estimate - joined.level_count).abs()
        <= np.maximum(1, 0.05 * joined.level_count)
    ).all()


def test_frequent_levels_include_common_and_exclude_rare_levels(spark, tables):
    reported = features.frequent_levels_approx(spark, tables).collect()
    for table_name in ("campaign_contacts", "voyage_passengers", "member_profiles"):
        table = read_arrow(tables, table_name)
        for column in COLUMNS[table_name][1]:
            counts = Counter(value or "unknown" for value in table[column].to_pylist())
            estimates = {
                row.level_text: row.row_estimate
                for row in reported
                if row[:2] == (table_name, column)
            }
            assert {
                level for level, count in counts.items() if count * 100 >= len(table)
            } <= set(estimates)
            for level, estimate in estimates.items():
                assert (
                    counts[level] * 200
                    >= len(table)
                    >= abs(estimate - counts[level]) * 200
                )
