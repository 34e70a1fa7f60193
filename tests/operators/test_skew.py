"""Tests that skew-aware operators, which split hot keys across tasks, match a plain window or join."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, row_number, spark_partition_id

from segmill.operators import lookup, ranking
from segmill.operators.grouped_kmeans import GroupedKMeans
from segmill.operators.transitions import count_segment_transitions
from segmill.runtime import create_local_df
from tests.support import (
    assert_clusters_converged,
    build_feature_matrix,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_range_partitioned_ranks_match_window_row_number(spark, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 50 = 0, id % 3, 9) AS team", "hash(id) % 20 AS score"
    )
    order_by = [desc("score"), asc("id")]
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(*order_by)) - 1
    )
    assert sorted(
        ranking.rank_within_groups(df, "team", order_by, "place", 3000).collect()
    ) == sorted(expected_df.collect())


def test_top_n_distinct_deduplicates_and_limits_before_shuffle(spark):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "IF(id < 2, 1, 0) AS team", "IF(id % 3 = 0, 0, id) AS score"
    )
    top_n_df = ranking.top_n_distinct_per_group(df, "team", ["score"], 3, "place")
    assert "WindowGroupLimit" in get_physical_plan(top_n_df).rpartition("Exchange")[2]
    assert sorted(top_n_df.collect()) == [
        (0, 0, 1),
        (0, 2, 2),
        (0, 4, 3),
        (1, 0, 1),
        (1, 1, 2),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000])
def test_lookup_preserves_rows_and_distributes_hot_key(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(0, 6000, 1, 48).selectExpr(
        "id", "IF(id % 3 > 0, 7, nullif(id % 1000, 5)) AS key"
    )
    mapping_df = spark.range(900).selectExpr("nullif(id, 5)", "id * 10")
    lookup_table = lookup.Lookup(mapping_df, 900, 16, df.groupBy("key").count())
    joined_rows = (
        lookup_table.attach(df, col("key"), "value")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined_rows) == list(range(6000))
    assert all(
        row.value
        == (50 if row.key is None else row.key * 10 if row.key < 900 else None)
        for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 2000


@pytest.mark.parametrize("row_count", [0, 1, 12, 5000])
def test_transitions_are_counted_across_partition_boundaries(spark, row_count):
    event_ids_df = spark.range(0, row_count, 1, 5).selectExpr(
        "IF(id % 3 = 0, 6, id) + 9007199254740992 AS row_id"
    )
    events_df = event_ids_df.selectExpr(
        "row_id",
        "IF(row_id % 2 = 0, 0, nullif(row_id % 101, 7)) AS owner",
        "nullif(abs(hash(row_id)) % 9, 8) AS time",
        "abs(hash(row_id, 1)) % 3 AS segment",
    )
    valid_events = sorted(
        {(r.owner, r.time, r.row_id, r.segment) for r in events_df.dropna().collect()}
    )
    expected = Counter(
        (prev[3], curr[3])
        for _, owner_events in groupby(valid_events, lambda row: row[0])
        for prev, curr in pairwise(owner_events)
    )
    transitions = count_segment_transitions(
        events_df, "segment", "owner", "time", "row_id"
    ).collect()
    assert {row[:2]: row.move_count for row in transitions} == expected
    for from_segment, _, count, share in transitions:
        assert share == pytest.approx(
            count / sum(n for pair, n in expected.items() if pair[0] == from_segment)
        )


@pytest.mark.parametrize("task_rows", [10**6, 100])
def test_grouped_kmeans_scales_features_per_group(spark, task_rows):
    group_expr = "CASE WHEN id < 1500 THEN 0 WHEN id < 1800 THEN NULL WHEN id < 2100 THEN 1 ELSE id DIV 50 END"
    df = spark.range(0, 2301, 1, 4).selectExpr("id", f"{group_expr} AS team")
    df = df.selectExpr(
        "*",
        "IF(team <=> 1, id % 2, IF(id % 19 = 0, DOUBLE('NaN'), (id % 3 + sin(id) / 3) * 1e6)) AS x",
        "IF(team <=> 1, NULL, INT(id % 3 * 5 + id % 2)) AS y",
        "0.1D AS constant",
    )
    grouped_kmeans = GroupedKMeans(
        "team", ["x", "y", "constant"], k=3, seed=3, task_rows=task_rows
    )
    result = grouped_kmeans.assign(df).toArrow().sort_by("id")
    assert result["id"].to_pylist() == list(range(2301))
    for _, group_pdf in result.to_pandas().groupby("team", dropna=False):
        points = build_feature_matrix(
            result.take(group_pdf.index.to_numpy()), ["prediction"]
        )
        distinct_count = len(np.unique(points, axis=0))
        if distinct_count > 3:
            assert_clusters_converged(points, group_pdf.prediction, 3)
        else:
            assert group_pdf.prediction.nunique() == distinct_count


def test_distributed_grouped_kmeans_matches_single_task_result(spark):
    team_expr = "CASE WHEN id % 3 = 0 THEN 0 ELSE nullif(id % 17, 5) END AS team"
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "id", team_expr, "sin(id) * 1e3 AS x", "INT(nullif(id * id % 23, 1)) AS y"
    )
    distributed_df, single_task_df = (
        GroupedKMeans("team", ["x", "y"], 5, 3, task_rows=size).assign(df)
        for size in (100, 10**6)
    )
    assert sorted(distributed_df.collect()) == sorted(single_task_df.collect())


@pytest.mark.parametrize(
    "values", [[], [4.0], [1.0] * 50 + [2.0] * 950, np.linspace(9, 0, 30_001).tolist()]
)
def test_exact_quantile_matches_nearest_rank(spark, values):
    actual = ranking.exact_quantile(
        create_local_df(spark, zip(values), "x double"), 0.01
    )
    assert actual == (sorted(values)[-(-len(values) // 100) - 1] if values else None)
