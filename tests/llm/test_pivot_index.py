"""Test the pivot-distance index against brute-force top-k search."""

import numpy as np
import pytest

from segmill.llm import queries, queries_sql
from segmill.llm.annuli import PivotSpace, Shard, augment_vectors
from segmill.llm.pivot_index import IndexSettings, PivotIndex
from segmill.runtime import create_local_df
from tests.support import assert_same_rows, make_gaussian_blobs, run_duckdb_sql


def make_vector_table(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id bigint, vector array<double>"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("score", "rank", "shard", "floor", "key", "query_id")
        ),
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-np.dot(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("gap", [0, 12])
def test_search_is_exact_with_many_duplicate_vectors(spark, gap):
    points = np.rint(3 * make_gaussian_blobs([150] * 6, width=5, gap=gap)[0])
    points[::3] = points[0]
    vectors_df = make_vector_table(spark, enumerate(points.tolist()))
    index = PivotIndex.build(
        vectors_df, IndexSettings(pivots=8, sample_rows=100, shard_cells=300)
    )
    assert index.entries.groupBy("shard").count().toPandas()["count"].max() < 150
    neighbors_df = index.search(vectors_df.where("vec_id % 7 = 0"), k=9)
    assert sorted(neighbors_df.collect()) == list(
        brute_force_top_k(dict(enumerate(points)), range(0, 900, 7), 9)
    )


def test_triangle_inequality_prunes_most_clustered_vectors():
    points, labels = make_gaussian_blobs([300] * 20, width=8, gap=40)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    space = PivotSpace(
        augment_vectors(
            np.array([points[labels == label][0] for label in range(20)]), 1.0
        ),
        1.0,
    )
    pivots, distances = space.keys(points)
    order = np.lexsort((distances, pivots))
    query_ids = np.arange(10)
    shard = Shard(space, order, points[order], pivots[order], distances[order])
    _, neighbor_ids, _ = shard.search(
        query_ids, points[query_ids], np.full(10, -np.inf), 5
    )
    assert neighbor_ids.tolist() == [
        row[2] for row in brute_force_top_k(dict(enumerate(points)), query_ids, 5)
    ]
    assert shard.scored < 0.2 * len(query_ids) * len(points)


def test_search_skips_invalid_vectors_and_handles_fewer_than_k_neighbors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vector_table(
        spark,
        [
            (0, [1.0, 2.0]),
            (0, [1.0, 2.0]),
            (1, [3.0]),
            (2, []),
            (-3, [-1.0, 2.0]),
            *invalid_rows,
        ],
    )
    vectors = {0: [1, 2], 1: [3, 0], 2: [0, 0], -3: [-1, 2]}
    index = PivotIndex.build(vectors_df)
    assert sorted(index.search(vectors_df, k=20).collect()) == list(
        brute_force_top_k(vectors, vectors, 20)
    )
    assert index.search(vectors_df.limit(0), k=3).count() == 0
    assert PivotIndex.build(vectors_df.limit(0)).search(vectors_df, k=3).count() == 0


def test_query_matches_reference_sql(spark, tables):
    expected = run_duckdb_sql(tables, queries_sql.HIGHEST_INNER_PRODUCTS)
    assert_same_rows(queries.highest_inner_products(spark, tables).toArrow(), expected)
