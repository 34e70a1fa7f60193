"""Tests for the k-means queries against reference features and distances computed without Spark."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from segmill.operators.coding import ColumnLeftOutWarning
from segmill.queries import kmeans, steps, streams
from segmill.queries.segments_sql import PROSPECT_HISTORIES
from segmill.sources.tables import load_table
from segmill.streaming.replay import split_by_arrival_time
from tests.support import (
    assert_equal_points_agree,
    assert_same_rows,
    assert_clusters_converged,
    cluster_means,
    build_feature_matrix,
    build_imputed_matrix,
    lloyd_relative_improvement,
    read_arrow,
    run_duckdb_sql,
    squared_distances,
    within_cluster_sum_of_squares,
)

PERSONA_STRING_COLUMNS = ["job", "marital", "education", "channel"]


@pytest.fixture(scope="module")
def contacts(tables):
    return read_arrow(tables, "campaign_contacts").sort_by("contact_id")


@pytest.fixture(scope="module")
def contact_points(contacts):
    return build_feature_matrix(contacts, ["subscribed"])


@pytest.fixture(scope="module")
def personas(tables, contacts):
    table = read_arrow(tables, "segment_personas").sort_by("segment_id")
    return table["segment_id"].to_numpy(), build_feature_matrix(
        table, ["subscribed", "note"], fitted=contacts
    )


@pytest.fixture(scope="module")
def scorable(tables, contacts):
    table = read_arrow(tables, "new_contacts").sort_by("contact_id")
    for column in PERSONA_STRING_COLUMNS:
        known_levels = {value or "unknown" for value in contacts[column].to_pylist()}
        table = table.filter(
            pa.array(
                [
                    (value or "unknown") in known_levels
                    for value in table[column].to_pylist()
                ]
            )
        )
    return table


def to_sorted_pandas(df, sort_key="contact_id"):
    return df.toArrow().sort_by(sort_key).to_pandas()


def extract_centroids(coordinates, cluster_column="cluster_no"):
    return coordinates.pivot(
        index=cluster_column, columns="slot", values="centre"
    ).to_numpy()


def test_segments_customers_using_features_inferred_from_schema(spark, tables):
    customers = read_arrow(tables, "customer").sort_by("c_custkey")
    result = to_sorted_pandas(kmeans.segment_customers(spark, tables), "c_custkey")
    assert list(result) == [
        "c_acctbal",
        "c_nationkey",
        "c_name",
        "c_mktsegment",
        "c_custkey",
        "prediction",
    ]
    np.testing.assert_array_equal(result.c_acctbal, customers["c_acctbal"].to_numpy())
    assert list(result.c_name) == [
        name or "unknown" for name in customers["c_name"].to_pylist()
    ]
    assert_clusters_converged(build_feature_matrix(customers), result.prediction, 5)


def test_segments_prospects_by_merged_history(spark, tables):
    result = kmeans.segment_prospects(spark, tables).toArrow()
    assert_same_rows(
        result.drop_columns("prediction"), run_duckdb_sql(tables, PROSPECT_HISTORIES)
    )
    features = pa.table(
        {
            column: result[column].cast(pa.float64())
            for column in result.column_names[1:-1]
        }
    )
    assert_clusters_converged(build_feature_matrix(features), result["prediction"], 6)


def test_image_clustering_excludes_label_from_features(spark, tables):
    images = read_arrow(tables, "digit_images").sort_by("image_id")
    result = to_sorted_pandas(kmeans.cluster_digits_kmeans(spark, tables), "image_id")
    np.testing.assert_array_equal(result.label, images["label"].to_numpy())
    assert_clusters_converged(
        build_feature_matrix(images, ["label"]), result.prediction, 10
    )


def test_cardinality_limit_excludes_columns_with_warning(spark, tables):
    points = build_feature_matrix(
        read_arrow(tables, "member_profiles").sort_by("member_id"), max_levels=50
    )
    with pytest.warns(ColumnLeftOutWarning) as caught:
        result = to_sorted_pandas(
            kmeans.cluster_with_level_limit(spark, tables), "member_id"
        )
    assert "left out by the limit of 50 levels: postcode" in [
        str(warning.message) for warning in caught
    ]
    assert set(result.width) == {points.shape[1]}
    assert_clusters_converged(points, result.prediction, 6)


def test_model_fitted_on_sample_generalizes_to_all_rows(spark, tables, contact_points):
    result = to_sorted_pandas(kmeans.kmeans_fit_on_sample(spark, tables))
    assert_clusters_converged(
        contact_points,
        result.prediction,
        6,
        gain=0.05 if len(result) >= 10_000 else 0.2,
    )


def test_fitted_centroids_report_correct_cluster_sizes(spark, tables, contact_points):
    result = kmeans.kmeans_fit_centres(spark, tables).toPandas()
    nearest = squared_distances(contact_points, extract_centroids(result)).argmin(
        axis=1
    )
    assert list(result.groupby("cluster_no").cluster_rows.first()) == list(
        np.bincount(nearest)
    )
    assert_clusters_converged(contact_points, nearest, 6)


def test_decoded_centroids_match_unscaled_cluster_means(spark, tables):
    passengers = read_arrow(tables, "voyage_passengers")
    points = build_feature_matrix(passengers, ["survived"])
    unscaled = np.hstack(
        [
            points[:, :-5],
            build_imputed_matrix(
                passengers, ["age", "fare", "pclass", "sib_sp", "parch"]
            ),
        ]
    )
    decoded = extract_centroids(
        kmeans.kmeans_centres_in_table_units(spark, tables).toPandas(), "cluster"
    )
    centroids = decoded * points.max(axis=0) / unscaled.max(axis=0)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    np.testing.assert_allclose(centroids, cluster_means(points, nearest), atol=0.05)


def test_sweep_reports_correct_squared_error_for_each_k(spark, tables):
    points = build_feature_matrix(read_arrow(tables, "flower_samples"), ["species"])
    sweep = (
        kmeans.kmeans_k_sweep(spark, tables).toPandas().sort_values(["k", "cluster_no"])
    )
    assert dict(sweep.k.value_counts()) == {k: k for k in range(2, 11)}
    for _, run in sweep.groupby("k"):
        distances = squared_distances(
            points, run.loc[:, "sepal_length":"petal_width"].to_numpy()
        )
        error = distances.min(axis=1).sum()
        assert list(run.cluster_rows) == list(np.bincount(distances.argmin(axis=1)))
        np.testing.assert_allclose(run.squared_error, error)
        assert (
            within_cluster_sum_of_squares(points, distances.argmin(axis=1)).sum()
            > 0.98 * error
        )


def test_best_seed_has_lowest_squared_error(spark, tables, contact_points):
    result = kmeans.kmeans_best_of_seeds(spark, tables).toPandas()
    for _, run in result.groupby("seed"):
        distances = squared_distances(contact_points, extract_centroids(run))
        np.testing.assert_allclose(run.squared_error, distances.min(axis=1).sum())
        assert_clusters_converged(contact_points, distances.argmin(axis=1), 6)
    errors = result.groupby("seed").squared_error.first()
    assert list(errors.index) == [3, 4, 5, 6, 7]
    assert set(result.seed[result.is_best]) == {errors.idxmin()}


def test_warm_start_matches_reference_lloyd_iterations(
    spark, tables, contact_points, personas
):
    segment_ids, centroids = personas
    for _ in range(20):
        nearest = squared_distances(contact_points, centroids).argmin(axis=1)
        previous_centroids = centroids
        centroids = centroids.copy()
        centroids[np.unique(nearest)] = cluster_means(contact_points, nearest)
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= 1e-4:
            break
    distances = squared_distances(contact_points, centroids)
    result = to_sorted_pandas(kmeans.kmeans_warm_start(spark, tables))
    np.testing.assert_array_equal(
        result.segment_id, segment_ids[distances.argmin(axis=1)]
    )
    np.testing.assert_allclose(result.squared_distance, distances.min(axis=1))


def test_refit_label_mapping_maximizes_unchanged_segment_ids(
    spark, tables, contact_points, personas
):
    segment_ids, centroids = personas
    result = to_sorted_pandas(kmeans.refit_keep_segment_ids(spark, tables))
    np.testing.assert_array_equal(
        result.old_segment_id,
        segment_ids[squared_distances(contact_points, centroids).argmin(1)],
    )
    assert_clusters_converged(contact_points, result.new_segment_id, len(segment_ids))
    overlap = Counter(zip(result.new_segment_id, result.old_segment_id))
    max_overlap = max(
        sum(overlap[pair] for pair in zip(segment_ids, perm))
        for perm in permutations(segment_ids)
    )
    assert (result.old_segment_id == result.new_segment_id).sum() == max_overlap


def test_saved_model_scores_new_batch(
    spark, tables, contacts, contact_points, scorable
):
    result = dict(
        list(
            to_sorted_pandas(kmeans.score_with_saved_model(spark, tables)).groupby(
                "table_name"
            )
        )
    )
    training_scores = result["campaign_contacts"]
    new_scores = result["new_contacts"]
    assert_clusters_converged(contact_points, training_scores.prediction, 6)
    assert list(new_scores.contact_id) == scorable["contact_id"].to_pylist()
    means = cluster_means(contact_points, training_scores.prediction.to_numpy())
    nearest = squared_distances(
        build_feature_matrix(scorable, ["subscribed"], fitted=contacts), means
    ).argmin(axis=1)
    assert (nearest == new_scores.prediction).mean() >= 0.97


def test_clusters_each_campaign_independently(spark, tables, contacts):
    result = to_sorted_pandas(kmeans.kmeans_per_campaign(spark, tables))
    np.testing.assert_array_equal(
        result.campaign_id, contacts["campaign_id"].to_numpy()
    )
    features = contacts.select(
        ["balance", "yearly_spend", "age", "duration_s", "earlier_contacts"]
    )
    for _, campaign in result.groupby("campaign_id", dropna=False):
        points = build_feature_matrix(features.take(campaign.index.to_numpy()))
        labels = campaign.prediction.to_numpy()
        distinct_count = len(np.unique(points, axis=0))
        assert_equal_points_agree(points, labels)
        assert len(set(labels)) == min(3, distinct_count)
        assert distinct_count <= 3 or lloyd_relative_improvement(points, labels) < 0.02


def test_streaming_centroids_match_exponentially_weighted_means(
    spark, tables, contacts, contact_points, personas, scorable
):
    segment_ids, centroids = personas
    batch_dfs = split_by_arrival_time(
        load_table(spark, tables, "new_contacts"), "received_at"
    )
    new_points = build_feature_matrix(scorable, ["subscribed"], fitted=contacts)
    batches = [
        new_points[np.isin(scorable["contact_id"], df.toArrow()["contact_id"])]
        for df in batch_dfs
    ]
    weights = np.zeros((len(segment_ids), 1))
    for points in [contact_points, *batches]:
        membership = np.eye(len(segment_ids))[
            squared_distances(points, centroids).argmin(axis=1)
        ].T
        sums = centroids * weights / 2 + membership @ points
        weights = weights / 2 + membership.sum(axis=1, keepdims=True)
        centroids = sums / weights
    result = streams.stream_kmeans_update(spark, tables).toPandas()
    np.testing.assert_allclose(
        extract_centroids(result, "segment_id"), centroids, atol=1e-12
    )
    np.testing.assert_allclose(
        result.groupby("segment_id").weight.first(), weights.ravel()
    )


def test_order_centroids_converge(spark, tables):
    points = build_feature_matrix(read_arrow(tables, "orders"))
    centroids = extract_centroids(
        steps.order_centres(spark, tables).toPandas(), "cluster"
    )
    assert_clusters_converged(
        points, squared_distances(points, centroids).argmin(axis=1), 5
    )


def test_flower_assignments_include_squared_distance_to_centroid(spark, tables):
    points = build_feature_matrix(
        read_arrow(tables, "flower_samples").sort_by("sample_id"), ["species"]
    )
    result = to_sorted_pandas(steps.nearest_flower_centres(spark, tables), "sample_id")
    assert_clusters_converged(points, result.prediction, 3)
    assert result.squared_distance.sum() == pytest.approx(
        within_cluster_sum_of_squares(points, result.prediction).sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    "analysis, table, k",
    [
        (steps.readable_part_clusters, "part", 4),
        (steps.cluster_line_items, "lineitem", 6),
    ],
)
def test_readable_results_retain_all_feature_source_columns(
    spark, tables, analysis, table, k
):
    result = analysis(spark, tables).toArrow()
    points = build_feature_matrix(result, ["prediction"])
    np.testing.assert_allclose(
        points.sum(axis=0), build_feature_matrix(read_arrow(tables, table)).sum(axis=0)
    )
    assert_clusters_converged(points, result["prediction"], k)
