"""Tests that end-to-end jobs export every record in readable form with a meaningful cluster assignment."""

import numpy as np
import pyarrow as pa
import pytest

from segmill import read_result
from segmill.queries import jobs, steps
from segmill.queries.jobs_sql import VALIDATE_JOB_SETTINGS
from segmill.queries.uploads import FLOWER_FIELDS, MARKETING_FIELDS, PASSENGER_FIELDS
from segmill.queries.uploads_sql import (
    INFER_CSV_SCHEMA,
    INGEST_ALL_DATASETS,
    typed_records,
)
from tests.support import (
    assert_equal_points_agree,
    assert_informative_components,
    assert_clusters_converged,
    cluster_means,
    estimate_mixture_parameters,
    validate_and_extract_export,
    build_feature_matrix,
    posteriors_and_log_densities,
    read_arrow,
    run_duckdb_sql,
    squared_distances,
    total_explained_variance_ratio,
)

DIGIT_SCHEMA = ", ".join(
    ["image_id bigint", "label int", *(f"pixel{i} int" for i in range(784))]
)


@pytest.mark.parametrize(
    "analysis, dataset, fields, target, k",
    [
        (jobs.cluster_csv_one_shot, "passengers", PASSENGER_FIELDS, "survived", 3),
        (
            jobs.cluster_csv_separate_stages,
            "marketing",
            MARKETING_FIELDS,
            "subscribed",
            6,
        ),
        (jobs.cluster_csv_task_chain, "flowers", FLOWER_FIELDS, "species", 3),
    ],
    ids=["one shot", "separate stages", "task chain"],
)
def test_assigns_uploaded_records_to_gmm_components(
    spark, tables, analysis, dataset, fields, target, k
):
    records = run_duckdb_sql(tables, typed_records(dataset, fields))
    assert_informative_components(
        *validate_and_extract_export(analysis(spark, tables), records, target), k
    )


def test_default_settings_cluster_high_dimensional_images(spark, tables):
    records = run_duckdb_sql(tables, typed_records("digits", DIGIT_SCHEMA))
    points, labels = validate_and_extract_export(
        jobs.cluster_csv_default_digits(spark, tables), records, "label"
    )
    assert_equal_points_agree(points, labels)
    assert len(set(labels)) >= 5
    assert total_explained_variance_ratio(points, labels) > 0.05


def test_exports_stored_passenger_features_with_gmm_predictions(spark, tables):
    result_df = jobs.train_export_gmm(spark, tables)
    passengers = read_arrow(tables, "voyage_passengers")
    assert result_df.columns[:6] == [
        "passenger_id",
        "age",
        "fare",
        "pclass",
        "sib_sp",
        "parch",
    ]
    assert result_df.columns[6:] == [
        "full_name",
        "sex",
        "ticket",
        "cabin",
        "embarked",
        "survived",
        "prediction",
    ]
    assert_informative_components(
        *validate_and_extract_export(result_df, passengers, "survived"), 3
    )


@pytest.mark.parametrize(
    "analysis, table, target",
    [
        (jobs.train_export_kmeans, "campaign_contacts", "subscribed"),
        (jobs.recluster_stored_features, "flower_samples", "species"),
    ],
)
def test_exports_stored_features_with_six_kmeans_clusters(
    spark, tables, analysis, table, target
):
    assert_clusters_converged(
        *validate_and_extract_export(
            analysis(spark, tables), read_arrow(tables, table), target
        ),
        6,
    )


def test_account_clustering_preserves_boolean_target(spark, tables):
    columns = run_duckdb_sql(
        tables,
        f"FROM ({INFER_CSV_SCHEMA}) WHERE dataset = 'accounts' ORDER BY field_no",
    ).to_pylist()
    dtypes = {row["column_name"].strip(): row["data_type"] for row in columns} | {
        "contract_no": "bigint"
    }
    records = run_duckdb_sql(
        tables, typed_records("accounts", ", ".join(map(" ".join, dtypes.items())))
    )
    result_df = steps.cluster_account_files(spark, tables)
    assert result_df.toArrow().schema.field("is_active").type == pa.bool_()
    assert_clusters_converged(
        *validate_and_extract_export(result_df, records, "is_active"), 4
    )


def test_job_batch_runs_valid_requests_and_rejects_invalid_ones(spark, tables):
    runnable = {
        row["request_id"]: row["runnable"]
        for row in run_duckdb_sql(tables, VALIDATE_JOB_SETTINGS).to_pylist()
    }
    record_counts = {
        row["dataset"]: row["record_count"]
        for row in run_duckdb_sql(tables, INGEST_ALL_DATASETS).to_pylist()
    }
    runs = jobs.run_job_batch(spark, tables).collect()
    assert {run.request_id: run.status for run in runs} == {
        request_id: "done" if is_runnable else "refused"
        for request_id, is_runnable in runnable.items()
    }
    for run in (run for run in runs if run.status == "done"):
        assert run.record_count == record_counts[run.dataset] == sum(run.cluster_rows)
        labels = (
            read_result(spark, run.result_path)
            .select("prediction")
            .toPandas()
            .prediction
        )
        assert (
            list(np.bincount(labels, minlength=len(run.cluster_rows)))
            == run.cluster_rows
        )


def test_explains_each_assignment_by_most_discriminative_feature(spark, tables):
    records = run_duckdb_sql(tables, typed_records("marketing", MARKETING_FIELDS))
    explanations = (
        jobs.explain_csv_assignments(spark, tables)
        .toArrow()
        .sort_by("contact_id")
        .to_pandas()
    )
    order = np.argsort(records["contact_id"].to_numpy())
    points = build_feature_matrix(records, ["subscribed"])[order]
    ids = records["contact_id"].to_numpy()[order]
    np.testing.assert_array_equal(explanations.contact_id, ids)
    means = cluster_means(points, explanations.prediction.to_numpy())
    labels = explanations.prediction.to_numpy()
    distances = squared_distances(points, means) + 1e9 * np.eye(6)[labels]
    assert (explanations.runner_up == distances.argmin(axis=1)).mean() > 0.99
    top_features = (
        (points - means[explanations.runner_up]) ** 2 - (points - means[labels]) ** 2
    ).argmax(axis=1)
    numeric_columns = [
        "balance",
        "yearly_spend",
        "age",
        "duration_s",
        "earlier_contacts",
    ]
    for (column, level), group in explanations.groupby(
        ["column_name", "level_text"], dropna=False
    ):
        (feature_idx,) = set(top_features[group.index])
        if column in numeric_columns:
            assert (
                feature_idx == points.shape[1] - 5 + numeric_columns.index(column)
                and group.level_text.isna().all()
            )
        else:
            values = records[column].take(order).to_pylist()
            assert list(points[:, feature_idx]) == [
                (value or "unknown") == level for value in values
            ]


def test_saved_gmm_scores_training_and_new_contacts_consistently(spark, tables):
    all_scores = jobs.score_with_saved_mixture(spark, tables).toPandas()
    scores_by_table = dict(
        list(all_scores.sort_values("contact_id").groupby("table_name"))
    )
    training_scores = scores_by_table["campaign_contacts"]
    contacts = read_arrow(tables, "campaign_contacts").sort_by("contact_id")
    training_points = build_feature_matrix(contacts, ["subscribed"])
    weights, means, covariances = estimate_mixture_parameters(
        training_points, training_scores.filter(like="prob").to_numpy()
    )
    covariances += 1e-6 * np.eye(training_points.shape[1])
    cutoff = np.sort(training_scores.log_density)[-(-len(training_scores) // 100) - 1]
    for table_name, scores in scores_by_table.items():
        source = read_arrow(tables, table_name).sort_by("contact_id")
        points = build_feature_matrix(
            source.filter(np.isin(source["contact_id"], scores.contact_id)),
            ["subscribed"],
            contacts,
        )
        posteriors, log_densities = posteriors_and_log_densities(
            points, weights, means, covariances
        )
        assert (
            np.abs(posteriors - scores.filter(like="prob")).max(axis=1) < 0.05
        ).mean() > 0.95
        assert (np.abs(log_densities - scores.log_density) < 0.1).mean() > 0.95
        assert list(scores.is_unlikely) == list(scores.log_density < cutoff)
