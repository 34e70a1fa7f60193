"""Tests for scoring data and explaining predictions from a completed job's saved outputs."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import csv

from segmill import (
    FeatureSettings,
    JobPaths,
    ModelSettings,
    UnfinishedError,
    explain_result,
    feature_stage,
    ingest_stage,
    load_trained,
    read_result,
    score_stage,
    train_stage,
)
from tests.support import (
    build_feature_matrix,
    make_gaussian_blobs,
    posteriors_and_log_densities,
    squared_distances,
)

FEATURE_SETTINGS = FeatureSettings(passthrough=("id",))
CLOUD, GROUPS = make_gaussian_blobs([150, 100], 2, gap=2)
TRAINING_TABLE = pa.table(
    {
        "id": range(250),
        "x": CLOUD[:, 0],
        "y": CLOUD[:, 1],
        "zone": np.resize(["n", "s", "7"], 250),
    }
)

# Schema inference on this batch alone would type both x and zone as int.
SCORING_TABLE = pa.table(
    {
        "id": [1, 2, 3, 4],
        "x": [0.0, 2.0, 90.0, 1.0],
        "y": [0.5, None, 0.5, 0.5],
        "zone": [*"7778"],
    }
)


@pytest.fixture
def paths(spark, tmp_path):
    csv.write_csv(TRAINING_TABLE, tmp_path / "fitted.csv")
    csv.write_csv(SCORING_TABLE, tmp_path / "later.csv")
    paths = JobPaths.under(str(tmp_path), str(tmp_path / "fitted.csv"))
    ingest_stage(spark, paths.csv, paths.staged)
    feature_stage(spark, paths.staged, paths.features, FEATURE_SETTINGS)
    return paths


@pytest.fixture
def score(spark, paths, tmp_path):
    def score_batch(source, **options):
        score_stage(
            spark,
            paths.features,
            paths.result,
            str(tmp_path / source),
            str(tmp_path / "scored"),
            **options
        )
        return read_result(spark, str(tmp_path / "scored")).orderBy("id").toPandas()

    return score_batch


@pytest.mark.parametrize("covariance", ["full", "diagonal"])
def test_saved_gmm_scores_new_files(spark, paths, score, covariance):
    train_stage(
        spark,
        paths.features,
        paths.result,
        ModelSettings(k=2, covariance=covariance),
        unlikely_share=0.02,
    )
    mixture = load_trained(spark, paths.features, paths.result).model.clusters
    covariances = (
        mixture.covariances
        if covariance == "full"
        else list(map(np.diag, mixture.variances))
    )
    points = build_feature_matrix(SCORING_TABLE.slice(0, 3), fitted=TRAINING_TABLE)
    posteriors, log_densities = posteriors_and_log_densities(
        points, mixture.weights, mixture.means, covariances
    )
    new_scores = score("later.csv")
    np.testing.assert_allclose(
        new_scores.filter(like="probability"), posteriors, atol=1e-9
    )
    np.testing.assert_allclose(new_scores.log_density, log_densities, atol=1e-6)
    assert (
        list(new_scores.prediction) == list(posteriors.argmax(axis=1))
        and new_scores.is_unlikely[2]
    )
    training_scores = score("staged", staged=True)
    assert (
        list(training_scores.sort_values("log_density").is_unlikely)
        == [True] * 4 + [False] * 246
    )


def test_saved_kmeans_scores_new_and_header_only_files(spark, paths, score, tmp_path):
    train_stage(spark, paths.features, paths.result, ModelSettings("KMeans", k=3))
    centroids = load_trained(spark, paths.features, paths.result).centres.points
    nearest = squared_distances(
        build_feature_matrix(SCORING_TABLE.slice(0, 3), fitted=TRAINING_TABLE),
        centroids,
    ).argmin(axis=1)
    assert list(score("later.csv").prediction) == list(nearest)
    (tmp_path / "none.csv").write_text("id,x,y,zone\n")
    assert score("none.csv").empty


def test_stored_vector_metadata_contains_feature_names(spark, paths):
    attrs = (
        spark.read.parquet(paths.features)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]
    )
    assert [attr["name"] for attr in attrs["binary"] + attrs["numeric"]] == [
        "zone=n",
        "zone=7",
        "x",
        "y",
    ]


def test_scoring_rejects_missing_model_or_mismatched_features(
    spark, paths, score, tmp_path
):
    with pytest.raises(UnfinishedError):
        score("later.csv")
    train_stage(spark, paths.features, paths.result, ModelSettings("KMeans", k=2))
    feature_stage(spark, paths.staged, paths.features, FeatureSettings("zone"))
    with pytest.raises(ValueError, match="was not fitted on"):
        score("later.csv")
    assert not (tmp_path / "scored").exists()


def test_single_cluster_has_no_runner_up(spark, paths):
    Path(paths.csv).write_text("id,x\n1,0.5\n2,0.5\n")
    ingest_stage(spark, paths.csv, paths.staged)
    feature_stage(spark, paths.staged, paths.features, FEATURE_SETTINGS)
    train_stage(
        spark,
        paths.features,
        paths.result,
        ModelSettings("KMeans", k=2, principal_components=1),
    )
    assert sorted(explain_result(spark, paths.features, paths.result).collect()) == [
        (key, 0.5, 0, None, None, None) for key in (1, 2)
    ]
