"""Tests for the Gaussian mixture queries against reference densities computed without Spark."""

import zlib

import numpy as np
import pandas as pd
import pytest

from segmill.queries import mixtures, steps
from segmill.queries.common import fit_table_coding
from tests.support import (
    adjusted_rand,
    assert_equal_points_agree,
    assert_informative_components,
    assert_clusters_converged,
    estimate_mixture_parameters,
    build_feature_matrix,
    build_imputed_matrix,
    normalised_mutual_information,
    posteriors_and_log_densities,
    read_arrow,
    total_explained_variance_ratio,
)


@pytest.fixture(scope="module")
def flowers(tables):
    return read_arrow(tables, "flower_samples").sort_by("sample_id")


@pytest.fixture(scope="module")
def scaled(flowers):
    return build_feature_matrix(flowers, ["species"])


@pytest.fixture(scope="module")
def centimetres(flowers):
    return build_imputed_matrix(
        flowers, ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    )


@pytest.fixture(scope="module")
def passengers(tables):
    return build_feature_matrix(
        read_arrow(tables, "voyage_passengers").sort_by("passenger_id"), ["survived"]
    )


@pytest.fixture(scope="module")
def guess(tables):
    components = (
        read_arrow(tables, "flower_guesses").sort_by("component_id").to_pydict()
    )
    parameters = (
        np.array(components["weight"]),
        np.array(components["centre"]),
        np.reshape(components["covariance"], (-1, 4, 4)),
    )
    return np.array(components["component_id"]), parameters


def to_sorted_pandas(df, *keys):
    return df.toPandas().sort_values(list(keys), ignore_index=True)


def extract_mixture_parameters(params_pdf, component_col="component"):
    params_pdf, num_features = (
        params_pdf.sort_values([component_col, "slot_i", "slot_j"]),
        params_pdf.slot_i.max() + 1,
    )
    weights, means, covariances = (
        params_pdf[name].to_numpy().reshape(-1, num_features, num_features)
        for name in ("weight", "centre", "covariance")
    )
    return weights[:, 0, 0], means[:, :, 0], covariances


def single_gaussian_log_likelihood(points):
    return posteriors_and_log_densities(
        points, *estimate_mixture_parameters(points, np.ones((len(points), 1)))
    )[1].mean()


def assert_maximum_likelihood(points, weights, means, covariances):
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    np.testing.assert_array_equal(covariances, covariances.transpose(0, 2, 1))
    assert np.linalg.eigvalsh(covariances).min() > 0
    np.testing.assert_allclose(weights @ means, points.mean(axis=0))
    second_moments = np.tensordot(
        weights, covariances + means[:, :, None] * means[:, None, :], 1
    )
    np.testing.assert_allclose(
        second_moments, points.T @ points / len(points), rtol=1e-5, atol=2e-6
    )
    posteriors, log_densities = posteriors_and_log_densities(
        points, weights, means, covariances
    )
    assert log_densities.mean() > single_gaussian_log_likelihood(points) + 0.1
    return posteriors, log_densities


def test_fitted_components_are_em_fixed_point(spark, tables, scaled):
    parameters = extract_mixture_parameters(
        mixtures.gmm_fit_components(spark, tables).toPandas()
    )
    posteriors, log_densities = assert_maximum_likelihood(scaled, *parameters)
    assert posteriors.shape[1] == 3
    assert (
        posteriors_and_log_densities(
            scaled, *estimate_mixture_parameters(scaled, posteriors)
        )[1].mean()
        < log_densities.mean() + 1e-4
    )


def test_soft_memberships_are_stable_after_em_step(spark, tables, scaled):
    result = to_sorted_pandas(mixtures.gmm_soft_memberships(spark, tables), "sample_id")
    posteriors = result.filter(like="probability").to_numpy()
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)
    np.testing.assert_array_equal(result.prediction, posteriors.argmax(axis=1))
    assert_equal_points_agree(scaled, posteriors)
    assert_informative_components(scaled, result.prediction, 3)
    next_posteriors, _ = posteriors_and_log_densities(
        scaled, *estimate_mixture_parameters(scaled, posteriors)
    )
    assert np.abs(next_posteriors - posteriors).mean() < 0.02


def test_k_sweep_selects_lowest_bic(spark, tables, scaled):
    result = mixtures.gmm_k_sweep(spark, tables).toPandas()
    for k, params_pdf in result.groupby("k"):
        posteriors, log_densities = assert_maximum_likelihood(
            scaled, *extract_mixture_parameters(params_pdf)
        )
        assert posteriors.shape[1] == k
        np.testing.assert_allclose(params_pdf.log_likelihood, log_densities.sum())
        np.testing.assert_allclose(
            params_pdf.bic, (15 * k - 1) * np.log(len(scaled)) - 2 * log_densities.sum()
        )
    bic_by_k = result.groupby("k").bic.first()
    assert list(bic_by_k.index) == [2, 3, 4, 5, 6]
    assert set(result.k[result.is_best]) == {bic_by_k.idxmin()}


def test_holdout_selects_k_without_leaking_into_encoding_or_model(
    spark, tables, flowers
):
    holdout_mask = np.array(
        [
            zlib.crc32(str(key).encode()) % 5 == 0
            for key in flowers["sample_id"].to_pylist()
        ]
    )
    points = build_feature_matrix(
        flowers, ["species"], fitted=flowers.filter(~holdout_mask)
    )
    result = mixtures.gmm_heldout_k(spark, tables).toPandas()
    for _, params_pdf in result.groupby("k"):
        _, log_densities = assert_maximum_likelihood(
            points[~holdout_mask], *extract_mixture_parameters(params_pdf)
        )
        np.testing.assert_allclose(params_pdf.train_score, log_densities.mean())
        _, log_densities = posteriors_and_log_densities(
            points[holdout_mask], *extract_mixture_parameters(params_pdf)
        )
        np.testing.assert_allclose(params_pdf.heldout_score, log_densities.mean())
    scores = result.groupby("k").heldout_score.first()
    assert list(scores.index) == [2, 3, 4, 5, 6] and set(result.k[result.is_best]) == {
        scores.idxmax()
    }


@pytest.mark.filterwarnings("ignore::segmill.operators.coding.ColumnLeftOutWarning")
def test_diagonal_gmm_on_member_profiles_uses_all_features(spark, tables):
    def run_em_step(weights, means, variances):
        posteriors, log_densities = posteriors_and_log_densities(
            points, weights, means, map(np.diag, variances)
        )
        weights, means, covariances = estimate_mixture_parameters(points, posteriors)
        return (
            posteriors,
            log_densities.mean(),
            (weights, means, covariances.diagonal(0, 1, 2) + 1e-6),
        )

    members = read_arrow(tables, "member_profiles")
    points = build_feature_matrix(members)
    layout = fit_table_coding(spark, tables, "member_profiles").layout(spark).toPandas()
    result = (
        mixtures.gmm_huge_vocabulary(spark, tables)
        .toPandas()
        .merge(layout, on=["column_name", "level_text"])
    )
    weights, means, variances, cluster_sizes = (
        result.pivot(index="component", columns="slot", values=name).to_numpy()
        for name in ("weight", "centre", "variance", "cluster_rows")
    )
    assert means.shape == (10, points.shape[1]) and weights[
        :, 0
    ].sum() == pytest.approx(1)
    np.testing.assert_allclose(weights[:, 0] @ means, points.mean(axis=0))
    posteriors, mean_log_likelihood, next_parameters = run_em_step(
        weights[:, 0], means, variances
    )
    assert list(cluster_sizes[:, 0]) == list(
        np.bincount(posteriors.argmax(axis=1), minlength=10)
    )
    assert cluster_sizes.any(axis=1).sum() >= 5
    assert run_em_step(*next_parameters)[1] < mean_log_likelihood + 0.01
    assert (
        mean_log_likelihood
        > run_em_step([1], [points.mean(axis=0)], [points.var(axis=0) + 1e-6])[1] + 0.1
    )


def test_warm_start_matches_reference_em(spark, tables, centimetres, guess):
    _, expected_parameters = guess
    previous_log_likelihood = -np.inf
    for _ in range(100):
        posteriors, log_densities = posteriors_and_log_densities(
            centimetres, *expected_parameters
        )
        expected_parameters = estimate_mixture_parameters(centimetres, posteriors)
        if abs(log_densities.sum() - previous_log_likelihood) <= 0.01:
            break
        previous_log_likelihood = log_densities.sum()
    for actual, expected in zip(
        extract_mixture_parameters(
            mixtures.gmm_warm_start(spark, tables).toPandas(), "component_id"
        ),
        expected_parameters,
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_posteriors_of_supplied_mixture_match_reference(
    spark, tables, centimetres, guess
):
    component_ids, parameters = guess
    posteriors, _ = posteriors_and_log_densities(centimetres, *parameters)
    result = to_sorted_pandas(
        mixtures.gmm_posteriors(spark, tables), "sample_id", "component_id"
    )
    np.testing.assert_array_equal(
        result.component_id, np.tile(component_ids, len(centimetres))
    )
    np.testing.assert_allclose(
        result.probability, posteriors.ravel(), rtol=0, atol=5.1e-7
    )
    np.testing.assert_array_equal(
        result.prediction,
        component_ids[posteriors.argmax(axis=1)].repeat(len(component_ids)),
    )


def test_outliers_have_lowest_log_densities(spark, tables, flowers, centimetres, guess):
    component_ids, parameters = guess
    posteriors, log_densities = posteriors_and_log_densities(centimetres, *parameters)
    outlier_indices = log_densities.round(9).argsort(kind="stable")[:100]
    result = to_sorted_pandas(mixtures.gmm_unlikely_rows(spark, tables), "rank_no")
    assert list(result.rank_no) == list(range(1, 101))
    np.testing.assert_array_equal(
        result.sample_id, flowers["sample_id"].to_numpy()[outlier_indices]
    )
    np.testing.assert_allclose(result.log_density, log_densities[outlier_indices])
    np.testing.assert_array_equal(
        result.prediction, component_ids[posteriors.argmax(axis=1)][outlier_indices]
    )


def test_species_agreement_metrics_match_reference(
    spark, tables, flowers, centimetres, guess
):
    clusters = posteriors_and_log_densities(centimetres, *guess[1])[0].argmax(axis=1)
    labelled = pd.DataFrame(
        {"cluster": clusters, "species": flowers["species"].to_pylist()}
    ).dropna()
    (scores,) = mixtures.cluster_target_agreement(spark, tables).collect()
    assert scores.labelled_rows == len(labelled)
    assert scores.purity == pytest.approx(
        labelled.value_counts().groupby("cluster").max().sum() / len(labelled)
    )
    assert scores.adjusted_rand == pytest.approx(
        adjusted_rand(labelled.cluster, labelled.species)
    )
    assert scores.nmi == pytest.approx(
        normalised_mutual_information(labelled.cluster, labelled.species)
    )


def test_kmeans_and_gmm_are_compared_on_same_rows(spark, tables, passengers):
    result = to_sorted_pandas(
        mixtures.compare_kmeans_gmm(spark, tables), "passenger_id"
    )
    assert_clusters_converged(passengers, result.kmeans_cluster, 3)
    assert_informative_components(passengers, result.gmm_cluster, 3)
    np.testing.assert_allclose(
        result.adjusted_rand, adjusted_rand(result.kmeans_cluster, result.gmm_cluster)
    )


def test_images_are_clustered_on_principal_components(spark, tables):
    points = build_feature_matrix(
        read_arrow(tables, "digit_images").sort_by("image_id"), ["label"]
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    result = to_sorted_pandas(
        mixtures.cluster_digits_reduced_gmm(spark, tables), "image_id"
    )
    np.testing.assert_allclose(
        result.kept_variance,
        (singular_values[:8] ** 2).sum() / (singular_values**2).sum(),
    )
    assert_equal_points_agree(points, result.prediction.to_numpy())
    assert result.prediction.nunique() >= 5
    assert (
        total_explained_variance_ratio(
            left_vectors[:, :8] * singular_values[:8], result.prediction
        )
        > 0.2
    )


def test_default_gmm_on_images_does_not_collapse(spark, tables):
    (diagnostics,) = mixtures.gmm_collapse_check(spark, tables).collect()
    assert (diagnostics.row_count, diagnostics.width) == (
        len(read_arrow(tables, "digit_images")),
        784,
    )
    assert not diagnostics.collapsed and diagnostics.reason is None
    assert diagnostics.clusters_used >= 5 and diagnostics.mean_top_probability > 0.5


def test_stored_customer_features_give_informative_components(spark, tables):
    points = build_feature_matrix(read_arrow(tables, "customer").sort_by("c_custkey"))
    result = to_sorted_pandas(
        steps.cluster_stored_customers(spark, tables), "c_custkey"
    )
    assert_informative_components(points, result.prediction, 5)


def test_covariances_stay_nonsingular_with_one_hot_features(spark, tables, passengers):
    parameters = extract_mixture_parameters(
        steps.passenger_components(spark, tables).toPandas()
    )
    posteriors, _ = assert_maximum_likelihood(passengers, *parameters)
    result = to_sorted_pandas(
        steps.likeliest_passenger_components(spark, tables), "passenger_id"
    )
    np.testing.assert_array_equal(result.prediction, posteriors.argmax(axis=1))
    np.testing.assert_allclose(result.probability, posteriors.max(axis=1), rtol=1e-6)
