"""Tests for fitting and scoring k-means, Gaussian mixtures and PCA on synthetic clusters and degenerate data."""

import numpy as np
import pytest
from pyspark.ml.clustering import GaussianMixture, KMeans

from segmill import (
    ClusterModel,
    FeatureSettings,
    ModelSettings,
    cluster_table,
    featurize,
)
from segmill.operators import assembly, em, kmeans, points, scoring
from segmill.operators.centres import Centres
from segmill.operators.clustering import CollapseWarning
from segmill.operators.mixture import Mixture
from segmill.operators.reduction import PrincipalAxes
from segmill.operators.seeding import initialize_centres
from tests.support import (
    adjusted_rand,
    assert_clusters_converged,
    cluster_means,
    build_feature_matrix,
    get_physical_plan,
    make_gaussian_blobs,
    make_points_table,
    posteriors_and_log_densities,
    squared_distances,
    make_unscaled_features,
    collect_feature_vectors,
)


@pytest.fixture(params=["generated code", "dense batches", "sparse batches"])
def any_scorer(request, monkeypatch):
    if request.param != "generated code":
        monkeypatch.setattr(scoring, "TERMS_PER_MODEL", 0)
    if request.param == "sparse batches":
        monkeypatch.setattr(assembly, "DENSE_SLOTS", 0)


def compute_expected_scores(samples, mixture):
    return posteriors_and_log_densities(
        samples, mixture.weights, mixture.means, mixture.covariances
    )


def collect_predictions(result_df):
    return [row[-1] for row in result_df.orderBy("id").collect()]


@pytest.mark.parametrize("algorithm", ["KMeans", "GMM"])
@pytest.mark.parametrize("width", [2, 80])
def test_recovers_ground_truth_clusters(spark, algorithm, width):
    samples, labels = make_gaussian_blobs([2500, 400, 100], width, gap=40)
    result_df = cluster_table(
        make_points_table(spark, samples),
        ModelSettings(algorithm, k=3),
        FeatureSettings("id"),
    )
    assert adjusted_rand(collect_predictions(result_df), labels) == 1


def test_seeded_fit_is_independent_of_partitioning_and_fan_in(spark, monkeypatch):
    samples, _ = make_gaussian_blobs([3000, 3000], 3, gap=0.5)

    def fit_models(num_partitions):
        features_df = make_unscaled_features(spark, samples, num_partitions)
        stopping = points.Stopping(3, 0)
        return (
            kmeans.fit_kmeans(features_df, 4, -5, stopping).centres,
            em.fit_mixture(features_df, 3, 3, stopping).mixture,
        )

    centres, mixture = fit_models(1)
    monkeypatch.setattr(points, "FAN_IN", 3)
    other_centres, other_mixture = fit_models(5 * spark.sparkContext.defaultParallelism)
    np.testing.assert_allclose(other_centres.points, centres.points)
    np.testing.assert_allclose(other_mixture.covariances, mixture.covariances)


def test_runs_with_shared_passes_match_separate_fits(spark):
    features_df = make_unscaled_features(
        spark, make_gaussian_blobs([2000, 1000], 2, gap=1)[0]
    )
    runs = [(2, 3), (5, 4)]
    for shared_fit, (k, seed) in zip(kmeans.fit_kmeans_runs(features_df, runs), runs):
        np.testing.assert_allclose(
            shared_fit.centres.points,
            kmeans.fit_kmeans(features_df, k, seed).centres.points,
        )


def test_centre_initialization_selects_single_outlier(spark):
    samples = np.vstack(
        [np.random.default_rng(0).normal(size=(20_000, 2)), [[5000, 5000]]]
    )
    with points.cached_points(make_unscaled_features(spark, samples)) as cached:
        ((centres, candidates),) = cached.fit_together(
            [initialize_centres(cached.origin, cached.unit, 3, 3)], 64
        )
    assert len(centres) == 3 and len(candidates) == 13
    np.testing.assert_allclose((centres + cached.origin).max(axis=0), 5000)


def test_fits_stop_only_at_tolerance_or_max_iterations(spark):
    features_df = make_unscaled_features(
        spark, np.random.default_rng(1).normal(size=(20_000, 3)), partitions=1
    )
    assert (
        kmeans.fit_kmeans(features_df, 6, 3).iterations
        == kmeans.KMEANS_STOPPING.max_iterations
    )
    assert em.fit_mixture(features_df, 4, 3, points.Stopping(30, 0.01)).iterations == 30
    converged = kmeans.fit_kmeans(features_df, 6, 3, points.Stopping(20, 0.05))
    fits = [
        kmeans.fit_kmeans(
            features_df, 6, 3, points.Stopping(converged.iterations - offset, 0)
        )
        for offset in (2, 1, 0)
    ]
    previous_delta, last_delta = np.linalg.norm(
        np.diff([fit.centres.points for fit in fits], axis=0), axis=2
    ).max(axis=1)
    assert previous_delta > 0.05 >= last_delta
    converged = em.fit_mixture(features_df, 4, 3, points.Stopping(30, 20))
    fits = [
        em.fit_mixture(
            features_df, 4, 3, points.Stopping(converged.iterations - offset, 0)
        )
        for offset in (3, 2, 1)
    ]
    previous_delta, last_delta = np.diff([fit.log_likelihood for fit in fits])
    assert previous_delta > 20 >= last_delta


def test_fit_unpersists_cached_rdds(spark):
    kmeans.fit_kmeans(make_unscaled_features(spark, [[0], [1], [5]]), 2, 3)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_evicted_blocks_are_recomputed_from_source(spark):
    samples, _ = make_gaussian_blobs([500], 2)
    with points.cached_points(make_unscaled_features(spark, samples)) as cached:
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        (total,) = cached.aggregate(
            points.AggregationPass(lambda block: (block.numbers.sum(axis=0),), ()), 16
        )
    np.testing.assert_allclose(total, samples.sum(axis=0))


def test_fit_quality_is_no_worse_than_mllib(spark):
    features_df = make_unscaled_features(
        spark, make_gaussian_blobs([3000, 1500, 500], 3, gap=2)[0]
    )
    mllib_error = KMeans(k=3, seed=3).fit(features_df).summary.trainingCost
    assert kmeans.fit_kmeans(features_df, 3, 3).squared_error < 1.001 * mllib_error
    mllib_likelihood = (
        GaussianMixture(k=3, seed=3).fit(features_df).summary.logLikelihood
    )
    assert (
        em.fit_mixture(features_df, 3, 3).log_likelihood
        > mllib_likelihood - 0.001 * 5000
    )


def test_rare_points_form_separate_clusters_despite_many_duplicates(spark):
    features_df = make_unscaled_features(spark, [[0, 0]] * 9000 + [[0, 1e-3], [9, 9]])
    assert sorted(kmeans.fit_kmeans(features_df, 3, 3).cluster_rows) == [1, 1, 9000]


@pytest.mark.parametrize("fit", [kmeans.fit_kmeans, em.fit_mixture])
def test_cluster_count_is_capped_by_distinct_points(spark, fit):
    assert sorted(
        fit(make_unscaled_features(spark, [[1, 2]] * 4 + [[3, 2]]), 5, 3).cluster_rows
    ) == [1, 4]
    assert fit(make_unscaled_features(spark, [[1, 2]] * 4), 5, 3).cluster_rows == (4,)


def test_kmeans_is_numerically_stable_with_large_offset(spark, any_scorer):
    samples, labels = make_gaussian_blobs([200, 200], 2)
    features_df = make_unscaled_features(spark, samples + 1e9)
    fit = kmeans.fit_kmeans(features_df, 2, 3)
    assert (
        adjusted_rand(
            collect_predictions(fit.centres.assign(features_df, "features")), labels
        )
        == 1
    )
    assert fit.squared_error == pytest.approx(
        ((samples - cluster_means(samples, labels)[labels]) ** 2).sum()
    )


def test_large_vocabularies_are_fitted_in_sparse_form(spark):
    df = spark.range(4000).selectExpr(
        "id", "STRING(id % 400) AS code", "id % 3 + sin(id) / 20 AS x"
    )
    result_df = cluster_table(df, ModelSettings("KMeans", k=3), FeatureSettings("id"))
    assert_clusters_converged(
        build_feature_matrix(df.toArrow()), collect_predictions(result_df), 3
    )


def test_wide_vector_centres_are_independent_of_vector_format_and_partitioning(spark):
    df = spark.range(4000).selectExpr(
        "id", "STRING(id * id % 601) AS code", "STRING(id % 5) AS tag", "sin(id) AS x"
    )
    fit = kmeans.fit_kmeans(featurize(df.coalesce(1)), 4, 3)
    samples = build_feature_matrix(df.toArrow())
    assert samples.shape[1] > 256
    repartitioned_fit = kmeans.fit_kmeans(featurize(df.repartition(7)), 4, 3)
    np.testing.assert_allclose(
        repartitioned_fit.centres.points, fit.centres.points, atol=1e-12
    )
    initial_centres = Centres(samples[:4])
    sparse_fit, dense_fit = (
        kmeans.refine_centres(features_df, initial_centres)
        for features_df in (featurize(df), make_unscaled_features(spark, samples))
    )
    assert (
        sparse_fit.cluster_rows == dense_fit.cluster_rows
        and sparse_fit.squared_error == pytest.approx(dense_fit.squared_error)
    )
    np.testing.assert_allclose(
        sparse_fit.centres.points, dense_fit.centres.points, atol=1e-12
    )


def test_fit_from_scratch_matches_for_sparse_and_dense_vectors(spark, monkeypatch):
    df = spark.range(900).selectExpr("STRING(id * id % 13) AS code", "sin(id) AS x")
    dense_fit = kmeans.fit_kmeans(featurize(df), 4, 3)
    monkeypatch.setattr(assembly, "DENSE_SLOTS", 0)
    np.testing.assert_allclose(
        kmeans.fit_kmeans(featurize(df), 4, 3).centres.points, dense_fit.centres.points
    )


def test_diagonal_mixture_recovers_clusters_that_differ_only_in_rare_levels(spark):
    code_columns = (
        f"concat(id % 2, '-', pmod(xxhash64(id, {i}), 1500)) AS code_{i}"
        for i in range(4)
    )
    df = spark.range(40_000).selectExpr("id", *code_columns)
    assert df.groupBy("code_0").count().toPandas()["count"].max() < 0.001 * 40_000
    features_df = featurize(df)
    model = ClusterModel.fit(features_df, ModelSettings(k=2, covariance="diagonal"))
    assert model.clusters.means.shape == (2, 4 * 2999)
    predictions = collect_predictions(
        ClusterModel.from_document(model.to_document())
        .assign(features_df)
        .select("id", "prediction")
    )
    assert adjusted_rand(predictions, np.arange(40_000) % 2) > 0.99


def test_diagonal_mixture_is_a_fixed_point_of_dense_em_update(spark):
    columns = (
        "id",
        "STRING(id * id % 7) AS code",
        "1e9 + id % 3 * 4 + sin(id) AS x",
        "2D AS fixed",
    )
    features_df = featurize(spark.range(600).selectExpr(*columns))
    fit = em.fit_diagonal_mixture(features_df, 3, 3)
    samples = collect_feature_vectors(features_df)
    weights = fit.mixture.weights
    means = fit.mixture.means
    variances = fit.mixture.variances
    posteriors, log_densities = posteriors_and_log_densities(
        samples, weights, means, map(np.diag, variances)
    )
    assert fit.log_likelihood == pytest.approx(log_densities.sum())
    for responsibilities, mean, variance in zip(posteriors.T, means, variances):
        np.testing.assert_allclose(
            mean, np.average(samples, 0, responsibilities), rtol=0, atol=0.01
        )
        np.testing.assert_allclose(
            variance,
            np.average((samples - mean) ** 2, 0, responsibilities) + em.RIDGE,
            rtol=0.01,
        )


def test_refine_centres_preserves_ids_breaks_ties_by_order_and_allows_empty_clusters(
    spark,
):
    initial_centres = Centres(np.array([[0.0], [2.0], [50.0]]), ids=(10, 20, 2**40))
    fit = kmeans.refine_centres(
        make_unscaled_features(spark, [[0], [1], [1], [3.1]]), initial_centres
    )
    assert fit.centres.ids == initial_centres.ids and fit.cluster_rows == (3, 1, 0)
    np.testing.assert_allclose(fit.centres.points, [[2 / 3], [3.1], [50]])


def test_nearest_centres_match_brute_force(spark, any_scorer):
    samples = np.random.default_rng(2).poisson(0.7, size=(300, 5)) * 1.5
    centres = Centres(
        np.random.default_rng(3).normal(size=(4, 5))[[0, 1, 1, 2, 3]],
        ids=(5, 6, 7, 8, 2**40),
    )
    scored_rows = (
        centres.assign(
            make_unscaled_features(spark, samples), "features", distance="gap"
        )
        .orderBy("id")
        .collect()
    )
    distances = squared_distances(samples, centres.points)
    assert [row.prediction for row in scored_rows] == [
        centres.ids[i] for i in distances.argmin(axis=1)
    ]
    np.testing.assert_allclose([row.gap for row in scored_rows], distances.min(axis=1))


def test_posteriors_match_brute_force_with_extreme_outliers(spark, any_scorer):
    samples = np.vstack(
        [np.random.default_rng(4).normal(size=(100, 3)), [[1e4, -1e4, 0], [0, 0, 0]]]
    )
    covariances = np.array(
        [
            [[2, 0.5, 0.1], [0.5, 1, 0.2], [0.1, 0.2, 1]],
            [[1, 0, 0.3], [0, 3, 0], [0.3, 0, 1]],
            np.eye(3),
        ]
    )
    parameters = np.array([0.2, 0.5, 0.3]), np.eye(3), covariances
    scored_df = Mixture(*parameters).assign(
        make_unscaled_features(spark, samples), "features", "best", "odds", "total"
    )
    scored_rows = scored_df.orderBy("id").collect()
    posteriors, log_densities = posteriors_and_log_densities(samples, *parameters)
    np.testing.assert_allclose(
        [row.odds for row in scored_rows], posteriors, atol=1e-12
    )
    np.testing.assert_allclose([row.total for row in scored_rows], log_densities)
    assert [row.best for row in scored_rows] == list(posteriors.argmax(axis=1))


def test_reported_likelihood_matches_returned_mixture(spark):
    samples = np.column_stack(
        [make_gaussian_blobs([300, 200], 2, gap=2)[0], np.full(500, 4.0)]
    )
    fit = em.fit_mixture(make_unscaled_features(spark, samples), 2, 3)
    posteriors, log_densities = compute_expected_scores(samples, fit.mixture)
    assert fit.log_likelihood == pytest.approx(log_densities.sum())
    assert fit.mean_top_probability == pytest.approx(posteriors.max(axis=1).mean())
    assert (
        fit.cluster_rows == tuple(np.bincount(posteriors.argmax(axis=1)))
        and fit.collapse is None
    )


def test_detects_collapse_to_uniform_posteriors_or_single_cluster(spark):
    samples = np.random.default_rng(5).normal(size=(500, 2))
    identical_components = Mixture(
        np.full(2, 0.5), np.zeros((2, 2)), np.array([np.eye(2)] * 2)
    )
    assert (
        "even"
        in em.refine_mixture(
            make_unscaled_features(spark, samples), identical_components
        ).collapse
    )
    with pytest.warns(CollapseWarning, match="one cluster"):
        ClusterModel.fit(
            make_unscaled_features(spark, np.vstack([samples, [[1e3, 1e3]]])),
            ModelSettings(k=2),
        )


def test_distant_component_stays_empty_with_positive_weight(spark):
    initial_mixture = Mixture(
        np.full(2, 0.5), np.array([[0.0], [1e6]]), np.ones((2, 1, 1))
    )
    fit = em.refine_mixture(
        make_unscaled_features(spark, [[0], [1], [2]]), initial_mixture
    )
    assert fit.cluster_rows == (3, 0) and fit.mixture.weights.min() > 0


def test_unregularised_fit_handles_singular_covariance_from_duplicates(spark):
    samples = np.vstack(
        [np.full((200, 2), 6.1), np.random.default_rng(8).normal(size=(400, 2))]
    )
    initial_mixture = Mixture(
        np.full(2, 0.5), np.array([[0.0, 0], [5, 5]]), np.array([np.eye(2)] * 2)
    )
    fit = em.refine_mixture(
        make_unscaled_features(spark, samples), initial_mixture, ridge=0
    )
    assert fit.cluster_rows == (400, 200)
    np.testing.assert_allclose(
        fit.mixture.covariances[0], np.cov(samples[200:].T, bias=True), rtol=1e-9
    )


def test_principal_axes_match_svd(spark):
    samples = np.random.default_rng(6).normal(size=(400, 6)) * [9, 5, 3, 1, 1, 0] + 1e6
    features_df = make_unscaled_features(spark, samples)
    axes = PrincipalAxes.fit(features_df, 2)
    left_vectors, singular_values, _ = np.linalg.svd(
        samples - samples.mean(axis=0), full_matrices=False
    )
    assert axes.kept_variance == pytest.approx(
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum()
    )
    np.testing.assert_allclose(
        np.abs(collect_feature_vectors(axes.project(features_df))),
        np.abs(left_vectors * singular_values)[:, :2],
        atol=1e-7,
    )


def test_small_models_score_in_the_jvm_without_a_shuffle(spark):
    df = spark.range(200).selectExpr("sin(id) AS x", "STRING(id % 4) AS tag")
    for algorithm in ("KMeans", "GMM"):
        plan = get_physical_plan(cluster_table(df, ModelSettings(algorithm, k=3)))
        assert "Python" not in plan and "Exchange" not in plan


def test_input_column_named_prediction_is_treated_as_a_feature(spark):
    df = spark.range(20).selectExpr(
        "id / 2 AS prediction", "id / 3 AS features", "id / 4 AS slot_0"
    )
    result_df = cluster_table(df, ModelSettings("KMeans", k=2))
    assert result_df.columns == [*df.columns, "prediction_"]
    assert result_df.drop("prediction_").collect() == df.collect()


def test_rejects_sample_with_fewer_than_k_rows(spark):
    df = make_points_table(spark, np.arange(6.0)[:, None])
    with pytest.raises(ValueError, match="leaves fewer than 5 rows"):
        cluster_table(
            df, ModelSettings("KMeans", k=5, sample_share=0.01), FeatureSettings("id")
        )


@pytest.mark.parametrize(
    "wrong",
    [{"algorithm": "kmeans"}, {"k": 1}, {"k": "3"}, {"seed": 2**63}]
    + [{"sample_share": 0}, {"principal_components": 0}, {"covariance": "tied"}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ModelSettings(**wrong)


def test_rejects_input_with_no_features_no_rows_or_too_many_features(spark):
    with pytest.raises(ValueError, match="no column that gives a feature"):
        cluster_table(spark.range(10))
    with pytest.raises(ValueError, match="no rows"):
        kmeans.fit_kmeans(make_unscaled_features(spark, [[1], [2]]).limit(0), 2, 3)
    with pytest.raises(ValueError, match="too large to broadcast"):
        cluster_table(spark.range(30_000).selectExpr("STRING(id % 3000)"))
