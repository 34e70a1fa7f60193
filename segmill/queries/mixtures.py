"""Gaussian mixture model (GMM) fitting and scoring queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode_outer, row_number

from segmill.operators.agreement import agreement_scores
from segmill.operators.clustering import ClusterModel, ModelSettings, warn_if_collapsed
from segmill.operators.coding import FeatureCoding
from segmill.operators.em import fit_mixture, fit_mixture_runs, refine_mixture
from segmill.operators.mixture import PARAMETERS_SCHEMA, Mixture, mean_log_densities
from segmill.operators.segmenter import Segmenter
from segmill.queries.common import SETTINGS, featurize_table, materialize_image_vectors
from segmill.runtime import run_concurrently, create_local_df
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table, replace_table

_SEED = ModelSettings.seed


def gmm_fit_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a GMM (k=3) on the flowers and return its weights, means and full covariances in scaled units."""
    fit = fit_mixture(featurize_table(spark, sf_dir, "flower_samples"), 3, _SEED)
    return fit.mixture.table(spark).withColumn(
        "component", col("component").cast("int")
    )


def gmm_soft_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flower's membership probabilities under a fitted GMM (k=3) to identify ambiguous assignments."""
    features_df = featurize_table(spark, sf_dir, "flower_samples")
    scored_df = ClusterModel.fit(features_df, ModelSettings("GMM", k=3)).assign(
        features_df, probability="probability"
    )
    probability_exprs = (
        f"coalesce(get(probability, {i}), 0D) AS probability_{i}" for i in range(3)
    )
    return scored_df.selectExpr("sample_id", *probability_exprs, "prediction")


def gmm_k_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit GMMs on the flowers for k from 2 to 6 and flag the one with the lowest Bayesian information criterion."""
    k_values = range(2, 7)
    fits = fit_mixture_runs(
        featurize_table(spark, sf_dir, "flower_samples"), [(k, _SEED) for k in k_values]
    )
    best_fit = min(fits, key=lambda fit: fit.bic)
    records = [
        (k, *parameters, fit.log_likelihood, fit.bic, fit is best_fit)
        for k, fit in zip(k_values, fits)
        for parameters in fit.mixture.parameters()
    ]
    schema = f"k int, {PARAMETERS_SCHEMA}, log_likelihood double, bic double, is_best boolean"
    return create_local_df(spark, records, schema).withColumn(
        "component", col("component").cast("int")
    )


def gmm_heldout_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit GMMs for k from 2 to 6 on 80% of the flowers and flag the one with the highest holdout log-likelihood."""
    flowers_df = load_table(spark, sf_dir, "flower_samples")
    k_values = range(2, 7)
    is_holdout = expr("crc32(CAST(sample_id AS STRING)) % 5 = 0")
    encoder = FeatureCoding.fit(
        flowers_df.filter(~is_holdout), SETTINGS["flower_samples"]
    )
    fits = fit_mixture_runs(
        encoder.encode(flowers_df.filter(~is_holdout)), [(k, _SEED) for k in k_values]
    )
    scores = mean_log_densities(
        encoder.encode(flowers_df.filter(is_holdout)),
        "features",
        [fit.mixture for fit in fits],
    )
    best_k = k_values[0] if None in scores else k_values[scores.index(max(scores))]
    records = [
        (k, *parameters, fit.log_likelihood / fit.row_count, score, k == best_k)
        for k, fit, score in zip(k_values, fits, scores)
        for parameters in fit.mixture.parameters()
    ]
    schema = f"k int, {PARAMETERS_SCHEMA}, train_score double, heldout_score double, is_best boolean"
    return create_local_df(spark, records, schema).withColumn(
        "component", col("component").cast("int")
    )


def gmm_huge_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a diagonal-covariance GMM (k=10) on all member features, write predictions and return the components."""
    members_df = load_table(spark, sf_dir, "member_profiles")
    segmenter = Segmenter.fit(
        members_df, ModelSettings(covariance="diagonal"), SETTINGS["member_profiles"]
    )
    replace_table(
        segmenter.predict(members_df).select("member_id", "prediction"),
        create_scratch_folder(spark, "result"),
    )
    cluster_size = (
        get(lit(list(segmenter.model.cluster_rows)), "component")
        .cast("bigint")
        .alias("cluster_rows")
    )
    components_df = segmenter.model.clusters.table(spark).join(
        segmenter.coding.layout(spark), "slot"
    )
    return components_df.select(
        "component",
        "column_name",
        "level_text",
        "weight",
        "centre",
        "variance",
        cluster_size,
    )


def gmm_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the predefined flower GMM by unregularised expectation-maximisation, with features in centimetres."""
    features_df, initial_mixture = _load_flowers_and_initial_mixture(spark, sf_dir)
    fit = refine_mixture(features_df, initial_mixture, ridge=0)
    return fit.mixture.table(spark).withColumnRenamed("component", "component_id")


def gmm_posteriors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flower's component posteriors (six decimals) and most likely component under the predefined GMM."""
    features_df, initial_mixture = _load_flowers_and_initial_mixture(spark, sf_dir)
    scored_df = initial_mixture.assign(features_df, "features", probability="shares")
    return scored_df.select(
        "sample_id", "prediction", posexplode_outer("shares").alias("position", "share")
    ).select(
        "sample_id",
        get(lit(list(initial_mixture.ids)), "position")
        .cast("bigint")
        .alias("component_id"),
        F.round("share", 6).alias("probability"),
        "prediction",
    )


def gmm_unlikely_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 lowest-density flowers under the predefined GMM, which may be data errors or new species."""
    features_df, initial_mixture = _load_flowers_and_initial_mixture(spark, sf_dir)
    sort_columns = ["log_density", "sample_id"]
    outliers_df = (
        initial_mixture.assign(features_df, "features", log_density="log_density")
        .orderBy(*sort_columns)
        .limit(100)
    )
    rank = row_number().over(Window.orderBy(*sort_columns))
    return outliers_df.select(
        "sample_id", rank.alias("rank_no"), "log_density", "prediction"
    )


def cluster_target_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between the predefined GMM's predictions and the flower species labels."""
    features_df, initial_mixture = _load_flowers_and_initial_mixture(spark, sf_dir)
    return agreement_scores(
        initial_mixture.assign(features_df, "features"), "prediction", "species"
    )


def compare_kmeans_gmm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each passenger's k-means and GMM clusters, with the adjusted Rand index between the two clusterings."""
    features_df = featurize_table(spark, sf_dir, "voyage_passengers")
    kmeans_model, gmm_model = run_concurrently(
        spark,
        [
            lambda: ClusterModel.fit(features_df, ModelSettings("KMeans", k=3)),
            lambda: ClusterModel.fit(features_df, ModelSettings("GMM", k=3)),
        ],
    )
    comparison_df = gmm_model.assign(
        kmeans_model.assign(features_df, "kmeans_cluster"), "gmm_cluster"
    )
    (scores,) = agreement_scores(
        comparison_df, "kmeans_cluster", "gmm_cluster"
    ).collect()
    adjusted_rand = lit(scores.adjusted_rand).alias("adjusted_rand")
    return comparison_df.select(
        "passenger_id", "kmeans_cluster", "gmm_cluster", adjusted_rand
    )


def cluster_digits_reduced_gmm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the images with a GMM (k=10) on eight principal components and report the explained variance."""
    features_df = materialize_image_vectors(spark, sf_dir)
    model = ClusterModel.fit(features_df, ModelSettings(principal_components=8))
    explained_variance = lit(model.axes.kept_variance).alias("kept_variance")
    return model.assign(features_df).select(
        "image_id", "label", explained_variance, "prediction"
    )


def gmm_collapse_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of diagnostics for the default GMM fitted on the images, warning if it has collapsed."""
    fit = fit_mixture(
        featurize_table(spark, sf_dir, "digit_images"), ModelSettings.k, _SEED
    )
    warn_if_collapsed(fit)
    diagnostics = {
        "row_count bigint": fit.row_count,
        "width int": fit.mixture.means.shape[1],
        "components int": len(fit.cluster_rows),
        "clusters_used int": sum(size > 0 for size in fit.cluster_rows),
        "largest_cluster_share double": max(fit.cluster_rows) / fit.row_count,
        "mean_top_probability double": fit.mean_top_probability,
        "collapsed boolean": fit.collapse is not None,
        "reason string": fit.collapse,
    }
    return create_local_df(spark, [list(diagnostics.values())], ", ".join(diagnostics))


def _load_flowers_and_initial_mixture(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Mixture]:
    """Load the imputed, unscaled flower features and the predefined GMM, both in centimetres."""
    flowers_df = load_table(spark, sf_dir, "flower_samples")
    features_df = (
        FeatureCoding.fit(flowers_df, SETTINGS["flower_samples"])
        .unscaled()
        .encode(flowers_df)
    )
    return features_df, Mixture.from_table(load_table(spark, sf_dir, "flower_guesses"))
