"""K-means clustering and model selection queries."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmill.operators.agreement import match_cluster_ids
from segmill.operators.centres import Centres
from segmill.operators.clustering import (
    ClusterModel,
    ModelSettings,
    cluster_features,
    cluster_table,
)
from segmill.operators.coding import FeatureSettings, featurize
from segmill.operators.grouped_kmeans import GroupedKMeans
from segmill.operators.histories import get_latest_records, aggregate_owner_histories
from segmill.operators.kmeans import fit_kmeans, fit_kmeans_runs, refine_centres
from segmill.operators.levels import LevelGate
from segmill.operators.manifest import Manifest
from segmill.operators.roles import ALL_NUMBER_TYPES
from segmill.operators.segmenter import DISTANCE, SEGMENT, Segmenter
from segmill.queries.common import (
    SETTINGS,
    load_contacts_and_personas,
    featurize_table,
    union_table_reports,
    materialize_image_vectors,
    load_table_with_roles,
)
from segmill.runtime import create_local_df
from segmill.sources.saved import load_segmenter, save_segmenter
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table

_SEED = ModelSettings.seed


def segment_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the raw customer table into five segments."""
    return cluster_table(
        load_table(spark, sf_dir, "customer"),
        ModelSettings("KMeans", k=5),
        SETTINGS["customer"],
    )


def segment_prospects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the latest version of each contact by prospect and cluster the prospects into six segments."""
    measures = ["age", "balance", "duration_s", "yearly_spend"]
    batches = [
        load_table(spark, sf_dir, table).select(
            "contact_id", "prospect_id", "contacted_at", *measures
        )
        for table in ("campaign_contacts", "new_contacts")
    ]
    prospects_df = aggregate_owner_histories(
        get_latest_records(batches, "contact_id"),
        "prospect_id",
        "contacted_at",
        measures,
    )
    feature_settings = FeatureSettings(
        passthrough=("prospect_id",), number_types=ALL_NUMBER_TYPES
    )
    segmenter = Segmenter.fit(
        prospects_df, ModelSettings("KMeans", k=6), feature_settings
    )
    return segmenter.predict(prospects_df).withColumnRenamed(
        "event_count", "contact_count"
    )


def cluster_digits_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each image to one of ten clusters; the label is passed through and not used for training."""
    features_df = materialize_image_vectors(spark, sf_dir)
    model = ClusterModel.fit(features_df, ModelSettings("KMeans", k=10))
    return model.assign(features_df).select("image_id", "label", "prediction")


def cluster_with_level_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster members (k=6), excluding categorical columns with more than 50 levels and warning about them."""
    settings = replace(SETTINGS["member_profiles"], gate=LevelGate(max_levels=50))
    features_df = featurize(load_table(spark, sf_dir, "member_profiles"), settings)
    result_df = cluster_features(features_df, ModelSettings("KMeans", k=6))
    return result_df.select(
        "member_id", lit(Manifest.of(features_df).width).alias("width"), "prediction"
    )


def kmeans_fit_on_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=6) on a 10% random sample and assign every contact to a cluster."""
    settings = ModelSettings("KMeans", k=6, sample_share=0.1)
    contacts_df = load_table(spark, sf_dir, "campaign_contacts")
    segmenter = Segmenter.fit(contacts_df, settings, SETTINGS["campaign_contacts"])
    return segmenter.predict(contacts_df, skip_unseen=False).select(
        "contact_id", "prediction"
    )


def kmeans_fit_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=6) on the contacts and return scaled centres and cluster sizes, one row per cluster and slot."""
    fit = fit_kmeans(featurize_table(spark, sf_dir, "campaign_contacts"), 6, _SEED)
    records = [
        (cluster_no, slot, value, fit.cluster_rows[cluster_no])
        for (cluster_no, slot), value in np.ndenumerate(fit.centres.points)
    ]
    return create_local_df(
        spark, records, "cluster_no int, slot int, centre double, cluster_rows bigint"
    )


def kmeans_centres_in_table_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return three passenger cluster centres in original units: years, fares and category proportions."""
    passengers_df = load_table(spark, sf_dir, "voyage_passengers")
    segmenter = Segmenter.fit(
        passengers_df, ModelSettings("KMeans", k=3), SETTINGS["voyage_passengers"]
    )
    return segmenter.coding.decode(segmenter.centres.table(spark), "centre")


def kmeans_k_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return flower cluster centres, sizes and squared error for each k from 2 to 10, to help select k."""
    features_df = featurize_table(spark, sf_dir, "flower_samples")
    k_values = range(2, 11)
    records = [
        (k, cluster_no, *centre, fit.cluster_rows[cluster_no], fit.squared_error)
        for k, fit in zip(
            k_values, fit_kmeans_runs(features_df, [(k, _SEED) for k in k_values])
        )
        for cluster_no, centre in enumerate(fit.centres.points)
    ]
    feature_ddl = ", ".join(
        f"{name} double" for name in Manifest.of(features_df).roles.numeric
    )
    return create_local_df(
        spark,
        records,
        f"k int, cluster_no int, {feature_ddl}, cluster_rows bigint, squared_error double",
    )


def kmeans_best_of_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return contact cluster centres (k=6) and squared error for five seeds, flagging the lowest-error run."""
    seeds = range(3, 8)
    fits = fit_kmeans_runs(
        featurize_table(spark, sf_dir, "campaign_contacts"),
        [(6, seed) for seed in seeds],
    )
    best_fit = min(fits, key=lambda fit: fit.squared_error)
    records = [
        (seed, cluster_no, slot, value, fit.squared_error, fit is best_fit)
        for seed, fit in zip(seeds, fits)
        for (cluster_no, slot), value in np.ndenumerate(fit.centres.points)
    ]
    schema = "seed int, cluster_no int, slot int, centre double, squared_error double, is_best boolean"
    return create_local_df(spark, records, schema)


def kmeans_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment contacts with k-means initialised from the personas and run to convergence or 20 iterations."""
    contacts_df, personas = load_contacts_and_personas(spark, sf_dir)
    features_df = personas.coding.encode(contacts_df, skip_unseen=False)
    fit = refine_centres(features_df, personas.centres)
    return (
        personas.with_centres(fit.centres)
        .nearest(contacts_df)
        .select("contact_id", SEGMENT, DISTANCE)
    )


def refit_keep_segment_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact's persona and refitted segments, relabelling new clusters to minimise ID changes."""
    contacts_df, personas = load_contacts_and_personas(spark, sf_dir)
    segment_ids = personas.centres.ids
    new_centres = fit_kmeans(
        personas.coding.encode(contacts_df, skip_unseen=False), len(segment_ids), _SEED
    ).centres
    baseline_df = personas.nearest(contacts_df, "old_segment_id", None)
    comparison_df = personas.with_centres(new_centres).nearest(
        baseline_df, "cluster_no", None
    )
    matched_ids = match_cluster_ids(
        comparison_df,
        "cluster_no",
        "old_segment_id",
        len(new_centres.points),
        segment_ids,
    )
    reassigned_df = personas.with_centres(
        Centres(new_centres.points, matched_ids)
    ).nearest(baseline_df, "new_segment_id", None)
    return reassigned_df.select("contact_id", "old_segment_id", "new_segment_id")


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score existing and new contacts with a saved and reloaded model, dropping new rows with unseen categories."""
    contacts_df = load_table(spark, sf_dir, "campaign_contacts")
    path = create_scratch_folder(spark, "model")
    save_segmenter(
        spark,
        Segmenter.fit(
            contacts_df, ModelSettings("KMeans", k=6), SETTINGS["campaign_contacts"]
        ),
        path,
    )
    segmenter = load_segmenter(spark, path)
    return union_table_reports(
        spark,
        ["campaign_contacts", "new_contacts"],
        lambda table: segmenter.predict(load_table(spark, sf_dir, table)).select(
            "contact_id", "prediction"
        ),
    )


def kmeans_per_campaign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster contacts separately per campaign (k=3), scaling numeric features within each campaign."""
    contacts_df, roles = load_table_with_roles(spark, sf_dir, "campaign_contacts")
    numeric_df = contacts_df.select("contact_id", "campaign_id", *roles.numeric)
    return (
        GroupedKMeans("campaign_id", roles.numeric, k=3, seed=_SEED)
        .assign(numeric_df)
        .drop(*roles.numeric)
    )
