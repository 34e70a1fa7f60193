"""Queries that run each pipeline step in isolation to show its effect on a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, count

from segmill.functions.vectors import explode_slots, explode_nonzero_slots
from segmill.operators.clustering import (
    ClusterModel,
    ModelSettings,
    cluster_features,
    cluster_table,
)
from segmill.operators.coding import FeatureSettings, featurize
from segmill.operators.em import fit_mixture
from segmill.operators.kmeans import fit_kmeans
from segmill.operators.levels import count_levels
from segmill.operators.manifest import Manifest
from segmill.operators.roles import cast_ints_to_double, fill_missing_strings
from segmill.operators.vocabulary import Vocabulary
from segmill.plans.job import JobPaths, run_job
from segmill.plans.stages import feature_stage, ingest_stage, read_result
from segmill.queries.common import (
    SETTINGS,
    featurize_table,
    rename_and_cast_by_position,
    write_scratch_features,
    write_uploaded_csv_files,
    load_table_with_roles,
)
from segmill.queries.uploads import FLOWER_FIELDS
from segmill.runtime import create_local_df
from segmill.sources.csv_files import read_csv, read_exported_csv, overwrite_csv
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table, read_table, replace_table, table_path


def scan_flower_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the uploaded flower CSV files with a header and schema inference."""
    return rename_and_cast_by_position(
        read_csv(spark, write_uploaded_csv_files(spark, sf_dir, "flowers")),
        FLOWER_FIELDS,
    )


def stage_account_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the uploaded accounts and return the staged columns with their types and the record count."""
    path = create_scratch_folder(spark, "staged")
    record_count = ingest_stage(
        spark, write_uploaded_csv_files(spark, sf_dir, "accounts"), path
    ).facts["record_count"]
    columns = [
        (i, name, dtype, record_count)
        for i, (name, dtype) in enumerate(read_table(spark, path).dtypes)
    ]
    return create_local_df(
        spark,
        columns,
        "field_no int, column_name string, data_type string, record_count bigint",
    )


def scan_passenger_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the passenger table as the feature stage reads it."""
    return load_table(spark, sf_dir, "voyage_passengers")


def replace_contact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the old contacts, then overwrite them with the new contacts and return the result."""
    path = create_scratch_folder(spark, "staged")
    replace_table(load_table(spark, sf_dir, "campaign_contacts"), path)
    return replace_table(load_table(spark, sf_dir, "new_contacts"), path)


def export_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the passengers to CSV in parallel and read them back. The export trims strings."""
    passengers = load_table(spark, sf_dir, "voyage_passengers")
    path = create_scratch_folder(spark, "result")
    overwrite_csv(passengers, path)
    return read_exported_csv(spark, path, passengers.schema)


def store_passenger_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the passenger feature table with all intermediate columns and read back the imputed ones."""
    path = create_scratch_folder(spark, "features")
    table_name = "voyage_passengers"
    feature_stage(
        spark,
        table_path(sf_dir, table_name),
        path,
        SETTINGS[table_name],
        keep_intermediate=True,
    )
    features = read_table(spark, path)
    return features.select(
        "passenger_id",
        *(name for name in features.columns if name.endswith("_imputed"))
    )


def scan_flower_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the stored flower vectors into slots, using the table's manifest to find the vector column."""
    features = read_table(
        spark, write_scratch_features(spark, sf_dir, "flower_samples")
    )
    manifest = Manifest.of(features)
    return explode_slots(features, manifest.vector, *manifest.roles.passthrough)


def numeric_member_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the members' numeric features in slot order: doubles first, then ints."""
    members, roles = load_table_with_roles(spark, sf_dir, "member_profiles")
    return members.select(*roles.passthrough, *roles.numeric)


def categorical_member_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the members' string columns, which are the candidates for encoding."""
    members, roles = load_table_with_roles(spark, sf_dir, "member_profiles")
    return members.select(*roles.passthrough, *roles.categorical)


def passengers_with_doubles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast every int column of the passenger table, including the target, to double."""
    return cast_ints_to_double(load_table(spark, sf_dir, "voyage_passengers"))


def filled_member_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the members' string columns with ``unknown``."""
    members, roles = load_table_with_roles(spark, sf_dir, "member_profiles")
    return fill_missing_strings(
        members.select(*roles.passthrough, *roles.categorical), roles.categorical
    )


def scorable_new_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new contacts whose encoded columns contain only levels seen in the old contacts."""
    contacts, roles = load_table_with_roles(spark, sf_dir, "campaign_contacts")
    new_contacts = load_table(spark, sf_dir, "new_contacts")
    indexed_df, index_columns = Vocabulary.fit(contacts, roles.categorical).index(
        new_contacts, skip_unseen=True
    )
    return indexed_df.drop(*index_columns)


def count_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count contact rows, including duplicates. The cardinality check compares level counts to this total."""
    return load_table(spark, sf_dir, "campaign_contacts").agg(
        count("*").alias("row_count")
    )


def count_document_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact cardinality of each string column in the documents, comparing full strings."""
    documents, roles = load_table_with_roles(spark, sf_dir, "documents")
    level_counts = count_levels(documents, roles.categorical).levels
    return create_local_df(
        spark, level_counts.items(), "column_name string, level_count bigint"
    )


def imputed_flower_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all slots of the flower vectors after imputation and before scaling."""
    return explode_slots(
        featurize_table(spark, sf_dir, "flower_samples", keep_intermediate=True),
        "imputed",
        "sample_id",
    )


def scaled_member_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the members' numeric slots, each divided by its column's standard deviation."""
    features = featurize(
        numeric_member_columns(spark, sf_dir), SETTINGS["member_profiles"]
    )
    return explode_slots(features, "features", "member_id")


def numeric_line_item_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select, cast, impute and scale the numeric line item columns, and return the non-zero slots."""
    items, roles = load_table_with_roles(spark, sf_dir, "lineitem")
    return explode_nonzero_slots(
        featurize(items.drop(*roles.categorical), SETTINGS["lineitem"]),
        "features",
        "l_orderkey",
    )


def indexed_part_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the level's frequency rank for each part and encoded column. Many brands are tied."""
    parts, roles = load_table_with_roles(spark, sf_dir, "part")
    return (
        Vocabulary.fit(parts, roles.categorical)
        .coded_cells(parts, "p_partkey")
        .drop("hot_slot")
    )


def one_hot_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact's active one-hot slot for ``job``. The least frequent job has no slot."""
    jobs = load_table(spark, sf_dir, "campaign_contacts").select("contact_id", "job")
    return explode_nonzero_slots(featurize(jobs), "features", "contact_id")


def category_part_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active slots of the parts' one-hot vectors, concatenated in schema order."""
    return explode_nonzero_slots(
        featurize_table(spark, sf_dir, "part", keep_intermediate=True),
        "category",
        "p_partkey",
    )


def category_member_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select, fill, cardinality-check, index and encode the members' string columns, and return the active slots."""
    features = featurize(
        categorical_member_columns(spark, sf_dir), SETTINGS["member_profiles"]
    )
    return explode_nonzero_slots(features, "features", "member_id")


def passenger_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-zero slots of the assembled passenger vectors: one-hot features first, then numeric."""
    return explode_nonzero_slots(
        featurize_table(spark, sf_dir, "voyage_passengers"), "features", "passenger_id"
    )


def order_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Featurize the orders based on their schema alone and return the non-zero slots."""
    return explode_nonzero_slots(
        featurize_table(spark, sf_dir, "orders"), "features", "o_orderkey"
    )


def order_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=5) on the orders and return the cluster centres."""
    return fit_kmeans(
        featurize_table(spark, sf_dir, "orders"), 5, ModelSettings.seed
    ).centres.table(spark)


def nearest_flower_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=3) and return each flower's nearest centre and the squared distance to it."""
    features = featurize_table(spark, sf_dir, "flower_samples")
    scored_df = ClusterModel.fit(features, ModelSettings("KMeans", k=3)).assign(
        features, distance="squared_distance"
    )
    return scored_df.select("sample_id", "prediction", "squared_distance")


def passenger_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Gaussian mixture (k=3) on the passengers, including one-hot slots, and return its parameters."""
    return fit_mixture(
        featurize_table(spark, sf_dir, "voyage_passengers"), 3, ModelSettings.seed
    ).mixture.table(spark)


def likeliest_passenger_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Gaussian mixture (k=3) and return each passenger's most likely component and its probability."""
    features = featurize_table(spark, sf_dir, "voyage_passengers")
    scored_df = ClusterModel.fit(features, ModelSettings("GMM", k=3)).assign(
        features, probability="probability"
    )
    return scored_df.select(
        "passenger_id", "prediction", array_max("probability").alias("probability")
    )


def readable_part_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each part's raw numeric values, filled strings and k-means cluster (k=4)."""
    features = featurize_table(spark, sf_dir, "part")
    return ClusterModel.fit(features, ModelSettings("KMeans", k=4)).result(features)


def cluster_stored_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the customers with a Gaussian mixture (k=5), using only their stored feature table."""
    return cluster_features(
        read_table(spark, write_scratch_features(spark, sf_dir, "customer")),
        ModelSettings("GMM", k=5),
    )


def cluster_line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the line items with k-means (k=6) without writing intermediate files."""
    return cluster_table(
        load_table(spark, sf_dir, "lineitem"),
        ModelSettings("KMeans", k=6),
        SETTINGS["lineitem"],
    )


def cluster_account_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end k-means job (k=4) on the uploaded accounts. Date and bigint columns are ignored."""
    paths = JobPaths.under(
        create_scratch_folder(spark, "job"),
        write_uploaded_csv_files(spark, sf_dir, "accounts"),
    )
    run_job(
        spark,
        paths,
        ModelSettings("KMeans", k=4),
        FeatureSettings("is_active", ("account_id",)),
    )
    return read_result(spark, paths.result).select(
        "account_id", "is_active", "prediction"
    )
