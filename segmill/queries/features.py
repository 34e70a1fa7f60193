"""Queries that inspect a table's feature encoding and compare new batches with the training data."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from segmill.functions import sql
from segmill.functions.vectors import explode_slots, explode_nonzero_slots
from segmill.operators import levels
from segmill.operators.coding import FeatureCoding, FeatureSettings
from segmill.operators.drift import slot_drift, find_unseen_levels
from segmill.operators.manifest import Manifest
from segmill.operators.moments import column_moments, impute
from segmill.operators.roles import (
    ALL_NUMBER_TYPES,
    cast_ints_to_double,
    fill_missing_strings,
    role_report,
)
from segmill.operators.vocabulary import Vocabulary
from segmill.plans.statistics import FeatureStatistics
from segmill.queries.common import (
    SETTINGS,
    featurize_table,
    fit_table_coding,
    union_table_reports,
    load_table_with_roles,
)
from segmill.runtime import create_local_df
from segmill.sources.incremental import Delivery
from segmill.sources.saved import load_coding, save_coding
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table

_TABLES_WITH_STRINGS = ("campaign_contacts", "voyage_passengers", "member_profiles")


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each column's role, feature position and missing values for four tables."""
    tables = (*_TABLES_WITH_STRINGS, "digit_images")
    return union_table_reports(
        spark,
        tables,
        lambda table: role_report(*load_table_with_roles(spark, sf_dir, table)),
    )


def numeric_column_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each numeric member column's missing count, imputation mean and standard deviation used for scaling."""
    members, roles = load_table_with_roles(spark, sf_dir, "member_profiles")
    stats_rows = [
        (
            name,
            stats.present,
            stats.rows - stats.present,
            stats.fill_mean,
            stats.deviation,
        )
        for name, stats in column_moments(members, roles.numeric).items()
    ]
    schema = "column_name string, present_rows bigint, missing_rows bigint, fill_mean double, deviation double"
    return create_local_df(spark, stats_rows, schema)


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numeric passenger columns as doubles, each with a mean-imputed copy."""
    passengers, roles = load_table_with_roles(spark, sf_dir, "voyage_passengers")
    means = {
        name: stats.fill_mean
        for name, stats in column_moments(passengers, roles.numeric).items()
    }
    return impute(
        cast_ints_to_double(
            passengers.select(*roles.passthrough, roles.target, *roles.numeric)
        ),
        means,
    )


def scale_numeric_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each passenger's numeric features scaled to unit standard deviation, one row per slot."""
    return _scale_numeric_columns(
        load_table(spark, sf_dir, "voyage_passengers"), SETTINGS["voyage_passengers"]
    )


def featurize_all_number_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale the numeric member columns, including the opt-in bigint, smallint, tinyint, float and decimal types."""
    settings = replace(SETTINGS["member_profiles"], number_types=ALL_NUMBER_TYPES)
    return _scale_numeric_columns(
        load_table(spark, sf_dir, "member_profiles"), settings
    ).drop("slot")


def fill_unknown_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing values in the contacts' string columns with ``unknown``, leaving the target unchanged."""
    contacts, roles = load_table_with_roles(spark, sf_dir, "campaign_contacts")
    return fill_missing_strings(
        contacts.select(*roles.passthrough, *roles.categorical, roles.target),
        roles.categorical,
    )


def cardinality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each string column's exact cardinality and whether it is encoded, for three tables."""
    return _report_string_columns(spark, sf_dir, levels.gate_report)


def cardinality_gate_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the :func:`cardinality_gate` check using sketches, with exact counts only near the threshold."""
    return _report_string_columns(spark, sf_dir, levels.estimated_gate_report)


def frequent_levels_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report categories covering roughly 1% of rows or more in three tables, including high-cardinality columns."""
    return _report_string_columns(spark, sf_dir, levels.frequent_levels)


def category_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the encoded member categories with row counts and ranks; each column's last category has no slot."""
    _, vocabulary = _load_table_with_vocabulary(spark, sf_dir, "member_profiles")
    return (
        vocabulary.table(spark).withColumn("is_last", col("slot").isNull()).drop("slot")
    )


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category's frequency rank for each member and encoded column."""
    members, vocabulary = _load_table_with_vocabulary(spark, sf_dir, "member_profiles")
    return vocabulary.coded_cells(members, "member_id").drop("hot_slot")


def one_hot_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active one-hot slot for each contact and encoded column, or null for the dropped last category."""
    contacts, vocabulary = _load_table_with_vocabulary(
        spark, sf_dir, "campaign_contacts"
    )
    encoded_df = vocabulary.coded_cells(contacts, "contact_id")
    return encoded_df.drop("level_index").withColumn("width", lit(vocabulary.width))


def featurize_strings_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's active one-hot slots. The table has free text and no numeric features."""
    documents = load_table(spark, sf_dir, "documents")
    coding = FeatureCoding.fit(documents, SETTINGS["documents"])
    encoded_df = coding.vocabulary.coded_cells(documents, "doc_id").filter(
        "hot_slot IS NOT NULL"
    )
    return encoded_df.selectExpr(
        "doc_id", "hot_slot AS slot", "column_name", f"{coding.width} AS width"
    )


def feature_slot_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each slot in the contacts' feature vectors to its source feature, for model interpretation."""
    return fit_table_coding(spark, sf_dir, "campaign_contacts").layout(spark)


def featurize_wide_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's non-zero slots. The table has 784 sparse numeric columns."""
    return explode_nonzero_slots(
        featurize_table(spark, sf_dir, "digit_images"), "features", "image_id"
    )


def featurize_awkward_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's non-zero slots. The table has a growing vocabulary and constant, empty and nested columns."""
    features = featurize_table(spark, sf_dir, "member_profiles")
    manifest = Manifest.of(features)
    return explode_nonzero_slots(features, manifest.vector, "member_id").withColumn(
        "width", lit(manifest.width)
    )


def apply_fitted_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new contacts' non-zero slots using a saved encoding, dropping rows with unseen categories."""
    path = create_scratch_folder(spark, "coding")
    save_coding(spark, fit_table_coding(spark, sf_dir, "campaign_contacts"), path)
    features = load_coding(spark, path).encode(
        load_table(spark, sf_dir, "new_contacts")
    )
    return explode_nonzero_slots(features, "features", "contact_id")


def unseen_category_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report unseen categories in the new contacts and how many rows scoring would drop for each."""
    _, vocabulary = _load_table_with_vocabulary(spark, sf_dir, "campaign_contacts")
    return find_unseen_levels(load_table(spark, sf_dir, "new_contacts"), vocabulary)


def refresh_fitted_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the slot layout after merging the new contacts into saved statistics; the duplicate batch is ignored."""
    path = create_scratch_folder(spark, "statistics")
    settings = SETTINGS["campaign_contacts"]
    for table in ("campaign_contacts", "new_contacts", "new_contacts"):
        FeatureStatistics(spark, path, settings).add(
            Delivery(table), load_table(spark, sf_dir, table)
        )
    return FeatureStatistics(spark, path, settings).coding().layout(spark)


def feature_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each slot's mean between the training contacts and the new contacts to show when a refit is needed."""
    return slot_drift(
        load_table(spark, sf_dir, "new_contacts"),
        fit_table_coding(spark, sf_dir, "campaign_contacts"),
    )


def _load_table_with_vocabulary(
    spark: SparkSession, sf_dir: str, table: str
) -> tuple[DataFrame, Vocabulary]:
    df, roles = load_table_with_roles(spark, sf_dir, table)
    return df, Vocabulary.fit(df, roles.categorical)


def _report_string_columns(
    spark: SparkSession,
    sf_dir: str,
    report_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    def build_report(table: str) -> DataFrame:
        df, roles = load_table_with_roles(spark, sf_dir, table)
        return report_fn(df, roles.categorical)

    return union_table_reports(spark, _TABLES_WITH_STRINGS, build_report)


def _scale_numeric_columns(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    numeric_df = df.drop(*settings.roles(df.schema).categorical)
    coding = FeatureCoding.fit(numeric_df, settings)
    name_expr = sql.name_at([scale.column for scale in coding.scales], "slot")
    slots_df = explode_slots(
        coding.encode(numeric_df), "features", *settings.passthrough
    )
    return slots_df.selectExpr(
        *settings.passthrough, "slot", f"{name_expr} AS column_name", "value"
    )
