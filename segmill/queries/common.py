"""Per-table feature settings and shared helpers for the built-in queries."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmill.functions import sql
from segmill.operators.coding import FeatureCoding, FeatureSettings, featurize
from segmill.operators.roles import ColumnRoles
from segmill.operators.segmenter import Segmenter
from segmill.plans.stages import feature_stage
from segmill.runtime import run_concurrently
from segmill.sources import uploads
from segmill.sources.scratch import materialize, create_scratch_folder
from segmill.sources.tables import load_table, table_path

# Target and ID columns per table. All other column roles are inferred from data types.
SETTINGS = {
    "campaign_contacts": FeatureSettings("subscribed", ("contact_id",)),
    "voyage_passengers": FeatureSettings("survived", ("passenger_id",)),
    "flower_samples": FeatureSettings("species", ("sample_id",)),
    "digit_images": FeatureSettings("label", ("image_id",)),
    "member_profiles": FeatureSettings(None, ("member_id",)),
    "documents": FeatureSettings(None, ("doc_id",)),
    "customer": FeatureSettings("c_custkey"),
    "part": FeatureSettings(None, ("p_partkey",)),
    "orders": FeatureSettings(None, ("o_orderkey",)),
    "lineitem": FeatureSettings(None, ("l_orderkey",)),
}


def load_table_with_roles(
    spark: SparkSession, sf_dir: str, table: str
) -> tuple[DataFrame, ColumnRoles]:
    """Load a table and return it with its column roles."""
    df = load_table(spark, sf_dir, table)
    return df, SETTINGS[table].roles(df.schema)


def fit_table_coding(spark: SparkSession, sf_dir: str, table: str) -> FeatureCoding:
    """Fit a feature encoding on an entire table."""
    return FeatureCoding.fit(load_table(spark, sf_dir, table), SETTINGS[table])


def featurize_table(
    spark: SparkSession, sf_dir: str, table: str, *, keep_intermediate: bool = False
) -> DataFrame:
    """Load a table and add its feature vectors."""
    return featurize(
        load_table(spark, sf_dir, table),
        SETTINGS[table],
        keep_intermediate=keep_intermediate,
    )


def materialize_image_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each image's ID, label and feature vector to avoid expensive rescans of the pixel columns."""
    features = featurize_table(spark, sf_dir, "digit_images")
    return materialize(features.select("image_id", "label", "features"), "features")


def write_scratch_features(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Write a table's features to a scratch folder and return its path."""
    path = create_scratch_folder(spark, "features")
    feature_stage(spark, table_path(sf_dir, table), path, SETTINGS[table])
    return path


def write_uploaded_csv_files(spark: SparkSession, sf_dir: str, dataset: str) -> str:
    """Write an uploaded dataset's CSV files to a folder and return its path."""
    return uploads.write_csv_folder(load_table(spark, sf_dir, "csv_lines"), dataset)


def load_contacts_and_personas(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Segmenter]:
    """Return the campaign contacts and a segmenter that uses the analyst-defined personas as centroids."""
    contacts = load_table(spark, sf_dir, "campaign_contacts")
    return contacts, Segmenter.from_personas(
        contacts, load_table(spark, sf_dir, "segment_personas")
    )


def union_table_reports(
    spark: SparkSession, tables: Sequence[str], report_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Build per-table reports concurrently and union them, adding a ``table_name`` column."""
    reports = run_concurrently(spark, [partial(report_fn, table) for table in tables])
    tagged_reports = (
        df.select(lit(table).alias("table_name"), "*")
        for table, df in zip(tables, reports)
    )
    return reduce(DataFrame.unionByName, tagged_reports)


def select_and_cast(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    """Select, rename and cast columns using a mapping from source column to ``"name type"``."""
    targets = {source: target.split() for source, target in column_mapping.items()}
    casts = (
        f"CAST({sql.quoted(source)} AS {data_type}) AS {name}"
        for source, (name, data_type) in targets.items()
    )
    return df.selectExpr(*casts)


def rename_and_cast_by_position(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Rename and cast all columns by position to match a ``"name type, ..."`` schema string."""
    return select_and_cast(
        df, dict(zip(df.columns, schema_ddl.split(", "), strict=True))
    )
