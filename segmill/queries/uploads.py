"""Queries that ingest uploaded CSV files and audit them for issues that would silently change the features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmill.operators import upload_audit
from segmill.plans.datasets import stage_datasets
from segmill.plans.stages import ingest_stage
from segmill.queries.common import rename_and_cast_by_position, write_uploaded_csv_files
from segmill.sources.scratch import create_scratch_folder
from segmill.sources.tables import load_table, read_table, replace_table

# DDL schemas of the uploaded datasets, with fields in header order.
PASSENGER_FIELDS = (
    "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
    "sib_sp int, parch int, ticket string, fare double, cabin string, embarked string"
)
ACCOUNT_FIELDS = (
    "account_id bigint, contract_no string, opened_on date, last_login timestamp_ntz, is_active boolean, "
    "tariff string, visits int, credit double, bytes_used bigint, spare string, rating int"
)
MARKETING_FIELDS = (
    "contact_id bigint, contacted_at timestamp_ntz, age int, job string, marital string, education string, "
    "balance double, channel string, duration_s int, earlier_contacts int, yearly_spend double, "
    "opted_in boolean, note string, subscribed string"
)
FLOWER_FIELDS = (
    "sample_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, "
    "species string"
)


def ingest_csv_to_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the passenger files with schema inference, twice, to show that ingestion overwrites rather than appends."""
    csv_path = write_uploaded_csv_files(spark, sf_dir, "passengers")
    staged_path = create_scratch_folder(spark, "staged")
    for _ in range(2):
        ingest_stage(spark, csv_path, staged_path)
    return rename_and_cast_by_position(read_table(spark, staged_path), PASSENGER_FIELDS)


def ingest_declared_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the accounts with an explicit schema. ``bad_fields`` counts each record's unparseable values."""
    csv_path = write_uploaded_csv_files(spark, sf_dir, "accounts")
    staged_path = create_scratch_folder(spark, "staged")
    ingest_stage(
        spark,
        csv_path,
        staged_path,
        schema=StructType.fromDDL(ACCOUNT_FIELDS),
        misfits="bad_fields",
    )
    return read_table(spark, staged_path)


def ingest_all_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage each dataset as a separate table and return its file, column, record and null counts."""
    return stage_datasets(
        load_table(spark, sf_dir, "csv_lines"), create_scratch_folder(spark, "datasets")
    )


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each dataset's column types, which determine whether and how a column becomes a feature."""
    return upload_audit.infer_column_types(load_table(spark, sf_dir, "csv_lines"))


def csv_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files where a column's inferred type differs from the type inferred for the whole dataset."""
    return upload_audit.find_type_drift(load_table(spark, sf_dir, "csv_lines"))


def numbers_read_as_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find numeric columns read as strings due to markers such as ``NA``, with each column's most frequent marker."""
    return upload_audit.find_mixed_numeric_columns(
        load_table(spark, sf_dir, "csv_lines")
    )


def quarantine_ragged_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return the lines that ingestion would pad or truncate to the header's field count."""
    ragged_df = upload_audit.find_ragged_lines(load_table(spark, sf_dir, "csv_lines"))
    return replace_table(ragged_df, create_scratch_folder(spark, "quarantine"))
