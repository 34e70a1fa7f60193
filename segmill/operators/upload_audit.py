"""Audit how uploaded CSV lines would be parsed on ingest, across all datasets at once.

Fields are named by position from the header of the dataset's first file. As on ingest, empty or
missing fields are null and extra fields are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, posexplode

from segmill.functions import csv_fields
from segmill.operators.lookup import Lookup
from segmill.runtime import collect_bounded, create_local_df, ensure_min_partitions
from segmill.sources import uploads

_COLUMN_KEY = ["dataset", "field_no"]
_MAX_MIXED_COLUMNS = 500_000


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` that fits all values, per dataset and column."""
    return (
        _explode_header_columns(lines_df)
        .join(_type_rank_ranges(lines_df), _COLUMN_KEY, "left")
        .select(
            *_COLUMN_KEY,
            "column_name",
            csv_fields.type_name(col("lowest"), col("highest")).alias("data_type"),
        )
    )


def find_type_drift(lines_df: DataFrame) -> DataFrame:
    """Return the files and columns whose ``file_type``, inferred per file, differs from the ``dataset_type``."""
    file_ranks_df = _type_rank_ranges(lines_df, "file_id")
    dataset_types_df = file_ranks_df.groupBy(*_COLUMN_KEY).agg(
        csv_fields.type_name(F.min("lowest"), F.max("highest")).alias("dataset_type")
    )
    return (
        file_ranks_df.withColumn(
            "file_type", csv_fields.type_name(col("lowest"), col("highest"))
        )
        .join(
            dataset_types_df.join(_explode_header_columns(lines_df), _COLUMN_KEY),
            _COLUMN_KEY,
        )
        .filter("file_type != dataset_type")
        .select(
            "dataset", "file_id", "field_no", "column_name", "file_type", "dataset_type"
        )
    )


def find_mixed_numeric_columns(lines_df: DataFrame) -> DataFrame:
    """Return columns mixing numeric and non-numeric values, with both counts and the most frequent non-numeric value.

    The first scan only computes counts. Values are then grouped for the mixed columns only, so
    free-text columns are never shuffled.
    """
    is_number = csv_fields.is_number(col("text"))
    counts_df = (
        _explode_fields(lines_df)
        .withColumn("is_number", is_number)
        .groupBy(*_COLUMN_KEY)
        .agg(
            count_if("is_number").alias("number_count"),
            count_if(~col("is_number")).alias("other_count"),
        )
        .filter("number_count > 0 AND other_count > 0")
    )
    mixed_rows = collect_bounded(
        _explode_header_columns(lines_df).join(counts_df, _COLUMN_KEY),
        _MAX_MIXED_COLUMNS,
        "mixed columns",
    )
    schema = "dataset string, field_no int, column_name string, number_count bigint, other_count bigint"
    mixed_df = create_local_df(lines_df.sparkSession, mixed_rows, schema)
    top_markers_df = (
        _explode_fields(
            lines_df.filter(col("dataset").isin([row.dataset for row in mixed_rows]))
        )
        .join(broadcast(mixed_df), _COLUMN_KEY, "semi")
        .filter(~is_number)
        .groupBy(*_COLUMN_KEY, "text")
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("min_by(text, struct(-count, text)) AS top_marker"),
            F.max("count").alias("top_marker_count"),
        )
    )
    return mixed_df.join(top_markers_df, _COLUMN_KEY)


def find_ragged_lines(lines_df: DataFrame) -> DataFrame:
    """Return records with more or fewer fields than their own file's header."""
    field_count = csv_fields.field_count(col("line_text"))
    headers_df = lines_df.filter("line_no = 1").select("file_id", field_count)
    field_count_lookup = Lookup(
        headers_df,
        headers_df.count(),
        entry_bytes=16,
        key_counts=lines_df.groupBy("file_id").count(),
    )
    return (
        field_count_lookup.attach(
            uploads.filter_data_lines(lines_df), col("file_id"), "expected_fields"
        )
        .select(
            "file_id",
            "line_no",
            "dataset",
            "expected_fields",
            field_count.alias("found_fields"),
            "line_text",
        )
        .filter("found_fields != expected_fields")
    )


def _explode_header_columns(lines_df: DataFrame) -> DataFrame:
    return uploads.dataset_headers(lines_df).selectExpr(
        "dataset", "posexplode(column_names) AS (field_no, column_name)"
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per non-empty field, with ``dataset``, ``file_id``, ``field_no`` and ``text``."""
    fields = posexplode(csv_fields.split_raw_fields(col("line_text"))).alias(
        "field_no", "field"
    )
    return (
        ensure_min_partitions(uploads.filter_data_lines(lines_df))
        .select("dataset", "file_id", fields)
        .filter(~col("field").isin("", '"', '""'))
        .select(
            "dataset",
            "file_id",
            "field_no",
            csv_fields.unquoted(col("field")).alias("text"),
        )
    )


def _type_rank_ranges(lines_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    ranked_df = _explode_fields(lines_df).withColumn(
        "rank", csv_fields.type_rank(col("text"))
    )
    return ranked_df.groupBy(*_COLUMN_KEY, *extra_group_cols).agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
