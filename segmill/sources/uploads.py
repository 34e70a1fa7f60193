"""Helpers for uploaded CSV files stored as a table with one row per line.

The columns are ``dataset``, ``file_id``, ``line_no`` (1-based; line 1 is the header) and ``line_text``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, transform

from segmill.functions import csv_fields
from segmill.runtime import collect_bounded, create_local_df
from segmill.sources.files import join
from segmill.sources.scratch import create_scratch_folder

# Write a single column verbatim by setting every special character to one that cannot occur within a line.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_DATASETS = 100_000


def filter_by_dataset(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Return the lines that belong to ``dataset``."""
    return lines_df.filter(col("dataset") == dataset)


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and blank lines."""
    return lines_df.filter(_is_record())


def dataset_headers(lines_df: DataFrame) -> DataFrame:
    """Return each dataset's lowest ``file_id`` that has a header, with its ``header`` and ``column_names``."""
    return (
        lines_df.filter("line_no = 1")
        .groupBy("dataset")
        .agg(
            F.min("file_id").alias("file_id"),
            min_by("line_text", "file_id").alias("header"),
        )
        .withColumn(
            "column_names",
            transform(csv_fields.split_raw_fields(col("header")), csv_fields.unquoted),
        )
    )


def first_header(lines_df: DataFrame) -> str:
    """Return the header with the lowest ``file_id`` from a single dataset's lines."""
    header_row = (
        lines_df.filter("line_no = 1").orderBy("file_id").select("line_text").first()
    )
    if header_row is None:
        raise ValueError("the dataset has no file with a header line")
    return header_row.line_text


def append_csv_files(
    lines_df: DataFrame, folder: str, header: str | None = None
) -> None:
    """Append a single dataset's lines to ``folder`` as CSV files, each starting with the header.

    Each task writes the lines it reads, so there is no shuffle and a large upload is split into many
    files. Records never span lines, so the output contains exactly the uploaded records.
    """
    header = first_header(lines_df) if header is None else header
    filter_data_lines(lines_df).select("line_text").toDF(header).write.mode(
        "append"
    ).options(header=True, **_VERBATIM_CSV_OPTIONS).csv(folder)


def write_csv_folder(lines_df: DataFrame, dataset: str) -> str:
    """Write one dataset to a new scratch folder as CSV files and return the folder path."""
    folder = create_scratch_folder(lines_df.sparkSession, "uploads")
    append_csv_files(filter_by_dataset(lines_df, dataset), folder)
    return folder


def write_csv_folders(lines_df: DataFrame) -> dict[str, str]:
    """Like :func:`write_csv_folder`, but write every dataset that has a header, using two scans in total."""
    spark = lines_df.sparkSession
    folder = create_scratch_folder(lines_df.sparkSession, "uploads")
    header_rows = collect_bounded(
        dataset_headers(lines_df).select("dataset", "header"), MAX_DATASETS, "datasets"
    )
    dataset_ids_df = create_local_df(
        spark,
        [(row.dataset, i) for i, row in enumerate(header_rows)],
        "dataset string, number int",
    )
    broadcast_headers = spark.sparkContext.broadcast(
        [row.header for row in header_rows]
    )

    def prepend_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for batch in batches:
            new_ids = sorted(set(batch["number"].unique().to_pylist()) - seen_ids)
            seen_ids.update(new_ids)
            yield pa.record_batch(
                [
                    new_ids,
                    [False] * len(new_ids),
                    [broadcast_headers.value[i] for i in new_ids],
                ],
                batch.schema,
            )
            yield batch.filter(batch["is_record"])

    flagged_df = lines_df.join(broadcast(dataset_ids_df), "dataset").select(
        "number", _is_record().alias("is_record"), "line_text"
    )
    output_df = flagged_df.mapInArrow(
        prepend_headers, flagged_df.schema
    ).sortWithinPartitions("number", "is_record")
    output_df.drop("is_record").write.mode("append").option(
        "maxRecordsPerFile", 0
    ).partitionBy("number").text(folder)
    return {
        row.dataset: join(folder, f"number={i}") for i, row in enumerate(header_rows)
    }


def _is_record() -> Column:
    return (col("line_no") != 1) & ~csv_fields.is_blank(col("line_text"))
