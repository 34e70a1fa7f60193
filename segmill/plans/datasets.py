"""Stage each uploaded dataset as its own Parquet table."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from segmill.functions import sql
from segmill.plans.stages import ingest_stage
from segmill.runtime import collect_bounded, run_concurrently, create_local_df
from segmill.sources import uploads
from segmill.sources.files import join
from segmill.sources.tables import read_table


def staged_path(staging_dir: str, dataset: str) -> str:
    """Return a dataset's path under ``staging_dir``. The name is URL-encoded to prevent path traversal."""
    return join(staging_dir, f"dataset-{quote(dataset, safe='')}")


def stage_datasets(lines_df: DataFrame, staging_dir: str) -> DataFrame:
    """Overwrite one table per dataset under ``staging_dir`` and report its file, column, record and null counts."""
    spark = lines_df.sparkSession
    csv_paths = uploads.write_csv_folders(lines_df)

    def stage_dataset(dataset: str, file_count: int) -> tuple:
        if dataset not in csv_paths:
            raise ValueError(f"dataset {dataset!r} has no file with a header line")
        path = staged_path(staging_dir, dataset)
        report = ingest_stage(spark, csv_paths[dataset], path)
        staged_df = read_table(spark, path)
        null_flags = sql.array(
            f"{sql.quoted(name)} IS NULL" for name in staged_df.columns
        )
        null_counts_df = staged_df.selectExpr(
            f"size(array_remove({null_flags}, false)) AS gaps"
        )
        ((null_count,),) = null_counts_df.agg(F.sum("gaps")).collect()
        return (
            dataset,
            file_count,
            len(staged_df.columns),
            report.facts["record_count"],
            null_count or 0,
        )

    file_counts_df = lines_df.groupBy("dataset").agg(count_distinct("file_id"))
    dataset_rows = collect_bounded(file_counts_df, uploads.MAX_DATASETS, "datasets")
    return create_local_df(
        spark,
        run_concurrently(spark, [partial(stage_dataset, *row) for row in dataset_rows]),
        "dataset string, file_count bigint, column_count int, record_count bigint, null_count bigint",
    )
