"""Ingest incoming CSV files into a staging table and update feature statistics incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from segmill.operators.coding import FeatureSettings
from segmill.plans.statistics import FeatureStatistics
from segmill.sources.csv_files import read_csv_with_schema
from segmill.sources.incremental import Delivery
from segmill.streaming.sinks import append_to_table, merge_batches


def start_csv_ingest(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    staged_path: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append records from CSV files landing in ``inbox`` to the staging table, exactly once.

    Set ``files_per_batch`` to split a backlog into multiple micro-batches that are committed separately.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
    return append_to_table(
        read_csv_with_schema(
            spark, inbox, schema, streaming=True, **rate_limit_options
        ),
        staged_path,
        interval,
    )


def start_statistics(
    stream: DataFrame,
    path: str,
    settings: FeatureSettings = FeatureSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the :class:`FeatureStatistics` at ``path``."""

    def merge_batch(delivery: Delivery, batch_df: DataFrame) -> bool:
        return FeatureStatistics(batch_df.sparkSession, path, settings).add(
            delivery, batch_df
        )

    return merge_batches(stream, path, merge_batch, interval)
