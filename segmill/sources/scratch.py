"""Scratch folders on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from segmill.sources.files import Folder, join

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Materializes a DataFrame to a table and returns a DataFrame backed by that table.
Store = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Folder(spark, _shared_folder(spark)).make_temporary(f"segmill-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage."""
    return _stored(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str, **write_options: str
) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = count()
    with Folder(spark, _shared_folder(spark)).temporary(f"segmill-{purpose}") as folder:
        yield lambda rows: _stored(
            rows, join(folder, f"table-{next(table_ids)}"), **write_options
        )


def _stored(rows: DataFrame, path: str, **write_options: str) -> DataFrame:
    rows.write.mode("append").options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ValueError(f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share")
