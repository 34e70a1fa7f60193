"""Spark session and execution utilities."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def session_builder(app_name: str = "segmill") -> SparkSession.Builder:
    """Return a builder tuned for the many small jobs in model fitting. The library works with any session."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
        }
    )


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent functions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as model parameters. Reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def create_df_from_arrays(
    spark: SparkSession, arrays: Sequence[np.ndarray], schema_ddl: str
) -> DataFrame:
    """Like :func:`create_local_df`, but broadcast NumPy arrays to a common shape and emit one row per element."""
    schema = StructType.fromDDL(schema_ddl)
    columns = [array.ravel() for array in np.broadcast_arrays(*arrays)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions; otherwise skip the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
