"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from segmill.sources.files import join


def table_path(folder: str, table_name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return join(folder, f"{table_name}.parquet")


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Load the named table from ``folder``."""
    return read_table(spark, table_path(folder, table_name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``."""
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame backed by the new files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
