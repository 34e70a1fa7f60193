"""Built-in queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Each ``_sql`` module provides DuckDB SQL equivalents of the deterministic queries in its sibling module.
"""
