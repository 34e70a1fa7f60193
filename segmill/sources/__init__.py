"""Readers and writers for CSV files, Parquet tables and saved models."""
