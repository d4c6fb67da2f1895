"""Readers and writers: Parquet tables, CSV files, named tables, message logs, metric files."""
