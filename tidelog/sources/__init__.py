"""Readers and writers for data and job state: Parquet tables, small files and databases."""
