"""Readers, cleaners and writers: Parquet tables, CSV files, IDX image
files and saved model tables."""
