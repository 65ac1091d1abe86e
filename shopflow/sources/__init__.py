"""Readers and writers: Parquet exports, CSV files and warehouse tables."""
