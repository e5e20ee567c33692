"""Readers and writers at the edges: raw Parquet tables, CSV files and YAML drops."""
