"""Read the raw tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import RAW_SCHEMAS


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_pattern(data_dir: str, name: str) -> str:
    """A path pattern that matches raw table ``name`` only, which may be one file or a folder of files.

    File streams take a single file only by a pattern.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))
