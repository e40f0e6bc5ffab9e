"""Parquet tables stored as ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; later selects and filters prune the scan."""
    return spark.read.parquet(table_path(base, name))
