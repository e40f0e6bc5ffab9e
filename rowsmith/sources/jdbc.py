"""Database tables through JDBC.

Credentials and driver options come from the caller in ``properties``; no
connection detail is stored here. Reads select only the requested columns
(pushed down to the database) and, given a numeric column and bounds, read
in parallel ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (only ``columns`` if given)."""
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append every row by plain INSERT (no key check, no upsert)."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
