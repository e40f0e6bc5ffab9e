"""Line-level operators over many files ``(path, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(value)``: distinct line texts, compared byte for byte."""
    return lines.select(F.col(column).alias("value")).distinct()


def duplicate_lines_across_files(lines: DataFrame, path: str = "path", column: str = "value",
                                 min_files: int = 2) -> DataFrame:
    """``(value, n_files, n_copies)`` for lines found in at least ``min_files`` files.

    Counts per (value, path) first, so a very common line costs one row per
    file in the second aggregation, never one per copy.
    """
    per_file = lines.groupBy(column, path).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_file.groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("_copies").alias("n_copies"))
        .where(F.col("n_files") >= min_files)
    )
