"""Intermediate tables in the session's shared folder, which cut the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rowsmith.plans.scratch import new_run_folder


#: Tables of up to so many narrow rows (some 50 MB) are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
