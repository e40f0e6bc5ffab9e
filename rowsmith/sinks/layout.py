"""Output layouts: fan-out to named outputs, list-numbered outputs, sorted files.

Each writer is a single Spark write, so all of its folders are committed
together by the output committer or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.lookup import list_position


def write_fanout(df: DataFrame, path: str, names: Sequence[str], fmt: str = "text",
                 column: str = "output") -> None:
    """Write every row of ``df`` once into each folder ``<column>=<name>``.

    The name list is exploded next to the rows (a generator, not a join), and
    the write partitions by it.
    """
    if len(set(names)) != len(names):
        raise ValueError("output names must be distinct")
    fanned = df.select(F.explode(F.array(*[F.lit(n) for n in names])).alias(column), *df.columns)
    if fmt == "text":
        line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")
        fanned = fanned.select(line, column)
    fanned.write.mode("overwrite").partitionBy(column).format(fmt).save(path)


def write_sorted_runs(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` keeping its partitions: one file per partition, in partition order.

    Used after a range-partitioned sort, so each file holds a contiguous sorted
    run and file names (``part-00000`` ...) follow the global order.
    """
    df.write.mode("overwrite").format(fmt).save(path)


def write_routed(df: DataFrame, path: str, route: str = "route", line: str = "line",
                 line_sep: str = "\n") -> None:
    """Write each row's ``line`` into the folder ``<route>=<value>`` of its route.

    No shuffle: every task writes at most one file per route it holds. Lines
    end with ``line_sep`` (for example CRLF).
    """
    (
        df.select(F.col(line).alias("value"), F.col(route))
        .write.mode("overwrite").partitionBy(route).option("lineSep", line_sep).text(path)
    )


def write_by_key_list(df: DataFrame, path: str, key: str, keys: Sequence[str], line: str = "value",
                      strict: bool = True, bucket: str = "bucket") -> None:
    """One numbered output folder ``<bucket>=<i>`` per listed key, in list order.

    In strict mode a row whose key is not listed fails the write; otherwise it
    goes to the overflow output ``len(keys)``.
    """
    numbered = df.select(F.col(line).alias("value"), list_position(key, keys, strict).alias(bucket))
    numbered.write.mode("overwrite").partitionBy(bucket).text(path)


def read_routed(spark, path: str, route: str = "route", line: str = "line",
                line_sep: str = "\n") -> DataFrame:
    """``(route, line)`` read back from ``write_routed`` output (empty output included)."""
    back = ensure_column(spark.read.option("lineSep", line_sep).text(path), route, "string")
    return back.select(F.col(route).cast("string").alias(route), F.col("value").alias(line))


def ensure_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """``df`` with partition column ``name``; an output with no rows has no such
    folder, so the column is added as NULL of ``dtype``."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))
