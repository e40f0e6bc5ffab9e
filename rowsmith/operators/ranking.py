"""Top-N, per-group top-N, secondary sort and global positions.

* ``top_n`` plans ``TakeOrderedAndProject``: every task keeps only its best
  ``n`` rows before anything moves, so the final ranking sees ``n * tasks`` rows.
* ``top_n_per_group`` filters ``row_number() <= n``; Spark plans a
  ``WindowGroupLimit`` that trims each group inside every task before the
  shuffle, so a hot group costs ``n`` rows per task, not all of its rows.
* ``number_rows`` assigns 1-based positions in a total order without a
  single-partition window: a range-partitioned sort, per-partition counts
  (one row per partition) and their prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their ``rank`` (1..n).

    ``order`` should be total (end with enough tie-breakers) so that ranks are
    deterministic.
    """
    if n < 1:
        raise ValueError("n must be positive")
    best = df.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """Per group of ``by``, the first ``n`` rows in ``order``, with ``rank`` 1..n."""
    if n < 1:
        raise ValueError("n must be positive")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def _row_tiebreak() -> Column:
    """A per-row value that makes equal sort keys distinct.

    Range partitioning sends equal keys to one partition, so a large group of
    identical rows would land in a single task; ordering last by this value
    lets the partitioner split it. It depends only on the input partition and
    row position, so a retried task reproduces it.
    """
    return F.monotonically_increasing_id()


def sort_within_groups(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Secondary sort: all rows in ``order`` (range-partitioned, each partition sorted).

    Rows equal in ``order`` are interchangeable and may be split over partitions.
    """
    return df.withColumn("_tie", _row_tiebreak()).orderBy(*order, "_tie").drop("_tie")


def _sorted_runs(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in ``order``, with ``_part`` and ``_row``: the partition and the 0-based row in it.

    The sorted rows are checkpointed (to the session's checkpoint folder), so
    that all later steps see the same partitions.
    """
    sorted_rows = sort_within_groups(df, order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    row = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return sorted_rows.select(F.shiftright("_id", _LOCAL_BITS).alias("_part"), row.alias("_row"), *df.columns)


def _before(runs: DataFrame, **totals: Column) -> DataFrame:
    """Per ``_part``, the ``totals`` of all earlier partitions: one row per partition, whatever the data."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = runs.groupBy("_part").agg(*[t.alias(name) for name, t in totals.items()])
    return sums.select("_part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in totals])


def number_rows(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Every row of ``df`` with ``pos``, its 1-based position in ``order``.

    The returned frame keeps the sorted partitioning, so writing it yields files
    that each hold a contiguous, sorted run of the order. Equal rows take
    consecutive positions.
    """
    runs = _sorted_runs(df, order)
    numbered = runs.join(F.broadcast(_before(runs, _start=F.count(F.lit(1)))), "_part")
    return numbered.select((F.col("_start") + F.col("_row") + 1).alias(pos), *df.columns)


def running_totals(df: DataFrame, order: Sequence[Column], value: str, pos: str = "rank",
                   total: str = "running_total") -> DataFrame:
    """Every row of ``df`` with its position in ``order`` and the sum of ``value`` up to it."""
    runs = _sorted_runs(df, order)
    before = _before(runs, _start=F.count(F.lit(1)), _sum=F.sum(value))
    so_far = F.sum(value).over(Window.partitionBy("_part").orderBy("_row"))
    return runs.withColumn("_so_far", so_far).join(F.broadcast(before), "_part").select(
        (F.col("_start") + F.col("_row") + 1).alias(pos), *df.columns, (F.col("_sum") + F.col("_so_far")).alias(total)
    )


def positions_of_written_runs(spark, path: str, pos: str = "pos") -> DataFrame:
    """Rows of Parquet files written in partition order, with 1-based positions.

    Files are ordered by task number (``part-NNNNN``) and then by file
    sequence (``-cNNN``); rows keep their order within a file
    (``_metadata.row_index``). Only one row per file is aggregated and
    broadcast, so the cost is a scan of the written data.
    """
    rows = spark.read.parquet(path)
    meta = rows.select(
        *rows.columns,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    task = F.regexp_extract("_file", r"^part-([0-9]+)", 1).cast("long")
    seq = F.coalesce(F.regexp_extract("_file", r"-c([0-9]+)[.]", 1).cast("long"), F.lit(0))
    # one row per written file: bounded by the number of files, never by the data
    starts = (
        meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_task", task).withColumn("_seq", seq)
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_task", "_seq").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_file", "_start")
    )
    joined = meta.join(F.broadcast(starts), "_file")
    return joined.select((F.col("_start") + F.col("_row") + 1).alias(pos), *rows.columns)
