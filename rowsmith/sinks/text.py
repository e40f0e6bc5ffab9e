"""Text writers.

All writers replace their target folder (``mode("overwrite")``) through Spark's
output committer, so a failed job leaves no partial result behind and a
retried task never duplicates lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.paths import create_empty, part_files, qualified


def refuse_overlap(source: str | Sequence[str], target: str) -> None:
    """Raise when ``target`` equals, contains or lies inside a source path.

    Overwriting such a target would delete input before it is read. Paths are
    compared as the session's file systems qualify them, so a path with and
    without its scheme is one folder.
    """
    spark = SparkSession.active()
    t = qualified(spark, target)
    for s in [source] if isinstance(source, str) else source:
        s_ = qualified(spark, s)
        if t == s_ or t.startswith(s_ + "/") or s_.startswith(t + "/"):
            raise ValueError(f"target {target!r} overlaps source {s!r}")


def delimited_line(cols: Sequence[Column | str], sep: str = "\t") -> Column:
    """Fields rendered as text and joined by ``sep``; NULL renders as an empty field."""
    rendered = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
                for c in cols]
    return F.concat_ws(sep, *rendered)


def complete_files(spark: SparkSession, path: str, n: int) -> None:
    """Add an empty file for each of the ``n`` tasks that had no line to write.

    Spark leaves these out, but readers that expect ``n`` files, one per number,
    should find them.
    """
    names = part_files(spark, path)
    for missing in set(range(n)) - set(names):
        some = next(iter(names.values()), "part-00000.txt")
        create_empty(spark, f"{path.rstrip('/')}/part-{missing:05d}{some[len('part-00000'):]}")


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "value",
    num_files: int | None = None,
    cluster_by: Sequence[str] | None = None,
    sort_by: Sequence[Column | str] | None = None,
    partition_by: Sequence[str] | None = None,
    line_sep: str = "\n",
) -> None:
    """Write one text line per row of ``column`` into ``path`` (replaced).

    ``num_files`` hash-partitions on ``cluster_by`` (or on the line) into that
    many files, some of which can be empty; ``sort_by`` sorts lines within each file; ``partition_by``
    writes one ``name=value`` folder per value.
    """
    out = df
    if num_files is not None:
        out = out.repartition(num_files, *(list(cluster_by) if cluster_by else [column]))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.select(column, *(partition_by or [])).write.mode("overwrite")
    writer = writer.option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    if num_files is not None and not partition_by:
        complete_files(df.sparkSession, path, num_files)


def write_delimited(
    df: DataFrame,
    path: str,
    cols: Sequence[str],
    sep: str = "\t",
    num_files: int | None = None,
    sort_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
) -> None:
    """Write ``cols`` as ``sep``-joined lines (``key TAB value`` style) into ``path``.

    With ``num_files`` the rows are hash-partitioned on ``cluster_by`` (default:
    the first column) into exactly that many files, some of which can be empty. Each
    file is sorted by ``sort_by`` (default: all columns in order).
    """
    sort_cols = list(sort_by) if sort_by else list(cols)
    cluster = list(cluster_by) if cluster_by else [cols[0]]
    staged = df.select(*cols)
    if num_files is not None:
        staged = staged.repartition(num_files, *cluster)
    staged = staged.sortWithinPartitions(*sort_cols)
    staged.select(delimited_line(cols, sep).alias("value")).write.mode("overwrite").text(path)
    if num_files is not None:
        complete_files(df.sparkSession, path, num_files)
