"""Rewriting line collections: redistribution and compaction.

``redistribute`` keeps every line (duplicates too) and spreads them over ``n``
files of similar size, each sorted. ``compact`` merges lines into ``n`` sorted
files that follow one another and must be told whether to drop duplicates. Both
refuse a target that overlaps their source.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapreplace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ranking import running_totals
from rowsmith.sinks.text import complete_files, refuse_overlap

COPIES_AT_ONCE = 1000
#: Hash groups per output file. They are small enough to even out the files.
GROUPS_PER_FILE = 50


def _check_files(n: int) -> None:
    if n < 1:
        raise ValueError(f"the number of files must be positive, got {n}")


def _written_bytes(value: Column) -> Column:
    return F.octet_length(value) + 1


def _deal(sizes: dict, n: int) -> dict:
    """A file number for each key, the largest first, always to the file that is smallest so far."""
    files, dealt = [(0, i) for i in range(n)], {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        size, dealt[key] = files[0]
        heapreplace(files, (size + sizes[key], dealt[key]))
    return dealt


def redistribute(lines: DataFrame, target: str, sources: str | Sequence[str], n: int = 10,
                 column: str = "value") -> None:
    """Write all lines into exactly ``n`` text files of similar size, each sorted.

    All copies of a line land in the same file. They are counted first, so that a
    line crosses the shuffle once however often it occurs, and written out again
    in pieces of ``COPIES_AT_ONCE``. Lines are grouped by hash, and a line that
    fills more than a group should is a group of its own. The groups' sizes are
    measured and decide which file each one goes to.
    """
    _check_files(n)
    refuse_overlap(sources, target)
    counted = lines.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    size = F.col("copies") * _written_bytes(F.col("value"))
    groups = n * GROUPS_PER_FILE
    least = F.lit((counted.agg(F.sum(size)).first()[0] or 0) / groups)
    # at most one line per group can be this large, so both parts of the map have a bound that depends on n alone
    group = F.when(size > least, F.xxhash64("value")).otherwise(F.pmod(F.xxhash64("value"), F.lit(groups)))
    counted = counted.withColumn("group", group)
    measured = {r["group"]: r["size"] for r in counted.groupBy("group").agg(F.sum(size).alias("size")).collect()}
    dealt = counted.sparkSession.createDataFrame(list(_deal(measured, n).items()), "group long, file int")
    pieces = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    (
        counted.join(F.broadcast(dealt), "group")
        .repartitionById(n, "file")
        .sortWithinPartitions("value")
        .select("value", "copies", F.explode(pieces).alias("written"))
        .select(F.explode(F.array_repeat("value", F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("written")).cast("int"))).alias("value"))
        .write.mode("overwrite").text(target)
    )
    complete_files(lines.sparkSession, target, n)


def compact(lines: DataFrame, target: str, sources: str | Sequence[str], distinct: bool,
            column: str = "value", n: int = 1) -> DataFrame:
    """Merge lines into exactly ``n`` text files in byte order; returns ``(pos, file_no, value)``.

    Each file is sorted, and its lines come before those of the next file. With
    ``distinct`` each line text is kept once. ``pos`` is a line's place when the
    files are read one after another.

    Files are cut by lines and bytes alike: none has more than twice its share of
    either, plus one line. The sort and the numbering are distributed, and each
    file is written by a task of its own, so a folder of any size can be compacted
    if ``n`` grows with it.
    """
    _check_files(n)
    refuse_overlap(sources, target)
    values = lines.select(F.col(column).alias("value"))
    if distinct:
        values = values.distinct()
    numbered = running_totals(values.withColumn("bytes", _written_bytes(F.col("value"))), [F.col("value").asc()], "bytes", pos="pos")
    count, size = numbered.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    before = (F.col("pos") - 1) / F.lit(count or 1) + (F.col("running_total") - F.col("bytes")) / F.lit(size or 1)
    numbered = numbered.select("pos", F.least(F.lit(n - 1), F.floor(before * n / 2)).cast("int").alias("file_no"), "value")
    numbered.repartitionById(n, "file_no").sortWithinPartitions("pos").select("value").write.mode("overwrite").text(target)
    complete_files(lines.sparkSession, target, n)
    return numbered


def file_number(file_name: F.Column) -> F.Column:
    """Task number of a ``part-NNNNN-...`` output file."""
    return F.regexp_extract(file_name, r"^part-([0-9]+)", 1).cast("int")
