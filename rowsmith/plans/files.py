"""Jobs and reports over many small files (``file_lines``) and storage listings
(``file_manifest``).

``file_lines`` holds the contents of small files as ``(path, line_no, value)``;
jobs that need the files themselves take a folder of files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import files as ops
from rowsmith.operators import manifest as mf
from rowsmith.plans.scratch import ensure_checkpoint_dir, new_run_folder
from rowsmith.sinks.compaction import compact, file_number, redistribute
from rowsmith.sinks.text import refuse_overlap, write_lines
from rowsmith.sources.files import MiB, read_archive, read_small_files
from rowsmith.sources.tables import read_table, table_path
from rowsmith.sources.text import LINE_FEED, read_lines

SUFFIX = "java"

DISTINCT_LINES_SQL = "SELECT DISTINCT value FROM file_lines"

DUPLICATE_LINES_ACROSS_FILES_SQL = """
SELECT value, count(DISTINCT path) AS n_files, count(*) AS n_copies
FROM file_lines GROUP BY value HAVING count(DISTINCT path) >= 2
"""

REDISTRIBUTE_LINES_VALUES_SQL = "SELECT value FROM file_lines"

COMPACTED_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS pos, value
FROM (SELECT DISTINCT value FROM file_lines)
"""

SMALL_FILE_LINES_SQL = "SELECT path, value FROM file_lines"

ARCHIVE_DISTINCT_LINES_SQL = """
SELECT DISTINCT value FROM file_lines WHERE contains(path, '/month.har/')
"""

_SPLIT_PATH = """
SELECT path, length,
       regexp_extract(path, '[^/]*$') AS name,
       left(path, length(path) - length(regexp_extract(path, '[^/]*$')) - 1) AS dir
FROM file_manifest
"""

SUFFIX_FILE_COUNTS_SQL = f"""
SELECT dir, count(*) AS n_files FROM ({_SPLIT_PATH}) WHERE suffix(name, '.java') GROUP BY dir
"""

BLOCK_FILL_REPORT_SQL = """
SELECT path, CAST((length + 134217727) // 134217728 AS BIGINT) AS blocks,
       CAST(length % 134217728 != 0 AS INTEGER) AS partial_blocks
FROM file_manifest
"""

COMPACTION_CANDIDATES_SQL = f"""
SELECT dir, count(*) FILTER (WHERE length > 0 AND length < 134217728) AS small_files,
       CAST(coalesce(sum(length) FILTER (WHERE length > 0 AND length < 134217728), 0) AS BIGINT)
         AS small_bytes,
       count(*) AS files
FROM ({_SPLIT_PATH}) WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.')
GROUP BY dir HAVING count(*) FILTER (WHERE length > 0 AND length < 134217728) >= 2
"""


# --- jobs over folders of files --------------------------------------------------

def read_small_files_job(spark: SparkSession, root: str, max_bytes: int = 32 * MiB) -> DataFrame:
    """``(path, value)`` for every line of every file under ``root``, packed by size."""
    return read_small_files(spark, root, max_bytes=max_bytes)


def compact_small_files(spark: SparkSession, root: str, target: str, distinct: bool = True,
                        max_bytes: int = 32 * MiB, n: int = 1) -> DataFrame:
    """Merge all files under ``root`` into ``n`` files at ``target`` that are sorted one after another.

    Returns ``(pos, file_no, value)``. Small files are packed into read tasks of up to ``max_bytes``.
    """
    ensure_checkpoint_dir(spark)
    return compact(read_small_files(spark, root, max_bytes=max_bytes), target, root, distinct, n=n)


def archive_distinct_lines(spark: SparkSession, archive: str, target: str,
                           as_members: bool = True) -> DataFrame:
    """Write the distinct lines of an archive's members to ``target``; ``(value)`` read back."""
    refuse_overlap(archive, target)
    write_lines(ops.distinct_lines(read_archive(spark, archive, as_members)), target)
    return read_lines(spark, target, line_sep=LINE_FEED)


def redistribute_lines(spark: SparkSession, lines: DataFrame, target: str, source: str,
                       n: int = 10) -> DataFrame:
    """Rewrite ``lines`` into ``n`` sorted files; ``(file_no, value)`` read back."""
    ensure_checkpoint_dir(spark)
    redistribute(lines, target, source, n)
    back = read_lines(spark, target, line_sep=LINE_FEED)
    return back.select(file_number(F.col("_metadata.file_name")).alias("file_no"), "value")


# --- table-level queries ---------------------------------------------------------

def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct line texts over all small files."""
    return ops.distinct_lines(read_table(spark, base, "file_lines"))


def duplicate_lines_across_files(spark: SparkSession, base: str) -> DataFrame:
    """Line texts found in two or more files, with file and copy counts."""
    return ops.duplicate_lines_across_files(read_table(spark, base, "file_lines"))


def redistribute_lines_job(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """All small-file lines rewritten into ``n`` sorted files of similar size."""
    lines = read_table(spark, base, "file_lines").select("value")
    return redistribute_lines(spark, lines, new_run_folder(spark, "redistribute_lines"),
                              table_path(base, "file_lines"), n)


def suffix_file_counts(spark: SparkSession, base: str, suffix: str = SUFFIX) -> DataFrame:
    """Per folder, files whose name ends with ``.java``."""
    return mf.suffix_counts(read_table(spark, base, "file_manifest"), suffix)


def block_fill_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file, 128 MiB blocks used and whether the last one is partial."""
    return mf.block_fill(read_table(spark, base, "file_manifest"))


def compaction_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Folders holding at least two small files, with counts and bytes."""
    return mf.compaction_candidates(read_table(spark, base, "file_manifest"))


DIRECTORY_USAGE_SQL = """
WITH f AS (SELECT string_split(path, '/') AS names, length FROM file_manifest),
d AS (SELECT unnest(range(1, len(names))) AS depth, names, length FROM f)
SELECT CASE WHEN depth = 1 THEN '/' ELSE array_to_string(names[1:depth], '/') END AS dir,
       count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM d GROUP BY 1
"""


def directory_usage(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes in each folder and everything below it."""
    return mf.directory_usage(read_table(spark, base, "file_manifest"))


def compaction_plan(spark: SparkSession, base: str) -> DataFrame:
    """Per folder, which small files go into which output of at most 128 MiB."""
    return mf.compaction_plan(read_table(spark, base, "file_manifest"))
