"""Token jobs and queries over TAB-separated token lines (``word_lines``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ranking import top_n
from rowsmith.operators.tokens import heavy_tokens, spread_wide_lines, tokenize, word_count
from rowsmith.plans.scratch import ensure_checkpoint_dir, new_run_folder
from rowsmith.sinks.layout import ensure_column, write_by_key_list
from rowsmith.sinks.text import delimited_line, refuse_overlap, write_delimited
from rowsmith.sources.tables import read_table, table_path
from rowsmith.sources.text import LINE_FEED, read_delimited, read_lines

WORD_COUNT_SCHEMA = [("word", "string"), ("n", "long")]

# Tokens of word_lines split like the job does: trailing empty fields dropped,
# an empty line is one empty token, a line of only TABs has none.
TOKENS_SQL = """
WITH lines AS (
  SELECT source, value, rtrim(value, chr(9)) AS stripped FROM word_lines
), arrays AS (
  SELECT source, value,
         CASE WHEN value = '' THEN ['']
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE string_split(stripped, chr(9)) END AS fields
  FROM lines
)
SELECT source, value, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS pos,
       unnest(fields) AS word
FROM arrays
"""

WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENS_SQL})
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word
"""

TOP_TOKENS_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 10
"""

VOCABULARY = ["kestrel", "Kestrel", "KESTREL", "co-op", "数据", ""]

VOCABULARY_WORD_COUNT_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL})
SELECT CAST(coalesce(list_position(['kestrel', 'Kestrel', 'KESTREL', 'co-op', '数据', ''], word) - 1, 6)
            AS INTEGER) AS bucket, word, n
FROM counts
"""


def count_words_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sep: str = "\t",
    num_files: int = 10,
    input_format: str = "text",
) -> DataFrame:
    """Count the tokens of every line under ``input_path`` and write ``word TAB n``.

    The output folder is replaced and holds ``num_files`` files, hash-partitioned
    by word and each sorted by word. Returns the written counts read back.
    """
    refuse_overlap(input_path, output_path)
    counts = word_count(read_lines(spark, input_path, fmt=input_format), sep=sep)
    write_delimited(counts, output_path, ["word", "n"], num_files=num_files, sort_by=["word"])
    return read_delimited(spark, output_path, WORD_COUNT_SCHEMA, line_sep=LINE_FEED)


def count_words_by_vocabulary_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    vocabulary: Sequence[str],
    strict: bool = True,
    sep: str = "\t",
    input_format: str = "text",
) -> DataFrame:
    """Token counts with each vocabulary word in its own numbered output folder.

    Folder ``bucket=i`` holds the ``i``-th vocabulary word; in non-strict mode
    ``bucket=len(vocabulary)`` collects every other word, in strict mode an
    unlisted word fails the job. Returns ``(bucket, word, n)`` read back.
    """
    refuse_overlap(input_path, output_path)
    counts = word_count(read_lines(spark, input_path, fmt=input_format), sep=sep)
    lines = counts.select("word", delimited_line(["word", "n"]).alias("value"))
    write_by_key_list(lines, output_path, "word", vocabulary, strict=strict)
    back = ensure_column(read_lines(spark, output_path, line_sep=LINE_FEED), "bucket", "int")
    parsed = back.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("long").alias("n"),
    )
    return parsed


# --- table-level queries (base = folder of <table>.parquet) ---------------------

def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every token occurrence of ``word_lines`` with its source, line and position."""
    lines = read_table(spark, base, "word_lines").select("source", "value")
    return tokenize(spread_wide_lines(lines), "value", keep=["source", "value"])


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of ``word_lines`` written as ten sorted ``word TAB n`` files."""
    return count_words_job(
        spark, table_path(base, "word_lines"), new_run_folder(spark, "word_count"),
        input_format="parquet",
    )


def top_tokens(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by word in byte order."""
    counts = word_count(read_table(spark, base, "word_lines").select("value"))
    return top_n(counts, k, [F.col("n").desc(), F.col("word").asc()])


def vocabulary_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of ``word_lines`` split into one output per vocabulary word."""
    return count_words_by_vocabulary_job(
        spark, table_path(base, "word_lines"), new_run_folder(spark, "vocabulary_count"),
        VOCABULARY, strict=False, input_format="parquet",
    )


def approx_heavy_tokens(spark: SparkSession, base: str, phi: float = 0.001) -> DataFrame:
    """Tokens holding at least ``phi`` of all tokens, with approximate counts."""
    ensure_checkpoint_dir(spark)
    tokens = tokenize(read_table(spark, base, "word_lines").select("value"))
    return heavy_tokens(tokens, phi)
