"""Skew-resistant token counting jobs over ``word_lines`` and ``partial_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import skew as ops
from rowsmith.plans.scratch import new_run_folder
from rowsmith.plans.tokens import WORD_COUNT_SCHEMA, WORD_COUNT_SQL
from rowsmith.sinks.text import refuse_overlap, write_delimited, write_lines
from rowsmith.sources.tables import table_path
from rowsmith.sources.text import LINE_FEED, parse_fields, read_delimited, read_lines, read_numbered_lines

SALTED_WORD_COUNT_SQL = WORD_COUNT_SQL

MERGE_SALTED_COUNTS_SQL = """
SELECT regexp_replace(split_part(value, chr(9), 1), '-[0-9]+$', '') AS word,
       CAST(sum(CAST(split_part(value, chr(9), 2) AS BIGINT)) AS BIGINT) AS n
FROM partial_counts GROUP BY 1
"""


def count_words_salted(spark: SparkSession, input_path: str, output_path: str, salts: int = 10,
                     input_format: str = "text") -> DataFrame:
    """Two-stage token count written as ``word TAB n``; equals the plain count."""
    refuse_overlap(input_path, output_path)
    tokens = ops.numbered_tokens(read_numbered_lines(spark, input_path, fmt=input_format))
    write_delimited(ops.salted_count(tokens, salts), output_path, ["word", "n"])
    return read_delimited(spark, output_path, WORD_COUNT_SCHEMA, line_sep=LINE_FEED)


def count_words_per_salt(spark: SparkSession, input_path: str, output_path: str,
                             salts: int = 10, input_format: str = "text") -> DataFrame:
    """First stage only: write ``word-salt TAB n`` and return ``(word, salt, salted_key, n)``."""
    refuse_overlap(input_path, output_path)
    tokens = ops.numbered_tokens(read_numbered_lines(spark, input_path, fmt=input_format))
    partial = ops.salted_partial_count(tokens, salts)
    write_delimited(partial, output_path, ["salted_key", "n"], sort_by=["salted_key"])
    back = read_delimited(spark, output_path, [("salted_key", "string"), ("n", "long")], line_sep=LINE_FEED)
    return back.select(
        ops.unsalt_key("salted_key").alias("word"),
        F.regexp_extract("salted_key", r"-([0-9]+)\z", 1).cast("int").alias("salt"),
        "salted_key", "n",
    )


def merge_partial_counts(spark: SparkSession, input_path: str, output_path: str,
                            input_format: str = "text") -> DataFrame:
    """Second stage: read ``salted_key TAB n`` lines, strip salts, sum, write ``word TAB n``.

    ``salted_key`` is the text before the first TAB and ``n`` the integer after
    it; a line that does not parse fails the job.
    """
    refuse_overlap(input_path, output_path)
    lines = read_lines(spark, input_path, fmt=input_format)
    parts = lines.select(
        F.substring_index("value", "\t", 1).alias("salted_key"),
        parse_fields(F.array(F.get(F.split("value", "\t", 2), 1)), [("n", "long")],
                     what="partial count")[0],
    )
    write_delimited(ops.merge_salted(parts), output_path, ["word", "n"])
    return read_delimited(spark, output_path, WORD_COUNT_SCHEMA, line_sep=LINE_FEED)


def scatter_tokens_to_files(spark: SparkSession, input_path: str, output_path: str,
                       salts: int = 10000, num_files: int = 10,
                       input_format: str = "text") -> DataFrame:
    """Distinct salted tokens written as ``num_files`` hash-partitioned, sorted files."""
    refuse_overlap(input_path, output_path)
    tokens = ops.numbered_tokens(read_numbered_lines(spark, input_path, fmt=input_format))
    scattered = ops.scatter_tokens(tokens, salts)
    write_lines(scattered, output_path, num_files=num_files, sort_by=["value"])
    return read_lines(spark, output_path, line_sep=LINE_FEED)


# --- table-level queries --------------------------------------------------------

def salted_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Two-stage token count of ``word_lines`` with ten salts."""
    return count_words_salted(spark, table_path(base, "word_lines"),
                            new_run_folder(spark, "salted_word_count"), input_format="parquet")


def salted_partial_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Per (token, salt) counts of ``word_lines`` written as ``word-salt TAB n``."""
    return count_words_per_salt(spark, table_path(base, "word_lines"),
                                    new_run_folder(spark, "salted_partial_count"),
                                    input_format="parquet")


def merge_salted_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the salted partial counts in ``partial_counts`` per word."""
    return merge_partial_counts(spark, table_path(base, "partial_counts"),
                                   new_run_folder(spark, "merge_salted_counts"),
                                   input_format="parquet")


def scatter_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct randomly prefixed tokens of ``word_lines`` in ten sorted files."""
    return scatter_tokens_to_files(spark, table_path(base, "word_lines"),
                              new_run_folder(spark, "scatter_tokens"), input_format="parquet")
