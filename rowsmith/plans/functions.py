"""Salting helpers and table functions applied to the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.salting import add_random_prefix as salt
from rowsmith.functions.salting import prefix_text as greet
from rowsmith.functions.salting import remove_random_prefix as unsalt
from rowsmith.operators.functions import repeated_count, salt_round_trip as round_trip
from rowsmith.operators.tokens import tokenize
from rowsmith.plans.tokens import TOKENS_SQL
from rowsmith.sources.tables import read_table

GREETING = "Hello "

REMOVE_RANDOM_PREFIX_SQL = """
WITH n AS (SELECT regexp_extract(path, '[^/]*$') AS name FROM file_manifest)
SELECT name, CASE WHEN strpos(name, '_') = 0 THEN name ELSE substr(name, strpos(name, '_') + 1) END
       AS unsalted
FROM n
"""

PREFIX_TEXT_SQL = "SELECT deptno, 'Hello ' || dname AS greeted FROM departments"

SALT_ROUND_TRIP_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT word, count(*) AS occurrences, true AS restored_ok FROM t GROUP BY word
"""

REPEATED_ROW_COUNT_SQL = """
SELECT c AS col1 FROM (SELECT count(*) AS c FROM site_lines), range(2)
"""


def add_random_prefix(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """``(item, salted)``: each purchase item with a random ``r_`` prefix, r < n."""
    items = read_table(spark, base, "purchases").select("item")
    return items.select("item", salt("item", n).alias("salted"))


def remove_random_prefix(spark: SparkSession, base: str) -> DataFrame:
    """``(name, unsalted)``: manifest file names with their first ``_`` prefix removed."""
    names = read_table(spark, base, "file_manifest").select(
        F.substring_index("path", "/", -1).alias("name"))
    return names.select("name", unsalt("name").alias("unsalted"))


def prefix_text(spark: SparkSession, base: str) -> DataFrame:
    """``(deptno, greeted)``: a fixed greeting before each department name."""
    depts = read_table(spark, base, "departments")
    return depts.select("deptno", greet("dname", GREETING).alias("greeted"))


def repeated_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Two rows, each the number of site records."""
    return repeated_count(read_table(spark, base, "site_lines"), copies=2)


def salt_round_trip(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Per token of ``word_lines``: occurrences and whether salting round-trips."""
    tokens = tokenize(read_table(spark, base, "word_lines").select("value"))
    return round_trip(tokens, n)
