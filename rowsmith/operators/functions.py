"""Table forms of the SQL-callable functions.

``repeated_count`` is a table function: it ignores its arguments, counts all
input rows (over the whole table, whatever its partitioning) and emits the
count ``copies`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.salting import add_random_prefix, remove_random_prefix


def repeated_count(df: DataFrame, copies: int = 2, column: str = "col1") -> DataFrame:
    """``copies`` rows, each holding the number of rows of ``df``."""
    if copies < 0:
        raise ValueError("copies must not be negative")
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(F.explode(F.array_repeat(F.col("_n"), copies)).alias(column))


def salt_round_trip(tokens: DataFrame, salts: int = 10, word: str = "word",
                    seed: int | None = None) -> DataFrame:
    """Per distinct token: ``occurrences`` and ``restored_ok`` (salt then unsalt is identity)."""
    # the salted value gets its own projection, so it is drawn once per occurrence
    salted = tokens.select(F.col(word).alias("word"),
                           add_random_prefix(F.col(word), salts, seed).alias("_salted"))
    staged = salted.select("word", (remove_random_prefix("_salted") == F.col("word")).alias("_ok"))
    return staged.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.bool_and(F.coalesce("_ok", F.lit(False))).alias("restored_ok")
    )
