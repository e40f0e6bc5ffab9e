"""Token operators: split lines into tokens and count them.

Tokens are compared byte for byte: no trimming, case folding or Unicode
normalisation, so ``kestrel``, ``Kestrel`` and ``kestrel `` are three words.
Counting is a plain ``groupBy``: Spark aggregates partially inside each task
before the shuffle, so a hot token costs one shuffled row per task, not one
per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import split_fields
from rowsmith.functions.lookup import list_position

# Copies of a line that follow one another within so many bytes compress to little more than one.
COMPRESSED_TOGETHER = 64 * 1024


def tokenize(df: DataFrame, column: str = "value", sep: str = "\t", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keep...``, ``pos`` (zero-based), ``word``.

    Trailing empty fields are dropped, a line of only separators yields no
    rows and an empty line yields one empty token at position 0.
    """
    return df.select(*keep, F.posexplode(split_fields(F.col(column), sep)).alias("pos", "word"))


def spread_wide_lines(
    df: DataFrame, column: str = "value", sep: str = "\t", text_size: int = 512 * 1024, max_partitions: int = 10_000
) -> DataFrame:
    """The rows of ``df``, with lines of many tokens dealt out over partitions of their own.

    For tokens that keep their line: a line is then repeated for each of its
    tokens, so its text grows with the square of its length. Parquet stores a
    repeated text once a file while the file's distinct texts fit into 1 MB, so
    each of these partitions gets about ``text_size`` bytes of lines. Beyond
    ``max_partitions`` they get more, and files become less compact. Other
    lines stay where they are. Reads ``df`` once to add up the sizes.
    """
    size = F.octet_length(column).cast("long")
    copied = size * F.size(split_fields(F.col(column), sep))
    wide = F.coalesce(copied > COMPRESSED_TOGETHER, F.lit(False))
    total = df.where(wide).agg(F.sum(size)).first()[0]
    if total is None:
        return df
    partitions = min(math.ceil(total / text_size), max_partitions)
    return df.where(~wide).union(df.where(wide).repartition(partitions))


def word_count(df: DataFrame, column: str = "value", sep: str = "\t") -> DataFrame:
    """``(word, n)``: occurrences of every distinct token over all lines."""
    return df.select(F.explode(split_fields(F.col(column), sep)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_buckets(
    counts: DataFrame, vocabulary: Sequence[str], strict: bool = True, word: str = "word"
) -> DataFrame:
    """Add ``bucket``: the zero-based position of ``word`` in ``vocabulary``.

    An unlisted word fails the query in ``strict`` mode; otherwise it goes to
    the overflow bucket ``len(vocabulary)``. The lookup runs once per distinct
    word, after counting.
    """
    return counts.withColumn("bucket", list_position(word, vocabulary, strict))


def heavy_tokens(tokens: DataFrame, phi: float, word: str = "word") -> DataFrame:
    """``(word, n_est)`` for every token with count >= ``phi * T`` in one bounded pass (T: all tokens).

    A frequent-items sketch of fixed size is aggregated together with T. Its
    estimates exceed the counts by ``phi / 4 * T`` at most and never fall below
    them, so no token with a count below ``phi * T / 2`` is reported.
    """
    if not 1e-4 <= phi < 1:
        raise ValueError("phi must lie between 0.0001 and 1")
    reported = math.ceil(2 / phi)  # more tokens than can reach the threshold
    tracked = max(reported, math.ceil(14 / phi))  # the sketch's error is below 3.5 / tracked
    top = F.expr(f"approx_top_k(`{word}`, {reported}, {tracked})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * phi).select(
        F.col("item").alias("word"), F.col("count").alias("n_est")
    )
