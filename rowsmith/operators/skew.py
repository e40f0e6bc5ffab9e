"""Skew-resistant counting: salt hot keys, count per (key, salt), then merge.

Spark already combines counts inside each task before the shuffle, which
removes most of a hot key's shuffle volume. The explicit two-stage form also
spreads the *final* merge of a hot key over ``salts`` reducers and leaves a
reusable intermediate (``word-salt TAB n`` text) for later merging.

Salts are drawn from the occurrence: the file of its line, the line's number in
that file and the position there. So equal lines draw different ones, and every
run over the same files draws the same, whatever its tasks; no count depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.salting import occurrence_salt
from rowsmith.operators.tokens import tokenize


OCCURRENCE = ("file", "line", "pos")


def numbered_tokens(lines: DataFrame) -> DataFrame:
    """The tokens of ``lines`` (value, file, line) with their ``pos`` in the line."""
    return tokenize(lines, keep=["file", "line"])


def salted_partial_count(tokens: DataFrame, salts: int = 10, word: str = "word",
                         identity=OCCURRENCE) -> DataFrame:
    """``(word, salt, salted_key, n)`` with ``salted_key = word-salt``."""
    ident = [c for c in identity if c in tokens.columns] or [word]
    salted = tokens.select(F.col(word).alias("word"), occurrence_salt(salts, *ident).alias("salt"))
    return (
        salted.groupBy("word", "salt").agg(F.count(F.lit(1)).alias("n"))
        .select("word", "salt", F.concat(F.col("word"), F.lit("-"), F.col("salt").cast("string"))
                .alias("salted_key"), "n")
    )


def unsalt_key(salted_key) -> F.Column:
    """``salted_key`` without its final ``-digits`` suffix (hyphens inside stay)."""
    c = F.col(salted_key) if isinstance(salted_key, str) else salted_key
    return F.regexp_replace(c, r"-[0-9]+\z", "")


def merge_salted(partials: DataFrame, key: str = "salted_key", n: str = "n") -> DataFrame:
    """``(word, n)``: strip the salt and sum partial counts per word."""
    return partials.groupBy(unsalt_key(key).alias("word")).agg(F.sum(n).alias("n"))


def salted_count(tokens: DataFrame, salts: int = 10, word: str = "word") -> DataFrame:
    """``(word, n)`` via per-(word, salt) counts summed per word; equals a plain count."""
    partial = salted_partial_count(tokens, salts, word)
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def scatter_tokens(tokens: DataFrame, salts: int = 10000, word: str = "word",
                   identity=OCCURRENCE) -> DataFrame:
    """``(value)``: distinct ``r || word`` with ``r`` in ``[0, salts)`` per occurrence."""
    ident = [c for c in identity if c in tokens.columns] or [word]
    r = occurrence_salt(salts, *ident)
    return tokens.select(F.concat(r.cast("string"), F.col(word)).alias("value")).distinct()
