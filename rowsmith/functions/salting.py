"""Key salting: spread a hot key over several groups, and undo it.

``add_random_prefix`` writes ``r_value`` with ``r`` uniform in ``[0, n)``;
``remove_random_prefix`` strips everything up to and including the first
underscore, so it undoes exactly one prefix even when the value itself holds
underscores. ``occurrence_salt`` is the deterministic variant used inside
two-stage aggregations: it hashes columns that identify an occurrence, so a
rerun (or a retried task) draws the same salts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"the number of salts must be a positive integer, got {n!r}")


def add_random_prefix(value: Column | str, n: int, seed: int | None = None) -> Column:
    """``r + '_' + value`` with ``r`` uniform in ``[0, n)`` per row; NULL stays NULL.

    Non-string values are rendered as text first.
    """
    _check_n(n)
    r = F.floor(F.rand(seed) * n).cast("long")
    return F.concat(r.cast("string"), F.lit("_"), _col(value).cast("string"))


def remove_random_prefix(salted: Column | str) -> Column:
    """Text after the first ``_``; unchanged without ``_``; NULL stays NULL.

    The input is referenced once, so it may itself be a random expression
    (such as ``add_random_prefix``) without being drawn twice.
    """
    return F.regexp_replace(_col(salted), "^[^_]*_", "")


def prefix_text(value: Column | str, prefix: str) -> Column:
    """``prefix`` immediately followed by ``value``; NULL stays NULL."""
    return F.concat(F.lit(prefix), _col(value))


def occurrence_salt(n: int, *identity: Column | str) -> Column:
    """Deterministic salt in ``[0, n)`` from the columns identifying an occurrence."""
    _check_n(n)
    return F.pmod(F.xxhash64(*[_col(c) for c in identity]), F.lit(n)).cast("int")


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the salting helpers to SQL as temporary functions.

    ``add_random_prefix(value, n)``, ``remove_random_prefix(s)`` and
    ``prefix_text(s, prefix)`` are SQL functions whose bodies are built-in
    expressions, so they run inside whole-stage code generation.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION add_random_prefix(value STRING, n INT) "
        "RETURNS STRING RETURN CASE WHEN n IS NULL OR n < 1 "
        "THEN raise_error('add_random_prefix: n must be a positive integer') "
        "ELSE concat(CAST(floor(rand() * n) AS STRING), '_', value) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION remove_random_prefix(s STRING) "
        "RETURNS STRING RETURN regexp_replace(s, '^[^_]*_', '')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION prefix_text(s STRING, prefix STRING) "
        "RETURNS STRING RETURN concat(prefix, s)"
    )
