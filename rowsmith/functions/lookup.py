"""Positions of values in a short, caller-given list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F


def list_position(key: str, keys: Sequence[str], strict: bool = True) -> F.Column:
    """Zero-based position of ``key`` in ``keys``; unlisted keys fail (strict) or get ``len(keys)``."""
    if len(set(keys)) != len(keys):
        raise ValueError("listed keys must be distinct")
    position = F.array_position(F.array(*[F.lit(k) for k in keys]), F.col(key)).cast("int")
    if strict:
        missing = F.raise_error(F.concat(F.lit("key not in list: "), F.col(key).cast("string")))
        return F.when(position == 0, missing.cast("int")).otherwise(position - 1)
    return F.when(position == 0, F.lit(len(keys))).otherwise(position - 1)
