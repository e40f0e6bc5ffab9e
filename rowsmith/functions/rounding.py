"""Exact half-up rounding of means.

Rounding a binary double half-up is not exact (``201/200`` is stored just below
``1.005``), so means are rounded in integer arithmetic instead:

    mean = floor((2 * 10^places * sum + count) / (2 * count)) / 10^places

The floor is a true floor (also for negative sums): ``a - pmod(a, b)`` is an
exact multiple of ``b``, so the following division is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for 64-bit integers with ``b > 0``, as BIGINT."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def scaled_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean ``total / count`` in units of ``10^-places``, rounded half-up, as BIGINT.

    ``total`` and ``count`` are integer columns; a zero or NULL count gives NULL.
    """
    a = F.lit(2 * 10**places) * total.cast("long") + count.cast("long")
    return F.when(count > 0, floor_div(a, F.lit(2) * count.cast("long")))


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """Mean ``total / count`` rounded half-up to ``places`` decimals, as DOUBLE (NULL without a count)."""
    return scaled_mean(total, count, places) / F.lit(float(10**places))
