"""Validate, classify and route delimited site records ``id TAB url TAB name TAB age``.

A record is *dirty* when it has fewer than ``min_fields`` fields (after the
usual split that drops trailing empty fields), or else when its integer field,
trimmed of spaces, is not a decimal 32-bit signed integer. Clean records are
routed by whether their URL contains a domain (case-sensitive substring) and
formatted for that route; fields keep their padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import is_int32, split_fields

TOO_FEW_FIELDS = "too_few_fields"
BAD_AGE = "bad_age"
MATCHED = "matched"
OTHER = "other"


def dirty_reason(fields: Column, min_fields: int = 4, int_field: int = 3) -> Column:
    """NULL for a clean record, else ``too_few_fields`` or ``bad_age``."""
    return (
        F.when(F.size(fields) < min_fields, F.lit(TOO_FEW_FIELDS))
        .when(~is_int32(F.trim(F.get(fields, int_field))), F.lit(BAD_AGE))
    )


def flag_dirty(df: DataFrame, column: str = "value", sep: str = "\t", min_fields: int = 4,
               int_field: int = 3) -> DataFrame:
    """``(value, dirty, reason)`` per record, repeats kept."""
    reason = dirty_reason(split_fields(F.col(column), sep), min_fields, int_field)
    return df.select(F.col(column).alias("value"), reason.alias("reason")).select(
        "value", F.col("reason").isNotNull().alias("dirty"), "reason"
    )


def route_line(fields: Column, domain: str) -> tuple[Column, Column]:
    """``(route, line)`` for a clean record's fields."""
    matched = F.get(fields, 1).contains(domain)
    route = F.when(matched, F.lit(MATCHED)).otherwise(F.lit(OTHER))
    line = F.when(
        matched, F.concat_ws("\t", F.get(fields, 0), F.get(fields, 1), F.get(fields, 2))
    ).otherwise(F.concat_ws(" ", F.get(fields, 0), F.get(fields, 1), F.get(fields, 3)))
    return route, line


def classify(df: DataFrame, domain: str, column: str = "value", sep: str = "\t") -> DataFrame:
    """``(value, reason, route, line)``: dirty reason, or route and formatted line."""
    staged = df.select(F.col(column).alias("value"), split_fields(F.col(column), sep).alias("_f"))
    route, line = route_line(F.col("_f"), domain)
    reason = dirty_reason(F.col("_f"))
    return staged.select(
        "value", reason.alias("reason"),
        F.when(reason.isNull(), route).alias("route"), F.when(reason.isNull(), line).alias("line"),
    )


def route_records(df: DataFrame, domain: str, column: str = "value", sep: str = "\t") -> DataFrame:
    """``(route, line)`` for every clean record, repeats kept."""
    return classify(df, domain, column, sep).where(F.col("reason").isNull()).select("route", "line")


def quality_counts(flagged: DataFrame) -> DataFrame:
    """One row ``(all_count, dirty_count)`` over flagged or classified records."""
    return flagged.agg(
        F.count(F.lit(1)).alias("all_count"),
        F.count_if(F.col("reason").isNotNull()).alias("dirty_count"),
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Exactly four rows ``(outcome, n)``: matched, other, too_few_fields, bad_age."""
    counts = classified.agg(
        F.count_if(F.col("route") == MATCHED).alias(MATCHED),
        F.count_if(F.col("route") == OTHER).alias(OTHER),
        F.count_if(F.col("reason") == TOO_FEW_FIELDS).alias(TOO_FEW_FIELDS),
        F.count_if(F.col("reason") == BAD_AGE).alias(BAD_AGE),
    )
    return counts.unpivot([], [MATCHED, OTHER, TOO_FEW_FIELDS, BAD_AGE], "outcome", "n")
