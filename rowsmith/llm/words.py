"""Column expressions for comparing texts by their words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


#: Scripts that are written without spaces between words; each of their letters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, and single letters of ``UNSPACED`` scripts; null gives an empty array."""

    def apart(t: Column) -> Column:
        return F.when(t.rlike(UNSPACED), F.regexp_replace(t, UNSPACED, " $1 ")).otherwise(t)

    lower = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    # most texts have none of these letters, and those in ASCII cannot
    lower = once(lower, lambda t: F.when(F.octet_length(t) > F.length(t), apart(t)).otherwise(t))
    spaced = F.trim(F.regexp_replace(lower, r"[^\p{L}\p{M}\p{N}]+", " "))
    return once(spaced, lambda t: F.when(t != "", F.split(t, " ")).otherwise(F.array().cast("array<string>")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order; fewer words count as one run, none as no run."""

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (width - 1)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width))))

    return F.coalesce(once(F.transform(words, lambda w: F.xxhash64(w)), hashed), F.array().cast("array<bigint>"))
