"""Reports over an exam-score table ``(class_id, name, age, sex, subject, score)``.

Four general operators cover the fixed reports:

* ``count_where``     - row counts (rows, not students) for named conditions, one pass
* ``mean_by``         - exact half-up rounded means per group
* ``extremes_by``     - min / max per group (the value only, not who earned it)
* ``qualifying_totals`` - per-student totals above a bar, optionally vetoed by a
  row condition, with the number of qualifiers (and their mean total)

A student is a name; repeated rows each count. NULL values are ignored by the
aggregates, and rows whose grouping key is NULL are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.rounding import mean_half_up, scaled_mean
from rowsmith.operators.ranking import top_n_per_group

MALE = "男"
FEMALE = "女"


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def count_where(df: DataFrame, conditions: Mapping[str, Column], label: str = "criterion") -> DataFrame:
    """``(label, n)``: one row per named condition, counted in a single scan.

    A row whose tested column is NULL does not meet the condition; a condition
    nothing meets gives 0, not a missing row.
    """
    counted = df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])
    return counted.unpivot([], list(conditions), label, "n")


def mean_by(df: DataFrame, value: str, by: Sequence[str], where: Column | None = None,
            places: int = 2, alias: str = "mean_score") -> DataFrame:
    """Per group of ``by``: mean of ``value`` rounded half-up to ``places`` decimals."""
    rows = df if where is None else df.where(where)
    rows = _not_null(rows, [*by, value])
    return rows.groupBy(*by).agg(
        mean_half_up(F.sum(value), F.count(value), places).alias(alias)
    )


def extremes_by(df: DataFrame, value: str, by: Sequence[str], where: Column | None = None,
                kinds: Sequence[str] = ("min", "max")) -> DataFrame:
    """Per group of ``by``: ``min_<value>`` and/or ``max_<value>`` (NULLs ignored)."""
    rows = df if where is None else df.where(where)
    rows = _not_null(rows, [*by, value])
    funcs = {"min": F.min, "max": F.max}
    return rows.groupBy(*by).agg(*[funcs[k](value).alias(f"{k}_{value}") for k in kinds])


def totals_by(df: DataFrame, key: Sequence[str], value: str = "score",
              where: Column | None = None, veto: Column | None = None) -> DataFrame:
    """Per ``key``: ``total`` (sum of ``value``) and, with ``veto``, ``vetoes`` (rows meeting it)."""
    rows = df if where is None else df.where(where)
    aggs = [F.sum(value).alias("total")]
    if veto is not None:
        aggs.append(F.count_if(veto).alias("vetoes"))
    return rows.groupBy(*key).agg(*aggs)


def qualifying_totals(df: DataFrame, key: str = "name", value: str = "score", over: int = 150,
                      where: Column | None = None, veto: Column | None = None,
                      with_mean: bool = False) -> DataFrame:
    """Students whose total exceeds ``over`` (strictly) and, with ``veto``, no row meets it.

    Returns ``(key, total, n_qualified[, avg_total])``; the summary columns are
    equal on every row and come from a scalar subquery over the qualifiers, so
    no single task ever holds all qualifying rows. No rows if nobody qualifies.
    """
    totals = totals_by(df, [key], value, where, veto)
    cond = F.col("total") > over
    if veto is not None:
        cond = cond & (F.col("vetoes") == 0)
    qualified = totals.where(cond).select(key, "total")
    summary = [qualified.agg(F.count(F.lit(1))).scalar().alias("n_qualified")]
    if with_mean:
        mean = qualified.agg(mean_half_up(F.sum("total"), F.count(F.lit(1)))).scalar()
        summary.append(mean.alias("avg_total"))
    return qualified.select(key, "total", *summary)


def top_totals_per_group(df: DataFrame, group: str, key: str, value: str, n: int) -> DataFrame:
    """Per ``group``, the ``n`` keys with the highest total, ties by key ascending."""
    totals = df.where(F.col(value).isNotNull()).groupBy(group, key).agg(F.sum(value).alias("total"))
    ranked = top_n_per_group(totals, [group], n, [F.col("total").desc(), F.col(key).asc()])
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), key, "total")


def head_counts(df: DataFrame, by: Sequence[str], key: str = "name") -> DataFrame:
    """Per group: distinct ``key`` values (``students``) next to row counts (``rows``)."""
    rows = _not_null(df, by)
    return rows.groupBy(*by).agg(
        F.count_distinct(key).alias("students"), F.count(F.lit(1)).alias("rows")
    )


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Mapping[str, float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group, approximate percentiles of ``value`` (each an actual data value).

    The rank error is at most ``rows / accuracy``.
    """
    rows = _not_null(df, [*by, value])
    pct = F.percentile_approx(value, list(probs.values()), accuracy)
    staged = rows.groupBy(*by).agg(pct.alias("_p"))
    return staged.select(*by, *[F.col("_p")[i].alias(name) for i, name in enumerate(probs)])


def report_cards(df: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """``(class_id, name, <subjects...>, total, class_rank)``: one row per student and class.

    Each subject has the mean score, rounded half-up to two decimals, or NULL.
    ``total`` sums the rounded means and ``class_rank`` is shared by equal totals.
    Other subjects and NULL scores are ignored. Ranks come from the number of
    students per total, so no task holds all students of a class.
    """
    student = ["class_id", "name"]
    rows = df.where(F.col("subject").isin(*subjects) & F.col("score").isNotNull())
    scores = {s: F.when(F.col("subject") == s, F.col("score")) for s in subjects}
    cents = rows.groupBy(*student).agg(*[scaled_mean(F.sum(v), F.count(v)).alias(s) for s, v in scores.items()])
    cents = cents.withColumn("total", sum((F.coalesce(s, F.lit(0)) for s in subjects), F.lit(0)))
    better = Window.partitionBy("class_id").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = cents.groupBy("class_id", "total").count().select(
        "class_id", "total", (F.coalesce(F.sum("count").over(better), F.lit(0)) + 1).cast("int").alias("class_rank")
    )
    return cents.join(ranks, ["class_id", "total"]).select(
        *student, *[(F.col(c) / 100).alias(c) for c in (*subjects, "total")], "class_rank"
    )
