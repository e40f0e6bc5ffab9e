"""Score reports over ``exam_scores``.

Each report covers every class, subject or sex present; a fixed cut such as
class 12 or the Chinese subject is a row of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.scores import (
    FEMALE, MALE, approx_quantiles, count_where, extremes_by, head_counts, mean_by,
    qualifying_totals, report_cards, top_totals_per_group,
)
from rowsmith.sources.tables import read_table


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exam_scores")


def _half_up(total: str, count: str) -> str:
    return f"CAST(floor((200 * ({total}) + ({count})) / (2.0 * ({count})))::HUGEINT AS DOUBLE) / 100"


SCORE_ROW_COUNTS_SQL = """
SELECT criterion, n FROM (
  SELECT count(*) FILTER (WHERE age < 20) AS age_under_20,
         count(*) FILTER (WHERE age = 20) AS age_20,
         count(*) FILTER (WHERE age > 20) AS age_over_20,
         count(*) FILTER (WHERE sex = '男') AS male,
         count(*) FILTER (WHERE sex = '女') AS female,
         count(*) FILTER (WHERE class_id = 12) AS class_12,
         count(*) FILTER (WHERE class_id = 13) AS class_13
  FROM exam_scores
) UNPIVOT (n FOR criterion IN (age_under_20, age_20, age_over_20, male, female, class_12, class_13))
"""

SUBJECT_MEAN_SCORES_SQL = f"""
SELECT subject, {_half_up('sum(score)', 'count(score)')} AS mean_score
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject
"""

STUDENT_MEAN_SCORES_SQL = f"""
SELECT name, {_half_up('sum(score)', 'count(score)')} AS mean_score
FROM exam_scores WHERE score IS NOT NULL GROUP BY name
"""

CLASS_MEAN_SCORES_SQL = f"""
SELECT class_id, {_half_up('sum(score)', 'count(score)')} AS mean_score
FROM exam_scores WHERE score IS NOT NULL GROUP BY class_id
"""

CLASS_SEX_MEAN_SCORES_SQL = f"""
SELECT class_id, sex, {_half_up('sum(score)', 'count(score)')} AS mean_score
FROM exam_scores WHERE sex IS NOT NULL AND score IS NOT NULL GROUP BY class_id, sex
"""

SUBJECT_TOP_SCORES_SQL = """
SELECT subject, max(score) AS max_score FROM exam_scores
WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject
"""

CLASS_SUBJECT_SCORE_RANGE_SQL = """
SELECT class_id, subject, min(score) AS min_score, max(score) AS max_score FROM exam_scores
WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY class_id, subject
"""

CLASS12_FEMALE_HIGH_TOTALS_SQL = """
WITH totals AS (
  SELECT name, CAST(sum(score) AS BIGINT) AS total FROM exam_scores
  WHERE class_id = 12 AND sex = '女' GROUP BY name
), q AS (SELECT * FROM totals WHERE total > 150)
SELECT name, total, (SELECT count(*) FROM q) AS n_qualified FROM q
"""

SENIOR_HIGH_TOTALS_MATH_VETO_SQL = f"""
WITH totals AS (
  SELECT name, CAST(sum(score) AS BIGINT) AS total,
         count(*) FILTER (WHERE subject = 'math' AND score < 70) AS vetoes
  FROM exam_scores WHERE age >= 19 GROUP BY name
), q AS (SELECT name, total FROM totals WHERE total > 150 AND vetoes = 0),
s AS (SELECT count(*) AS n, sum(total) AS t FROM q)
SELECT name, total, s.n AS n_qualified, {_half_up('s.t', 's.n')} AS avg_total FROM q, s
"""

CLASS_TOP_STUDENTS_SQL = """
WITH totals AS (
  SELECT class_id, name, CAST(sum(score) AS BIGINT) AS total FROM exam_scores
  WHERE score IS NOT NULL GROUP BY class_id, name
), ranked AS (
  SELECT class_id, CAST(row_number() OVER (PARTITION BY class_id ORDER BY total DESC, name) AS INTEGER)
         AS rank, name, total FROM totals
)
SELECT * FROM ranked WHERE rank <= 3
"""

CLASS_SEX_HEAD_COUNTS_SQL = """
SELECT class_id, sex, count(DISTINCT name) AS students, count(*) AS rows
FROM exam_scores WHERE sex IS NOT NULL GROUP BY class_id, sex
"""


def score_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows meeting each of seven fixed conditions on age, sex and class."""
    c = F.col
    return count_where(_scores(spark, base), {
        "age_under_20": c("age") < 20,
        "age_20": c("age") == 20,
        "age_over_20": c("age") > 20,
        "male": c("sex") == MALE,
        "female": c("sex") == FEMALE,
        "class_12": c("class_id") == 12,
        "class_13": c("class_id") == 13,
    })


def subject_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per subject (exact, case-sensitive subject), half-up to 2 decimals."""
    return mean_by(_scores(spark, base), "score", ["subject"])


def student_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per student name over all classes and subjects."""
    return mean_by(_scores(spark, base), "score", ["name"])


def class_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per class over all subjects."""
    return mean_by(_scores(spark, base), "score", ["class_id"])


def class_sex_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per class and sex."""
    return mean_by(_scores(spark, base), "score", ["class_id", "sex"])


def subject_top_scores(spark: SparkSession, base: str) -> DataFrame:
    """Highest score per subject."""
    return extremes_by(_scores(spark, base), "score", ["subject"], kinds=["max"])


def class_subject_score_range(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest score per class and subject."""
    return extremes_by(_scores(spark, base), "score", ["class_id", "subject"])


def class12_female_high_totals(spark: SparkSession, base: str) -> DataFrame:
    """Class 12 female students with a total above 150, and how many there are."""
    where = (F.col("class_id") == 12) & (F.col("sex") == FEMALE)
    return qualifying_totals(_scores(spark, base), over=150, where=where)


def senior_high_totals_math_veto(spark: SparkSession, base: str) -> DataFrame:
    """Students aged 19+ with a total above 150 and no math score under 70."""
    veto = (F.col("subject") == "math") & (F.col("score") < 70)
    return qualifying_totals(_scores(spark, base), over=150, where=F.col("age") >= 19,
                             veto=veto, with_mean=True)


def class_top_students(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` students with the highest total in each class."""
    return top_totals_per_group(_scores(spark, base), "class_id", "name", "score", n)


def class_sex_head_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students and score rows per class and sex."""
    return head_counts(_scores(spark, base), ["class_id", "sex"], "name")


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile score per subject."""
    return approx_quantiles(_scores(spark, base), "score", ["subject"], {"p50": 0.5, "p90": 0.9})


CLASS_SUBJECT_MEAN_SCORES_SQL = f"""
SELECT class_id, subject, {_half_up('sum(score)', 'count(score)')} AS mean_score
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY class_id, subject
"""

SUBJECT_SCORE_BANDS_SQL = """
SELECT subject, CAST(least(score // 10, 9) * 10 AS INTEGER) AS band_start,
       CAST(CASE WHEN least(score // 10, 9) = 9 THEN 100 ELSE least(score // 10, 9) * 10 + 9 END
            AS INTEGER) AS band_end,
       count(*) AS rows
FROM exam_scores WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3
"""


def class_subject_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score per class and subject, half-up to two decimals."""
    return mean_by(_scores(spark, base), "score", ["class_id", "subject"])


def subject_score_bands(spark: SparkSession, base: str) -> DataFrame:
    """Score distribution: rows per subject in ten-point bands (the top band is 90-100)."""
    rows = _scores(spark, base).where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    band = F.least(F.floor(F.col("score") / 10), F.lit(9)).cast("int")
    return rows.groupBy(
        "subject",
        (band * 10).alias("band_start"),
        F.when(band == 9, F.lit(100)).otherwise(band * 10 + 9).alias("band_end"),
    ).agg(F.count(F.lit(1)).alias("rows"))


SUBJECTS = ["chinese", "math", "english"]

STUDENT_REPORT_CARDS_SQL = f"""
WITH m AS (
  SELECT class_id, name, subject, {_half_up('sum(score)', 'count(score)')} AS mean
  FROM exam_scores WHERE subject IN ('chinese', 'math', 'english') AND score IS NOT NULL
  GROUP BY class_id, name, subject
), c AS (
  SELECT class_id, name, max(mean) FILTER (WHERE subject = 'chinese') AS chinese,
         max(mean) FILTER (WHERE subject = 'math') AS math, max(mean) FILTER (WHERE subject = 'english') AS english,
         sum(CAST(mean AS DECIMAL(18, 2))) AS total
  FROM m GROUP BY class_id, name
)
SELECT class_id, name, chinese, math, english, CAST(total AS DOUBLE) AS total,
       CAST(rank() OVER (PARTITION BY class_id ORDER BY total DESC) AS INTEGER) AS class_rank
FROM c
"""


def student_report_cards(spark: SparkSession, base: str) -> DataFrame:
    """Mean score of each student in each main subject, their total and the rank in class."""
    return report_cards(_scores(spark, base), SUBJECTS)
