import pytest
from pyspark.sql import functions as F

from rowsmith.functions.rounding import mean_half_up
from rowsmith.operators.scores import mean_by, qualifying_totals
from rowsmith.plans import scores as P
from tests.oracle import assert_same_rows

SCHEMA = "class_id int, name string, age int, sex string, subject string, score int"

# made-up students by three subjects: (name, class, age, sex, chinese, math, english)
BASE = [
    ("Noor", 12, 18, "女", 41, 77, 58),
    ("Piet", 12, 21, "男", 64, 35, 92),
    ("Quan", 13, 20, "男", 88, 81, 16),
    ("Rosa", 13, 22, "女", 73, 69, 95),
    ("Sami", 9, 19, "男", 52, 74, 47),
]


@pytest.fixture(scope="module")
def scores_dir(spark, tmp_path_factory):
    rows = []
    for name, cls, age, sex, ch, ma, en in BASE:
        for subject, score in (("chinese", ch), ("math", ma), ("english", en)):
            rows.append((cls, name, age, sex, subject, score))
    folder = tmp_path_factory.mktemp("scores")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "exam_scores.parquet"))
    return str(folder)


def test_mean_half_up_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (107, 40), (1, 3), (-1, 2), (0, 0)], "s long, c long")
    got = [r.m for r in df.select(mean_half_up(F.col("s"), F.col("c")).alias("m")).collect()]
    assert got == [1.01, 2.68, 0.33, -0.5, None]


def test_fixed_reports(spark, scores_dir):
    counts = {r.criterion: r.n for r in P.score_row_counts(spark, scores_dir).collect()}
    assert counts == {"age_under_20": 6, "age_20": 3, "age_over_20": 6, "male": 9,
                      "female": 6, "class_12": 6, "class_13": 6}
    subj = {r.subject: r.mean_score for r in P.subject_mean_scores(spark, scores_dir).collect()}
    assert subj == {"chinese": 63.6, "math": 67.2, "english": 61.6}
    stud = {r.name: r.mean_score for r in P.student_mean_scores(spark, scores_dir).collect()}
    assert stud == {"Noor": 58.67, "Piet": 63.67, "Quan": 61.67, "Rosa": 79.0, "Sami": 57.67}
    cls = {(r.class_id, r.sex): r.mean_score for r in P.class_sex_mean_scores(spark, scores_dir).collect()}
    assert cls == {(12, "女"): 58.67, (12, "男"): 63.67, (13, "男"): 61.67, (13, "女"): 79.0, (9, "男"): 57.67}
    rng = {(r.class_id, r.subject): (r.min_score, r.max_score)
           for r in P.class_subject_score_range(spark, scores_dir).collect()}
    assert rng[(12, "chinese")] == (41, 64) and rng[(13, "english")] == (16, 95)
    high = P.class12_female_high_totals(spark, scores_dir).collect()
    assert [(r.name, r.total, r.n_qualified) for r in high] == [("Noor", 176, 1)]
    vetoed = sorted(P.senior_high_totals_math_veto(spark, scores_dir).collect())
    assert [(r.name, r.total, r.n_qualified, r.avg_total) for r in vetoed] == [
        ("Quan", 185, 2, 179.0), ("Sami", 173, 2, 179.0)]


def test_odd_rows(spark):
    rows = [
        (12, "x", 18, "女", "chinese", 75), (12, "x", 18, "女", "english", 75),  # total exactly 150
        (12, "y", 19, "女", "chinese", 90), (12, "y", 19, "女", "english", 90),  # no math row
        (12, "z", 19, None, "math", 69), (12, "z", 19, None, "chinese", 100),
        (13, "z", 30, "男", "math", 100),  # one name in two classes
        (12, "w", None, "女", "math", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    q = qualifying_totals(df, over=150, where=F.col("age") >= 19,
                          veto=(F.col("subject") == "math") & (F.col("score") < 70), with_mean=True)
    assert [(r.name, r.total) for r in q.collect()] == [("y", 180)]
    empty = qualifying_totals(df.where("false"), over=150)
    assert empty.count() == 0
    means = {r.name: r.mean_score for r in mean_by(df, "score", ["name"]).collect()}
    assert "w" not in means and means["z"] == 89.67


@pytest.mark.parametrize("name", [
    "score_row_counts", "subject_mean_scores", "student_mean_scores", "class_mean_scores",
    "class_sex_mean_scores", "subject_top_scores", "class_subject_score_range",
    "class12_female_high_totals", "senior_high_totals_math_veto", "class_top_students",
    "class_sex_head_counts",
])
def test_score_queries_match_sql(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        base = f"{data_root}/{sf}"
        assert_same_rows(getattr(P, name)(spark, base), base, getattr(P, name.upper() + "_SQL"))


def test_quantiles_within_bound(spark, sf01):
    import duckdb
    got = {r.subject: (r.p50, r.p90) for r in P.approx_score_quantiles(spark, sf01).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT subject, list(score ORDER BY score) FROM '{sf01}/exam_scores.parquet' "
        "WHERE subject IS NOT NULL AND score IS NOT NULL GROUP BY subject").fetchall()
    for subject, scores in rows:
        m = len(scores)
        for value, p in zip(got[subject], (0.5, 0.9)):
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, "quantile must be a data value"
            assert min(abs(r - p * m) for r in ranks) <= 0.01 * m + 1
