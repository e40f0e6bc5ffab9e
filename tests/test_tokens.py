from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.text import split_fields
from rowsmith.operators.tokens import (
    heavy_tokens, spread_wide_lines, tokenize, vocabulary_buckets, word_count,
)
from rowsmith.plans import tokens as P
from tests.oracle import assert_same_rows


def test_split_edge_cases(spark):
    rows = ["a\t\tb\t\t", "\ta", "", "\t\t", "x", "a\tb"]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = [r.f for r in df.select(split_fields(F.col("value")).alias("f")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x"], ["a", "b"]]


def test_tokenize_positions_and_bytes(spark):
    # made-up token lines with case, space and Unicode-form variants
    rows = [("s", "kestrel\tKestrel\tkestrel "), ("s", "café\tcafé"), ("s", "")]
    df = spark.createDataFrame(rows, "source string, value string")
    got = sorted((r.pos, r.word) for r in tokenize(df, keep=["source"]).collect())
    assert got == sorted([(0, "kestrel"), (1, "Kestrel"), (2, "kestrel "),
                          (0, "café"), (1, "café"), (0, "")])


def test_tokens_with_their_lines_take_space_in_proportion(spark, workdir):
    # made-up lines: many short ones, then some of 1,000 tokens
    short = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("value"))
    token = F.substring(F.md5(F.concat_ws("-", "id", "pos")), 1, 8)
    long = spark.range(10).select("id", F.explode(F.sequence(F.lit(1), F.lit(1000))).alias("pos"))
    long = long.groupBy("id").agg(F.concat_ws("\t", F.collect_list(token)).alias("value")).select("value")
    lines = short.union(long).select(F.lit("s").alias("source"), "value").coalesce(1)
    lines.write.parquet(f"{workdir}/word_lines.parquet")
    P.tokenize_lines(spark, workdir).write.parquet(f"{workdir}/tokens")
    taken = {t: sum(f.stat().st_size for f in Path(workdir, t).glob("*.parquet")) for t in ("word_lines.parquet", "tokens")}
    assert taken["tokens"] < 2.5 * taken["word_lines.parquet"]
    assert spark.read.parquet(f"{workdir}/tokens").count() == 50_000


def test_spread_wide_lines_keeps_all_rows(spark):
    wide = "\t".join(f"w{i}" for i in range(300))
    rows = sorted([("a\tb",), ("",), ("\t\t",), ("x" * 70_000,)] + [(wide,)] * 9)
    df = spark.createDataFrame(rows + [(None,)], "value string").coalesce(1)
    spread = spread_wide_lines(df, text_size=5 * len(wide))
    assert spread.where("value is null").count() == 1
    assert sorted(tuple(r) for r in spread.where("value is not null").collect()) == rows
    held = spread.where(F.col("value") == wide).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1
    assert spread_wide_lines(df.where("value = ''")).count() == 1


def test_word_count_sum_and_partition_independence(spark):
    rows = [("a\tb\ta",), ("a",), ("\t\t",), ("",), ("b\t\tc",)] * 7
    df = spark.createDataFrame(rows, "value string")
    one = sorted(word_count(df.coalesce(1)).collect())
    many = sorted(word_count(df.repartition(5)).collect())
    assert one == many
    assert dict((r.word, r.n) for r in one) == {"a": 21, "b": 14, "": 14, "c": 7}


def test_vocabulary_strict_and_overflow(spark):
    counts = spark.createDataFrame([("x", 1), ("y", 2), ("", 3)], "word string, n long")
    got = {r.word: r.bucket for r in vocabulary_buckets(counts, ["y", ""], strict=False).collect()}
    assert got == {"x": 2, "y": 0, "": 1}
    with pytest.raises(Exception):
        vocabulary_buckets(counts, ["y"], strict=True).collect()


def test_heavy_tokens_guarantee(spark):
    # one dominant token, a few medium ones and a long tail of singletons
    words = ["hot"] * 5000 + ["warm"] * 300 + ["mild"] * 40 + [f"t{i}" for i in range(4000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    total = len(words)
    phi = 0.01
    got = {r.word: r.n_est for r in heavy_tokens(df, phi).collect()}
    exact = {"hot": 5000, "warm": 300, "mild": 40}
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
    for w, est in got.items():
        n = exact.get(w, 1)
        assert n >= phi * total / 2
        assert abs(est - n) <= phi / 4 * total


def test_token_queries_match_sql(spark, sf01):
    assert_same_rows(P.tokenize_lines(spark, sf01), sf01, P.TOKENS_SQL)
    assert_same_rows(P.word_count_job(spark, sf01), sf01, P.WORD_COUNT_SQL)
    assert_same_rows(P.top_tokens(spark, sf01), sf01, P.TOP_TOKENS_SQL)
    assert_same_rows(P.vocabulary_word_count_job(spark, sf01), sf01, P.VOCABULARY_WORD_COUNT_SQL)


def test_heavy_tokens_bounds_on_table(spark, sf01):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW word_lines AS SELECT * FROM '{sf01}/word_lines.parquet'")
    exact = dict(con.execute(P.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    phi = 0.001
    got = {r.word: r.n_est for r in P.approx_heavy_tokens(spark, sf01, phi).collect()}
    assert {w for w, n in exact.items() if n >= phi * total} <= set(got)
    for w, est in got.items():
        assert exact[w] >= phi * total / 2
        assert abs(est - exact[w]) <= 0.0005 * total
