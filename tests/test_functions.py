import pytest
from pyspark.sql import functions as F

from rowsmith.functions.salting import (
    add_random_prefix, occurrence_salt, register_sql_functions, remove_random_prefix,
)
from rowsmith.functions.text import is_int32
from rowsmith.operators.functions import repeated_count, salt_round_trip
from rowsmith.operators.skew import merge_salted, salted_count, salted_partial_count, unsalt_key
from rowsmith.operators.tokens import tokenize, word_count


def test_remove_random_prefix_cases(spark):
    cases = [(None, None), ("ab", "ab"), ("7_ab", "ab"), ("_a_b", "a_b"), ("3_a_b", "a_b"), ("3_", "")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.u for r in df.select(remove_random_prefix("s").alias("u")).collect()]
    assert got == [want for _, want in cases]


def test_add_random_prefix_round_trips(spark):
    df = spark.createDataFrame([("ab",), ("a_b-1",), (None,), ("",)], "s string")
    out = df.select("s", add_random_prefix("s", 10).alias("t")).collect()
    for r in out:
        if r.s is None:
            assert r.t is None
        else:
            prefix, rest = r.t.split("_", 1)
            assert rest == r.s and 0 <= int(prefix) < 10
    with pytest.raises(ValueError):
        add_random_prefix("s", 0)


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT remove_random_prefix('3_a_b') AS u, prefix_text('x', 'Hello ') AS g, "
                    "remove_random_prefix(add_random_prefix('ab', 5)) AS r").first()
    assert (row.u, row.g, row.r) == ("a_b", "Hello x", "ab")
    assert spark.sql("SELECT prefix_text(NULL, 'Hello ') AS g").first().g is None


def test_repeated_count_is_global(spark):
    df = spark.range(10).repartition(4)
    assert [r.col1 for r in repeated_count(df).collect()] == [10, 10]


def test_salt_round_trip_on_awkward_tokens(spark):
    tokens = spark.createDataFrame([(w,) for w in ["a_b", "x-ray-7", "42", "", "_", "数据"] * 3], "word string")
    got = salt_round_trip(tokens).collect()
    assert len(got) == 6 and all(r.restored_ok and r.occurrences == 3 for r in got)


def test_is_int32(spark):
    cases = {"41": True, "-5": True, "+0012": True, "2147483647": True, "-2147483648": True,
             "2147483648": False, "7.0": False, "aaaaa": False, "": False, "1e3": False,
             "0000000000000000000041": True, "- 5": False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_int32(F.col("s")).alias("ok")).collect()}
    assert got == cases


def test_salted_count_equals_plain_count(spark):
    # made-up skewed token lines: one hot word, hyphens, underscores and digits
    rows = [("kestrel\tco-op",)] * 200 + [("kestrel\tx-ray-7\ta_b",)] * 30 + [("",), ("\t\t",), ("9\t9",)]
    lines = spark.createDataFrame(rows, "value string").repartition(4)
    plain = sorted(word_count(lines).collect())
    toks = tokenize(lines, keep=["value"])
    for salts in (1, 2, 10):
        assert sorted(salted_count(toks, salts).collect()) == plain
        partial = salted_partial_count(toks, salts)
        assert partial.groupBy("word").count().agg(F.max("count")).first()[0] <= salts
        assert sorted(merge_salted(partial).collect()) == plain


def test_unsalt_key_strips_only_final_suffix(spark):
    df = spark.createDataFrame([("x-ray-7-3",), ("co-op-0",), ("数据-9",)], "k string")
    assert [r.w for r in df.select(unsalt_key("k").alias("w")).collect()] == ["x-ray-7", "co-op", "数据"]


def test_occurrence_salt_is_deterministic(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("v"))
    a = [r.s for r in df.select(occurrence_salt(7, "v").alias("s")).collect()]
    b = [r.s for r in df.repartition(3).orderBy("v").select(occurrence_salt(7, "v").alias("s")).collect()]
    assert sorted(a) == sorted(b) and set(a) <= set(range(7)) and len(set(a)) == 7
