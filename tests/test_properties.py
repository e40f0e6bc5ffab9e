"""Property tests against plain-Python statements of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.functions.salting import add_random_prefix, remove_random_prefix
from rowsmith.functions.text import is_int32, split_fields

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_like_java(line: str, sep: str = "\t") -> list[str]:
    """The rule stated plainly: split on the separator, then drop trailing empty
    fields, except that an empty line is one empty field."""
    if line == "":
        return [""]
    fields = line.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def int32_like_java(text: str) -> bool:
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= c <= "9" for c in body):
        return False
    return -(2**31) <= int(text) <= 2**31 - 1


LINES = st.lists(st.text(alphabet="ab\t é_-\n", max_size=12), min_size=1, max_size=30)


@SETTINGS
@given(LINES)
def test_split_matches_rule(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.f for r in df.select(split_fields(F.col("value")).alias("f")).collect()]
    assert got == [split_like_java(v) for v in lines]


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.text(alphabet="+-0123456789.e ", max_size=12),
), min_size=1, max_size=30))
def test_int32_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(is_int32(F.col("t")).alias("ok")).collect()]
    assert got == [int32_like_java(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab_9-", max_size=8)), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=50))
def test_unsalt_undoes_salt(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.u for r in df.select(remove_random_prefix(add_random_prefix("v", n)).alias("u")).collect()]
    assert got == values


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=-10**12, max_value=10**12),
                          st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=30))
def test_half_up_mean_is_exact(spark, pairs):
    import math
    from fractions import Fraction

    from rowsmith.functions.rounding import mean_half_up

    df = spark.createDataFrame(pairs, "s long, c long")
    got = [r.m for r in df.select(mean_half_up(F.col("s"), F.col("c")).alias("m")).collect()]
    want = [math.floor(Fraction(s, c) * 100 + Fraction(1, 2)) / 100 for s, c in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4 * 10**11), min_size=1, max_size=30),
       st.sampled_from([1, 3, 134217728]))
def test_block_fill_matches_arithmetic(spark, lengths, block):
    from rowsmith.operators.manifest import block_fill

    df = spark.createDataFrame([(f"/f{i}", n) for i, n in enumerate(lengths)], "path string, length long")
    got = {r.path: (r.blocks, r.partial_blocks) for r in block_fill(df, block).collect()}
    assert got == {f"/f{i}": (-(-n // block), int(n % block != 0)) for i, n in enumerate(lengths)}
