import pytest
from pyspark.sql import functions as F

from rowsmith.operators.skew import numbered_tokens, salted_partial_count, scatter_tokens
from rowsmith.plans.skew import count_words_per_salt, scatter_tokens_to_files
from rowsmith.sources.text import read_numbered_lines


def test_equal_lines_draw_all_salts(spark):
    lines = spark.range(10_000).select(F.lit("kestrel").alias("value"), F.lit("f").alias("file"), F.col("id").alias("line"))
    counts = salted_partial_count(numbered_tokens(lines), 10).collect()
    assert len(counts) == 10 and sum(r.n for r in counts) == 10_000
    assert max(r.n for r in counts) < 1_300
    # 10,000 draws from 10,000 numbers hit about 6,321 different ones
    assert 6_100 < scatter_tokens(numbered_tokens(lines)).count() < 6_550


def test_written_partial_counts(spark, workdir):
    spark.createDataFrame([("a\tb-1",), ("a",), ("",)], "value string").write.text(f"{workdir}/in")
    count_words_per_salt(spark, f"{workdir}/in", f"{workdir}/out", salts=3)
    pairs = [r.value.split("\t") for r in spark.read.text(f"{workdir}/out").collect()]
    total = {}
    for key, n in pairs:
        word, salt = key.rsplit("-", 1)
        assert 0 <= int(salt) < 3
        total[word] = total.get(word, 0) + int(n)
    assert total == {"a": 2, "b-1": 1, "": 1}


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_salts_do_not_depend_on_the_split_into_tasks(spark, workdir, fmt):
    for i in range(3):
        lines = spark.range(400).repartition(1).selectExpr(f"concat('kestrel\tw', id % {i + 5}) as value")
        lines.write.mode("append").format(fmt).save(f"{workdir}/in/d{i % 2}")
    found = []
    for size in ("128m", "700b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        numbered = read_numbered_lines(spark, f"{workdir}/in/*" if fmt == "parquet" else f"{workdir}/in/d0", fmt)
        tasks = numbered.rdd.getNumPartitions()
        rows = sorted(map(tuple, numbered.collect()))
        assert len(set((file, line) for _, file, line in rows)) == len(rows) and {line for _, _, line in rows} == set(range(400))
        counts = sorted(map(tuple, count_words_per_salt(spark, f"{workdir}/in/d0", f"{workdir}/counts", input_format=fmt).collect()))
        found.append((rows, counts, tasks))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found[0][:2] == found[1][:2] and (fmt == "parquet" or found[0][2] < found[1][2])


def test_a_carriage_return_stays_within_its_token(spark, workdir):
    spark.createDataFrame([("a\rb\tc",)], "value string").write.parquet(f"{workdir}/in")
    back = scatter_tokens_to_files(spark, f"{workdir}/in", f"{workdir}/out", input_format="parquet")
    assert sorted(r.value.lstrip("0123456789") for r in back.collect()) == ["a\rb", "c"]
    counts = count_words_per_salt(spark, f"{workdir}/in", f"{workdir}/counts", input_format="parquet")
    assert sorted(r.word for r in counts.collect()) == ["a\rb", "c"]
