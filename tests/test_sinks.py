import os

import pytest
from pyspark.sql import functions as F

from rowsmith.sinks.layout import write_by_key_list, write_fanout, write_routed
from rowsmith.sinks.text import write_delimited


def _folders(path):
    return sorted(f for f in os.listdir(path) if "=" in f)


def test_fanout_writes_every_row_to_every_output(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    out = str(tmp_path / "fan")
    write_fanout(df, out, ["l1", "l2", "l3"])
    assert _folders(out) == ["output=l1", "output=l2", "output=l3"]
    back = spark.read.text(out).groupBy("output").agg(F.sort_array(F.collect_list("value")).alias("v"))
    assert {r.output: r.v for r in back.collect()} == {n: ["1", "2", "3"] for n in ("l1", "l2", "l3")}
    with pytest.raises(ValueError):
        write_fanout(df, out, ["a", "a"])


def test_key_list_outputs_and_strict_mode(spark, tmp_path):
    df = spark.createDataFrame([("b", "b\t1"), ("a", "a\t2"), ("z", "z\t3")], "k string, value string")
    out = str(tmp_path / "keys")
    write_by_key_list(df, out, "k", ["a", "b"], strict=False)
    assert _folders(out) == ["bucket=0", "bucket=1", "bucket=2"]
    got = {r.bucket: r.value for r in spark.read.text(out).collect()}
    assert got == {0: "a\t2", 1: "b\t1", 2: "z\t3"}
    with pytest.raises(Exception):
        write_by_key_list(df, str(tmp_path / "strict"), "k", ["a", "b"], strict=True)


def test_routed_lines_keep_their_line_ends(spark, tmp_path):
    df = spark.createDataFrame([("m", "x\ty"), ("o", "p q"), ("m", "z")], "route string, line string")
    out = str(tmp_path / "routed")
    write_routed(df, out, line_sep="\r\n")
    back = spark.read.option("lineSep", "\r\n").text(out)
    assert sorted((r.route, r.value) for r in back.collect()) == [("m", "x\ty"), ("m", "z"), ("o", "p q")]


def test_delimited_files_are_sorted_and_counted(spark, tmp_path):
    df = spark.createDataFrame([(f"w{i % 37}", i) for i in range(200)], "word string, n long")
    out = str(tmp_path / "kv")
    write_delimited(df, out, ["word", "n"], num_files=4, sort_by=["word", "n"])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 4
    for f in parts:
        lines = open(os.path.join(out, f), encoding="utf-8").read().splitlines()
        keys = [(w, int(n)) for w, n in (line.split("\t") for line in lines)]
        assert keys == sorted(keys)


def test_empty_outputs_read_back_empty(spark, tmp_path):
    from rowsmith.plans.purchases import fanout_ids_job
    from rowsmith.plans.tokens import count_words_by_vocabulary_job

    empty_in = tmp_path / "in"
    spark.createDataFrame([], "value string").write.text(str(empty_in))
    got = count_words_by_vocabulary_job(spark, str(empty_in), str(tmp_path / "v"), ["a"], strict=False)
    assert got.collect() == [] and got.columns == ["bucket", "word", "n"]
    none = spark.createDataFrame([], "id long, item string, price double")
    fan = fanout_ids_job(spark, none, str(tmp_path / "f"))
    assert fan.collect() == [] and fan.columns == ["output", "id"]
