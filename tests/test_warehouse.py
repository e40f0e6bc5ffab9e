import pytest
from pyspark.sql import functions as F

from rowsmith.plans.warehouse import (
    SCORE_SCHEMA, export_delimited, export_jdbc, load_delimited, store_score_table,
)
from rowsmith.sinks.audit import AuditTarget


def test_export_then_load_doubles_on_second_load(spark, tmp_path):
    # made-up departments: trailing space, CJK, empty and NULL location
    rows = [(10, "LEDGER", "EAST"), (20, "LEGAL ", None), (30, "研发中心", ""), (40, "QA 2", "x y")]
    depts = spark.createDataFrame(rows, "deptno int, dname string, loc string")
    lines = export_delimited(depts, str(tmp_path / "export"))
    assert sorted(r.line for r in lines.collect()) == sorted(
        ["10\tLEDGER\tEAST", "20\tLEGAL \t", "30\t研发中心\t", "40\tQA 2\tx y"])
    spark.sql(f"CREATE TABLE dept_load_test (deptno INT, dname STRING, loc STRING) USING parquet "
              f"LOCATION '{tmp_path / 'table'}'")
    load_delimited(spark, lines.select(F.col("line").alias("value")), "dept_load_test")
    got = sorted(tuple(r) for r in spark.table("dept_load_test").collect())
    assert got == sorted([(10, "LEDGER", "EAST"), (20, "LEGAL ", ""), (30, "研发中心", ""), (40, "QA 2", "x y")])
    load_delimited(spark, lines.select(F.col("line").alias("value")), "dept_load_test")
    assert spark.table("dept_load_test").count() == 8


def test_load_fails_on_bad_line(spark, tmp_path):
    spark.sql(f"CREATE TABLE dept_bad_test (deptno INT, dname STRING, loc STRING) USING parquet "
              f"LOCATION '{tmp_path / 'table'}'")
    bad = spark.createDataFrame([("ten\tX\tY",)], "value string")
    with pytest.raises(Exception):
        load_delimited(spark, bad, "dept_bad_test")
    assert spark.table("dept_bad_test").count() == 0


def test_score_table_round_trip_and_declared_once(spark, tmp_path):
    rows = [(12, "甲", 19, "女", "math", 70), (12, "乙 丙", None, None, "chinese", None),
            (13, " pad ", 20, "男", "", 0)] * 2
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in SCORE_SCHEMA))
    first = store_score_table(spark, df, "scores_text_test", str(tmp_path / "t1"))
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(rows, key=repr)
    again = store_score_table(spark, df.where("class_id = 13"), "scores_text_test", str(tmp_path / "t2"))
    assert again.count() == 2 and spark.table("scores_text_test").count() == 2
    location = spark.sql("DESCRIBE TABLE EXTENDED scores_text_test").where("col_name = 'Location'").first()
    assert str(tmp_path / "t1") in location.data_type


def test_database_options(spark, workdir, monkeypatch):
    """A stand-in for the database, which records what Spark would be asked to do."""
    calls = []

    def read(self, url, table, **options):
        calls.append(("read", url, table, options["properties"]))
        return spark.createDataFrame([(1, "A", None, "x")], "deptno int, dname string, loc string, more string")

    def write(self, url, table, mode, properties):
        calls.append(("write", url, table, mode))

    monkeypatch.setattr("pyspark.sql.DataFrameReader.jdbc", read)
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.jdbc", write)
    lines = export_jdbc(spark, "jdbc:x", "dept", f"{workdir}/out", properties={"user": "u"})
    assert [r.line for r in lines.collect()] == ["1\tA\t"]
    load_delimited(spark, lines.withColumnRenamed("line", "value"), "copy", jdbc_url="jdbc:x")
    AuditTarget("audit", jdbc_url="jdbc:x").ensure(spark)
    assert calls == [("read", "jdbc:x", "dept", {"user": "u"}), ("write", "jdbc:x", "copy", "append"), ("write", "jdbc:x", "audit", "append")]
