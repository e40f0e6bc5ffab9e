import os

from pyspark.sql import functions as F

from rowsmith.operators.quality import classify
from rowsmith.sinks.audit import AuditTarget
from rowsmith.streaming.sites import clean_route_audit_stream, routed_lines

# made-up site records arriving in two drops, with a repeated line and dirty rows
DROP_1 = ["1\t example.com/a\tann\t 30", "2\t other.test/b\tbob\t 7.0", "1\t example.com/a\tann\t 30"]
DROP_2 = ["3\t other.test/c\tcid\t 5", "4\t example.com/d\tdee", ""]


def test_stream_resumes_without_loss_or_duplicates(spark, tmp_path):
    landing = str(tmp_path / "landing")
    audit = AuditTarget("site_stream_audit_test", location=str(tmp_path / "audit"))
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema("value STRING").parquet(landing + "/*")
        clean_route_audit_stream(stream, ck, out, audit, "example.com", stream_name="test")

    spark.createDataFrame([(v,) for v in DROP_1], "value string").coalesce(1).write.parquet(
        os.path.join(landing, "d1"))
    run()
    run()  # nothing new: no output or audit change
    spark.createDataFrame([(v,) for v in DROP_2], "value string").coalesce(1).write.parquet(
        os.path.join(landing, "d2"))
    run()
    got = sorted(tuple(r) for r in routed_lines(spark, out).collect())
    batch = spark.createDataFrame([(v,) for v in DROP_1 + DROP_2], "value string")
    want = sorted(tuple(r) for r in classify(batch, "example.com").where(F.col("reason").isNull())
                  .select("route", "line").collect())
    assert got == want
    rows = audit.read(spark).orderBy("run_id").collect()
    assert [(r.run_id, r.all_count, r.dirty_count) for r in rows] == [("test:0", 3, 1), ("test:1", 3, 2)]
