import os

import pytest

from rowsmith.operators import quality as ops
from rowsmith.plans.sites import clean_route_audit
from rowsmith.sinks.audit import AuditTarget, append_audit

# made-up site records: id TAB url TAB name TAB age, url and age padded
RECORDS = [
    ("1\t www.example.com/1\tann\t 41", None, "matched"),
    ("2\t EXAMPLE.COM/2\tbob\t 22", None, "other"),
    ("3\t example.co/3\tcid\t -5 ", None, "other"),
    ("4\t example.com/4\tdee\t 7.0", "bad_age", None),
    ("5\t example.com/5\teve", "too_few_fields", None),
    ("6\t example.com/6\tfay\t 2147483648", "bad_age", None),
    ("7\t example.com/7\tgus\t 2147483647\textra", None, "matched"),
    ("8\t example.com/8\thal\t", "too_few_fields", None),
    ("9\t example.com/9\tivy\t ", "bad_age", None),
    ("", "too_few_fields", None),
    ("\t\t\t", "too_few_fields", None),
    ("10\t x.test\tjo\t +0012", None, "other"),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame([(r,) for r, _, _ in RECORDS], "value string")


def test_reasons_and_routes(spark, records):
    got = {r.value: (r.reason, r.route) for r in ops.classify(records, "example.com").collect()}
    assert got == {v: (reason, route) for v, reason, route in RECORDS}


def test_line_formats_keep_padding(spark, records):
    lines = {r.line for r in ops.route_records(records, "example.com").collect()}
    assert "1\t www.example.com/1\tann" in lines
    assert "2  EXAMPLE.COM/2  22" in lines


def test_outcomes_add_up(spark, records):
    got = {r.outcome: r.n for r in ops.outcome_counts(ops.classify(records, "example.com")).collect()}
    assert got == {"matched": 2, "other": 3, "too_few_fields": 4, "bad_age": 3}
    qc = ops.quality_counts(ops.flag_dirty(records)).first()
    assert (qc.all_count, qc.dirty_count) == (12, 7)


def test_job_writes_routes_with_crlf_and_audits(spark, records, tmp_path):
    src = tmp_path / "in"
    records.coalesce(2).write.text(str(src))
    out = tmp_path / "out"
    audit = AuditTarget("test_site_audit", location=str(tmp_path / "audit"))
    rows = clean_route_audit(spark, str(src), str(out), audit).collect()
    assert len(rows) == 5
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["_SUCCESS", "route=matched", "route=other"]
    raw = b"".join(open(os.path.join(out, "route=other", f), "rb").read()
                   for f in os.listdir(out / "route=other") if f.startswith("part-"))
    assert raw.count(b"\r\n") == 3
    logged = audit.read(spark).collect()
    assert [(r.all_count, r.dirty_count) for r in logged] == [(12, 7)]


def test_failed_job_appends_no_audit_row(spark, tmp_path):
    audit = AuditTarget("test_site_audit_fail", location=str(tmp_path / "audit"))
    with pytest.raises(Exception):
        clean_route_audit(spark, str(tmp_path / "missing"), str(tmp_path / "out"), audit)
    audit.ensure(spark)
    assert audit.read(spark).count() == 0


def test_job_with_only_dirty_records(spark, tmp_path):
    src = tmp_path / "in"
    spark.createDataFrame([("only\tthree\tfields",), ("",)], "value string").write.text(str(src))
    audit = AuditTarget("test_site_audit_dirty", location=str(tmp_path / "audit"))
    rows = clean_route_audit(spark, str(src), str(tmp_path / "out"), audit).collect()
    assert rows == []
    assert [(r.all_count, r.dirty_count) for r in audit.read(spark).collect()] == [(2, 2)]


def test_one_run_of_the_audit_table_is_read_alone(spark, tmp_path):
    audit = AuditTarget("test_audit_by_run", location=str(tmp_path / "audit"))
    for i in range(3):
        assert append_audit(spark, audit, f"site:{i}", 10 + i, i).first().all_count == 10 + i
    assert audit.read(spark).columns == ["run_id", "all_count", "dirty_count", "created_at"]
    assert audit.run(spark, "site:1").first().dirty_count == 1
    assert len(audit.read(spark).inputFiles()) == 3 and len(audit.run(spark, "site:1").inputFiles()) == 1
    # a new catalog finds the rows that are there
    spark.sql("DROP TABLE test_audit_by_run")
    audit.ensure(spark)
    assert audit.read(spark).count() == 3
