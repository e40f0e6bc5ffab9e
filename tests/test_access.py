import re

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import access as ops
from rowsmith.plans import access as plans

# made-up access-log lines in the common format, one without referer and agent
LINES = [
    '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 512 "-" "agent"',
    '192.0.2.1 - - [01/Jan/2024:00:59:02 +0000] "GET /b HTTP/1.1" 404 100 "-" "agent"',
    '192.0.2.2 - - [01/Jan/2024:01:00:03 +0000] "POST /c HTTP/1.1" 200 0',
    'fd00::1 - - [31/Dec/2023:23:59:59 +0000] "HEAD / HTTP/1.1" 304 0',
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("f.log", v) for v in LINES], "log_file string, value string")


def test_traffic_totals(spark, lines):
    got = {r.ip: (r.up, r.down, r.total) for r in ops.traffic_by_client(ops.parse_access_log(lines)).collect()}
    assert got == {"192.0.2.1": (604, 612, 1216), "192.0.2.2": (200, 0, 200), "fd00::1": (304, 0, 304)}


@pytest.mark.parametrize("bad", [
    '192.0.2.9 - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 -',
    '192.0.2.9 no quotes here 200 5',
])
def test_unparsable_line_fails(spark, bad):
    df = spark.createDataFrame([("f", bad)], "log_file string, value string")
    with pytest.raises(Exception):
        ops.parse_access_log(df).collect()


def test_salted_equals_plain_with_hot_client(spark):
    hot = '198.51.100.23 - - [02/Mar/2026:00:00:18 +0000] "GET /x HTTP/1.1" 200 {}'
    rows = [(hot.format(i % 7),) for i in range(3000)] + [(LINES[0],), (LINES[2],)]
    df = spark.createDataFrame(rows, "value string").repartition(5)
    plain = sorted(ops.traffic_by_client(ops.parse_access_log(df, keep=())).collect())
    for salts in (1, 3, 10):
        assert sorted(ops.traffic_by_client_salted(df, salts).collect()) == plain


def test_hourly_places_late_lines_by_their_own_time(spark, lines):
    got = {(r.hour.hour, r.ip): r.lines for r in ops.hourly_traffic(lines).collect()}
    assert got[(0, "192.0.2.1")] == 2 and got[(1, "192.0.2.2")] == 1 and got[(23, "fd00::1")] == 1


def test_status_bytes_sum_to_down(spark, lines):
    st = ops.status_size_by_client(lines).groupBy("ip").agg(F.sum("bytes").alias("b")).collect()
    assert {r.ip: r.b for r in st} == {"192.0.2.1": 612, "192.0.2.2": 0, "fd00::1": 0}


def test_duplicate_lines_per_file(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "x")], "log_file string, value string")
    got = {r.log_file: (r.lines, r.distinct_lines, r.repeated) for r in ops.duplicate_lines_per_file(df).collect()}
    assert got == {"a": (3, 2, 1), "b": (1, 1, 0)}


def test_approx_distinct_clients_within_bound(spark, sf01):
    import duckdb
    got = {r.day: r.clients_est for r in plans.approx_distinct_clients(spark, sf01).collect()}
    exact = dict(duckdb.connect().execute(
        f"SELECT CAST(strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') "
        f"AT TIME ZONE 'UTC' AS DATE), count(DISTINCT split_part(value, ' ', 1)) "
        f"FROM '{sf01}/access_lines.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_client_traffic_job_writes_text(spark, tmp_path, lines):
    src = tmp_path / "in"
    lines.select("value").write.text(str(src))
    out = tmp_path / "out"
    back = plans.client_traffic_to_text_job(spark, str(src), str(out))
    assert back.count() == 3
    text = spark.read.text(str(out)).collect()
    assert all(len(r.value.split("\t")) == 4 for r in text)
    with pytest.raises(ValueError):
        plans.client_traffic_to_text_job(spark, str(src), str(src / "nested"))


def test_loading_again_adds_nothing(spark, workdir):
    # made-up lines: a retry, the same line in another file, no agent, an empty referer, and no requests
    time = "[02/Mar/2026:23:59:59 +0000]"
    short, full = f'a - - {time} "GET /x?q=1 HTTP/1.1" 200 5', f'b - - {time} "GET / HTTP/1.1" 404 0 "" "agent, (x)"'
    rows = [("f", short), ("f", short), ("g", short), ("f", full), ("f", "no request"), ("g", f"{full}\n"), ("f", full.replace("Mar", "Xyz"))]
    lines = spark.createDataFrame(rows, "log_file string, value string")
    for _ in range(2):
        got = plans.load_requests_job(spark, lines, f"{workdir}/table", f"{workdir}/rejects").collect()
        assert sorted((r.log_file, r.ip, r.path, r.status, r.referer, r.agent) for r in got) == [
            ("f", "a", "/x?q=1", 200, None, None), ("f", "b", "/", 404, "", "agent, (x)"), ("g", "a", "/x?q=1", 200, None, None)]
        assert {str(r.day) for r in got} == {"2026-03-02"}
        assert spark.read.parquet(f"{workdir}/rejects").count() == 3


def test_visits_end_after_a_longer_pause(spark):
    times = ["10:00:00", "10:30:00", "11:00:00", "11:30:01", "11:30:01"]
    rows = [(f'a - - [02/Mar/2026:{t} +0000] "GET / HTTP/1.1" 200 1',) for t in times]
    got = ops.client_visits(spark.createDataFrame(rows, "value string")).collect()
    assert sorted(r.requests for r in got) == [2, 3]


def test_loading_reads_only_the_days_of_the_new_lines(spark, workdir, monkeypatch):
    def day(d):
        return spark.createDataFrame([("f", f'a - - [{d:02d}/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1')], "log_file string, value string")

    for d in (2, 3, 4):
        plans.load_requests_job(spark, day(d), f"{workdir}/table", f"{workdir}/rejects")
    written = []
    save = type(day(1).write).parquet

    def parquet(self, path, **options):
        written.append(self._df._jdf.queryExecution().executedPlan().toString())
        save(self, path, **options)

    monkeypatch.setattr(type(day(1).write), "parquet", parquet)
    assert plans.load_requests_job(spark, day(3), f"{workdir}/table", f"{workdir}/rejects").count() == 3
    assert re.search(r"PartitionFilters: \[[^\]]*2026-03-03", written[1])
