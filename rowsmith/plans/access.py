"""Traffic jobs and reports over web-server access logs (``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import access as ops
from rowsmith.operators.ranking import top_n
from rowsmith.plans.scratch import new_run_folder
from rowsmith.sinks.text import refuse_overlap, write_delimited
from rowsmith.sources.paths import exists
from rowsmith.sources.tables import read_table, table_path
from rowsmith.sources.text import LINE_FEED, read_delimited, read_lines

TRAFFIC_SCHEMA = [("ip", "string"), ("up", "long"), ("down", "long"), ("total", "long")]

# The same field rules in SQL: client before the first space, the two fields
# after the second double quote, trimmed.
PARSE_ACCESS_LOG_SQL = """
WITH f AS (
  SELECT log_file, value, split_part(value, ' ', 1) AS ip,
         string_split(trim(regexp_extract(value, '^[^"]*"[^"]*"(.*)$', 1)), ' ') AS tail
  FROM access_lines
)
SELECT log_file, ip, CAST(tail[1] AS BIGINT) AS up, CAST(tail[2] AS BIGINT) AS down,
       CAST(tail[1] AS BIGINT) + CAST(tail[2] AS BIGINT) AS total
FROM f
"""

CLIENT_TRAFFIC_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL})
SELECT ip, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM p GROUP BY ip
"""

SALTED_CLIENT_TRAFFIC_SQL = CLIENT_TRAFFIC_SQL

TOP_CLIENTS_BY_TRAFFIC_SQL = f"""
WITH t AS ({CLIENT_TRAFFIC_SQL})
SELECT CAST(row_number() OVER (ORDER BY total DESC, ip) AS INTEGER) AS rank, ip, up, down, total
FROM t ORDER BY total DESC, ip LIMIT 10
"""

HOURLY_CLIENT_TRAFFIC_SQL = f"""
WITH p AS (
  SELECT date_trunc('hour', strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1),
                                     '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC') AS hour, *
  FROM ({PARSE_ACCESS_LOG_SQL.replace('SELECT log_file, ip,', 'SELECT log_file, value, ip,')})
)
SELECT hour, ip, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM p GROUP BY hour, ip
"""

STATUS_SIZE_BY_CLIENT_SQL = f"""
WITH p AS ({PARSE_ACCESS_LOG_SQL})
SELECT ip, CAST(up AS INTEGER) AS status, count(*) AS requests, CAST(sum(down) AS BIGINT) AS bytes
FROM p GROUP BY ip, up
"""

ACCESS_DUPLICATE_LINES_SQL = """
SELECT log_file, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(*) - count(DISTINCT value) AS repeated
FROM access_lines GROUP BY log_file
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_lines")


def client_traffic_to_text_job(spark: SparkSession, input_path: str, output_path: str,
                               input_format: str = "text") -> DataFrame:
    """Total both transfer fields per client and write ``ip TAB up TAB down TAB total``.

    Replaces ``output_path``; any unparsable line fails the job before the
    output is committed. Returns the written totals read back.
    """
    refuse_overlap(input_path, output_path)
    parsed = ops.parse_access_log(read_lines(spark, input_path, fmt=input_format), keep=())
    write_delimited(ops.traffic_by_client(parsed), output_path, ["ip", "up", "down", "total"])
    return read_delimited(spark, output_path, TRAFFIC_SCHEMA, line_sep=LINE_FEED)


def parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Every access line as typed ``(log_file, ip, up, down, total)``."""
    return ops.parse_access_log(_lines(spark, base))


def client_traffic_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-client totals of ``access_lines`` written as text."""
    return client_traffic_to_text_job(spark, table_path(base, "access_lines"),
                                      new_run_folder(spark, "client_traffic"), input_format="parquet")


def salted_client_traffic(spark: SparkSession, base: str, salts: int = 10) -> DataFrame:
    """Per-client totals in two salted stages."""
    return ops.traffic_by_client_salted(_lines(spark, base).select("value"), salts)


def top_clients_by_traffic(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest total, ties by ip."""
    totals = ops.traffic_by_client(ops.parse_access_log(_lines(spark, base).select("value"), keep=()))
    ranked = top_n(totals, k, [F.col("total").desc(), F.col("ip").asc()])
    return ranked.select(F.col("rank").cast("int"), "ip", "up", "down", "total")


def hourly_client_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Lines and transfer totals per UTC hour of request and client."""
    return ops.hourly_traffic(_lines(spark, base).select("value"))


def status_size_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Requests and bytes per client and HTTP status."""
    return ops.status_size_by_client(_lines(spark, base).select("value"))


def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct clients per UTC day."""
    return ops.approx_distinct_clients(_lines(spark, base).select("value"))


def access_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: lines, distinct lines and exact repeats."""
    return ops.duplicate_lines_per_file(_lines(spark, base))


DAILY_CLIENT_TRAFFIC_SQL = f"""
WITH p AS (
  SELECT CAST(strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')
              AT TIME ZONE 'UTC' AS DATE) AS day, *
  FROM ({PARSE_ACCESS_LOG_SQL.replace('SELECT log_file, ip,', 'SELECT log_file, value, ip,')})
)
SELECT day, ip, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM p GROUP BY day, ip
"""


def daily_client_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Lines and transfer totals per UTC day of request and client."""
    return ops.daily_traffic(_lines(spark, base).select("value"))


ACCESS_STATUS_SHARE_BY_HOUR_SQL = f"""
WITH p AS (
  SELECT date_trunc('hour', strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')) AS hour, up
  FROM ({PARSE_ACCESS_LOG_SQL.replace('SELECT log_file, ip,', 'SELECT log_file, value, ip,')})
)
SELECT hour, count(*) AS requests, count(*) FILTER (WHERE up BETWEEN 400 AND 499) / count(*) AS client_error_share,
       count(*) FILTER (WHERE up BETWEEN 500 AND 599) / count(*) AS server_error_share
FROM p GROUP BY hour
"""

CLIENT_VISITS_SQL = f"""
WITH p AS (
  SELECT strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS time, *
  FROM ({PARSE_ACCESS_LOG_SQL.replace('SELECT log_file, ip,', 'SELECT log_file, value, ip,')})
), s AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY ip ORDER BY time) > INTERVAL 30 MINUTE, true) AS starts
  FROM p
), v AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY time) AS visit FROM s
)
SELECT ip, min(time) AS visit_start, max(time) AS visit_end, count(*) AS requests,
       CAST(sum(down) AS BIGINT) AS bytes
FROM v GROUP BY ip, visit
"""

ACCESS_LOG_LOAD_SQL = """
WITH m AS (
  SELECT log_file, regexp_extract(value,
    '^(\\S*) \\S+ \\S+ \\[([^\\]]+)\\] "(\\S+) ([^"]*) [^" ]+" (\\d+) (\\d+)( "([^"]*)" "(.*)")?$',
    ['ip', 'time', 'method', 'path', 'status', 'bytes', 'rest', 'referer', 'agent']) AS r
  FROM (SELECT DISTINCT log_file, value FROM access_lines)
), t AS (SELECT *, strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') AS time FROM m WHERE r.time != '')
SELECT log_file, r.ip, time, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, r.method, r.path,
       CAST(r.status AS INTEGER) AS status, CAST(r.bytes AS BIGINT) AS bytes,
       CASE WHEN r.rest != '' THEN r.referer END AS referer,
       CASE WHEN r.rest != '' THEN r.agent END AS agent
FROM t
"""

REQUEST_COLUMNS = ["log_file", "ip", "time", "day", "method", "path", "status", "bytes", "referer", "agent"]
REQUEST_TABLE = ("log_file STRING, line_id STRING, ip STRING, time TIMESTAMP, method STRING, path STRING, "
                 "status INT, bytes BIGINT, referer STRING, agent STRING, day DATE")
REJECT_TABLE = "log_file STRING, line_id STRING, line STRING"


def load_requests_job(spark: SparkSession, lines: DataFrame, table: str, rejects: str) -> DataFrame:
    """Add the requests in ``lines`` (log_file, value) to the Parquet table at ``table``.

    The table is partitioned by ``day`` (UTC). A line that its log file holds
    several times, or that an earlier run has loaded, is not loaded again, so a
    run can be repeated after a failure; of the table, only the days of the new lines
    are read for that. Lines that are no requests go to
    ``rejects`` with their log file. Returns the whole table.
    """
    parsed = ops.parse_requests(lines)
    good = parsed.where("request is not null").select("log_file", "line_id", "request.*", "day")
    bad = parsed.where("request is null").select("log_file", "line_id", "line")
    for rows, path, schema, by in ((bad, rejects, REJECT_TABLE, []), (good, table, REQUEST_TABLE, ["day"])):
        if exists(spark, path):
            known = spark.read.schema(schema).parquet(path).select("log_file", "line_id", *by)
            if by:
                # only the days of the new lines are read, one value per day
                known = known.where(F.col("day").isin([r.day for r in rows.select("day").distinct().collect()]))
            rows = rows.join(known, ["log_file", "line_id", *by], "left_anti")
        # evens out the files of each day, also where one day holds most lines
        rows = rows.hint("rebalance", *by)
        rows.write.mode("append").partitionBy(*by).parquet(path)
    return spark.read.schema(REQUEST_TABLE).parquet(table).select(*REQUEST_COLUMNS)


def access_log_load_job(spark: SparkSession, base: str) -> DataFrame:
    """All access lines loaded into a new request table."""
    folder = new_run_folder(spark, "requests")
    return load_requests_job(spark, _lines(spark, base), f"{folder}/table", f"{folder}/rejects")


def access_status_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Requests and the shares of 4xx and 5xx responses per UTC hour."""
    return ops.error_shares_by_hour(_lines(spark, base).select("value"))


def client_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits of each client, half an hour without a request apart."""
    return ops.client_visits(_lines(spark, base).select("value"))
