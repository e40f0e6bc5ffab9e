"""Reports on how clients move and return, over the table ``access_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import visitors as ops
from rowsmith.sources.tables import read_table

_TIME = "strptime(regexp_extract(value, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')"

CLIENT_PEAK_RATES_SQL = f"""
WITH r AS (
  SELECT split_part(value, ' ', 1) AS ip, {_TIME} AS time FROM (SELECT DISTINCT log_file, value FROM access_lines)
), c AS (
  SELECT ip, time, count(*) OVER (PARTITION BY ip ORDER BY time
                                  RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
  FROM r
)
SELECT ip, n AS peak_requests, time AS peak_start
FROM c QUALIFY row_number() OVER (PARTITION BY ip ORDER BY n DESC, time) = 1
"""

PAGE_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT split_part(value, ' ', 1) AS ip, {_TIME} AS time,
         split_part(regexp_extract(value, '"\\S+ ([^"]*) [^" ]+"', 1), '?', 1) AS page
  FROM (SELECT DISTINCT log_file, value FROM access_lines)
), f AS (
  SELECT page AS from_page, lead(page) OVER w AS to_page, lead(time) OVER w - time AS pause
  FROM r WINDOW w AS (PARTITION BY ip ORDER BY time, page)
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM f WHERE pause <= INTERVAL 30 MINUTE GROUP BY from_page, to_page
"""

CLIENT_RETENTION_SQL = f"""
WITH s AS (
  SELECT DISTINCT split_part(value, ' ', 1) AS ip, CAST({_TIME} AT TIME ZONE 'UTC' AS DATE) AS day FROM access_lines
), f AS (
  SELECT *, min(day) OVER (PARTITION BY ip) AS first_day FROM s
), d AS (
  SELECT first_day, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT first_day FROM f)
)
SELECT d.first_day, CAST(d.day - d.first_day AS INTEGER) AS days_later, count(f.ip) AS clients,
       count(f.ip) / first_value(count(f.ip)) OVER (PARTITION BY d.first_day ORDER BY d.day) AS share
FROM d LEFT JOIN f ON f.first_day = d.first_day AND f.day = d.day GROUP BY d.first_day, d.day
"""


def client_peak_rates(spark: SparkSession, base: str) -> DataFrame:
    """The most requests each client sent within any 60 seconds, to choose a rate limit."""
    return ops.peak_rates(read_table(spark, base, "access_lines"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Which page clients request after which, half an hour apart at most."""
    return ops.page_transitions(read_table(spark, base, "access_lines"))


def client_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the clients first seen on each day, how many come back on each later day."""
    return ops.retention(read_table(spark, base, "access_lines"))
