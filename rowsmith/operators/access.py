"""Access-log operators: typed parsing and per-client traffic reports.

The hottest client can send a large share of all lines. Sums and counts are
aggregated partially inside every task before the shuffle, so a hot client
costs one shuffled row per task; ``traffic_by_client_salted`` additionally
spreads the final merge over ``salts`` reducers for callers that want the
explicit two-stage shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.salting import occurrence_salt
from rowsmith.functions.weblog import (
    client_of, request_fields, request_time, transfer_fields, utc_day, utc_hour,
)


def parse_access_log(df: DataFrame, column: str = "value", keep=("log_file",),
                     strict: bool = True) -> DataFrame:
    """``(keep..., ip, up, down, total)`` per line; unparsable lines fail the query."""
    up, down = transfer_fields(column, strict=strict)
    keep_cols = [c for c in keep if c in df.columns]
    return (
        df.select(*keep_cols, client_of(column).alias("ip"), up.alias("up"), down.alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def traffic_by_client(parsed: DataFrame) -> DataFrame:
    """``(ip, up, down, total)`` summed per client."""
    return (
        parsed.groupBy("ip")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def traffic_by_client_salted(lines: DataFrame, salts: int = 10, column: str = "value") -> DataFrame:
    """Same rows as ``traffic_by_client`` in two stages: per (ip, salt), then per ip.

    The salt hashes the whole line, so reruns draw the same salts and the hot
    client's lines spread over ``salts`` groups in the first stage.
    """
    up, down = transfer_fields(column)
    parsed = lines.select(
        client_of(column).alias("ip"), up.alias("up"), down.alias("down"),
        occurrence_salt(salts, F.col(column)).alias("salt"),
    )
    partial = parsed.groupBy("ip", "salt").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return traffic_by_client(partial)


def hourly_traffic(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(hour, ip, lines, up, down, total)`` by the UTC hour of each line's own time."""
    up, down = transfer_fields(column)
    ts = request_time(column)
    staged = lines.select(
        utc_hour(ts).alias("hour"), client_of(column).alias("ip"), up.alias("up"), down.alias("down")
    )
    return (
        staged.groupBy("hour", "ip")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def status_size_by_client(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(ip, status, requests, bytes)`` reading the two fields as status and size."""
    status, size = transfer_fields(column)
    staged = lines.select(client_of(column).alias("ip"), status.cast("int").alias("status"),
                          size.alias("size"))
    return staged.groupBy("ip", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")
    )


def approx_distinct_clients(lines: DataFrame, column: str = "value", rsd: float = 0.02) -> DataFrame:
    """``(day, clients_est)``: HyperLogLog++ estimate of distinct clients per UTC day.

    Each group keeps a fixed-size sketch (relative standard deviation ``rsd``),
    so memory does not grow with the number of clients. At the default 0.02
    (4096 registers, about 1.6% standard error) an estimate is within 5% of the
    exact count about 99.7% of the time; a smaller ``rsd`` quadruples the
    sketch for each halving of the error.
    """
    staged = lines.select(utc_day(request_time(column)).alias("day"), client_of(column).alias("ip"))
    return staged.groupBy("day").agg(F.approx_count_distinct("ip", rsd).alias("clients_est"))


def duplicate_lines_per_file(lines: DataFrame, file_col: str = "log_file",
                             column: str = "value") -> DataFrame:
    """``(file, lines, distinct_lines, repeated)`` comparing lines byte for byte."""
    per_line = lines.groupBy(file_col, column).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy(file_col)
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_lines"))
    )


def daily_traffic(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(day, ip, lines, up, down, total)`` by the UTC day of each line's own time."""
    up, down = transfer_fields(column)
    staged = lines.select(
        utc_day(request_time(column)).alias("day"), client_of(column).alias("ip"),
        up.alias("up"), down.alias("down"),
    )
    return (
        staged.groupBy("day", "ip")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def error_shares_by_hour(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(hour, requests, client_error_share, server_error_share)`` by the UTC hour of request.

    Shares are the parts of the requests with a 4xx and a 5xx status, from 0 to 1.
    """
    status, _ = transfer_fields(column)
    staged = lines.select(utc_hour(request_time(column)).alias("hour"), status.alias("status"))
    requests = F.count(F.lit(1))
    return staged.groupBy("hour").agg(
        requests.alias("requests"),
        (F.count_if(F.col("status").between(400, 499)) / requests).alias("client_error_share"),
        (F.count_if(F.col("status").between(500, 599)) / requests).alias("server_error_share"),
    )


def client_visits(lines: DataFrame, gap_seconds: int = 1800, column: str = "value") -> DataFrame:
    """``(ip, visit_start, visit_end, requests, bytes)``: requests at most ``gap_seconds`` apart.

    Two requests of a client in the same slot of ``gap_seconds`` always belong to
    one visit, so each slot is aggregated first. The window that joins slots into
    visits thus sees one row per client and slot, however busy the client is.
    """
    _, size = transfer_fields(column)
    time = request_time(column)
    slots = (
        lines.select(client_of(column).alias("ip"), time.alias("time"), size.alias("size"))
        .groupBy("ip", F.floor(F.unix_seconds("time") / gap_seconds).alias("slot"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"),
             F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    )
    by_time = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = slots.withColumn("starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    return (
        starts.withColumn("visit", F.sum("starts").over(by_time))
        .groupBy("ip", "visit")
        .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
             F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
        .drop("visit")
    )


def parse_requests(lines: DataFrame, column: str = "value", file_col: str = "log_file") -> DataFrame:
    """Distinct lines per log file as ``(log_file, line, line_id, request, day)``.

    ``request`` is NULL for lines that are no requests; ``line_id`` is a 128-bit
    hash of the line.
    """
    once = lines.select(F.col(file_col).alias("log_file"), F.col(column).alias("line")).distinct()
    parsed = once.select("log_file", "line", F.md5("line").alias("line_id"), request_fields("line").alias("request"))
    return parsed.withColumn("day", utc_day(F.col("request.time")))
