"""How clients move and return: request peaks, page transitions and retention.

A client can send a large share of all requests. Its requests are therefore cut
into slots of time, and the first requests of a slot are also given to the slot
before it, as far as a look ahead from there can reach. Each slot is then worked on
alone, and no task holds all requests of a client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.weblog import client_of, request_fields, request_time, utc_day


def _line_id() -> Column:
    """The same number for all copies of a line in its log file."""
    return F.xxhash64("log_file", "value").alias("line_id")


def _own_slot(length: int) -> Column:
    """The slot of ``length`` seconds in which a request (``second``) lies."""
    return F.floor(F.col("second") / length)


def _in_slots(requests: DataFrame, reach: int, length: int) -> DataFrame:
    """Add ``slot`` to requests (``second``); those that the slot before can reach come twice, once in each slot."""
    slot = _own_slot(length)
    reached = F.pmod("second", F.lit(length)) < reach
    return requests.select("*", F.explode(F.when(reached, F.array(slot, slot - 1)).otherwise(F.array(slot))).alias("slot"))


def _once(requests: DataFrame, *order: str) -> DataFrame:
    """Requests in slots (``ip``, ``slot``, ``line_id``), where a line that its log file holds several times counts once.

    In ``order``, then by line, copies follow one another. They are dropped while a
    slot is put in order, which later windows in ``order`` need anyway.
    """
    by_line = Window.partitionBy("ip", "slot").orderBy(*order, "line_id")
    copied = F.lead("line_id").over(by_line).eqNullSafe(F.col("line_id"))
    return requests.withColumn("copied", copied).where("not copied").drop("copied", "line_id")


def peak_rates(lines: DataFrame, seconds: int = 60) -> DataFrame:
    """``(ip, peak_requests, peak_start)``: the most requests of each client within any ``seconds``.

    ``lines`` has log_file and value. Of several such times, the earliest counts.
    A window starts at a request and may start at any second.
    """
    length = 60 * seconds
    second = F.unix_seconds(request_time("value")).alias("second")
    requests = _in_slots(lines.select(_line_id(), client_of("value").alias("ip"), second), seconds, length)
    by_time = Window.partitionBy("ip", "slot").orderBy("second")
    # of each second its first request, with its place in the slot and the slot's requests up to the end of that second
    per_second = _once(requests, "second").select(
        "ip", "slot", "second", F.row_number().over(by_time).alias("place"),
        F.rank().over(by_time).alias("first"), F.count("*").over(by_time).alias("so_far"),
    ).where("place = first")
    soon = by_time.rangeBetween(0, seconds - 1)
    peaks = per_second.withColumn("requests", F.max("so_far").over(soon) - F.col("place") + 1)
    peaks = peaks.where(F.col("slot").eqNullSafe(_own_slot(length)))
    best = F.max(F.struct("requests", (-F.col("second")).alias("start")))
    return peaks.groupBy("ip").agg(best.alias("best")).select(
        "ip", F.col("best.requests").alias("peak_requests"), F.timestamp_seconds(-F.col("best.start")).alias("peak_start")
    )


def page_transitions(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``(from_page, to_page, transitions, share)``: pages requested one after the other by the same client.

    ``lines`` has log_file and value. Requests of the same second are taken in the
    order of their pages; a longer pause than ``gap_seconds`` ends a visit. ``share``
    is the part of all transitions from ``from_page``. Lines that are no requests are ignored.
    """
    reach = gap_seconds + 1
    length = 12 * reach
    requests = lines.select(_line_id(), request_fields("value").alias("request")).select(
        "line_id", "request.ip", F.unix_seconds("request.time").alias("second"),
        F.substring_index("request.path", "?", 1).alias("page"),
    )
    by_time = Window.partitionBy("ip", "slot").orderBy("second", "page")
    # lines that are no requests have no time and thus no slot
    in_slots = _in_slots(requests, reach, length).where("slot is not null")
    follows = _once(in_slots, "second", "page").select(
        F.col("page").alias("from_page"), "second", "slot",
        F.lead("page").over(by_time).alias("to_page"), F.lead("second").over(by_time).alias("next"),
    )
    near = follows.where((F.col("slot") == _own_slot(length)) & (F.col("next") - F.col("second") <= gap_seconds))
    pairs = near.groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))
    all_from = F.sum("transitions").over(Window.partitionBy("from_page"))
    return pairs.withColumn("share", F.col("transitions") / all_from)


def retention(lines: DataFrame) -> DataFrame:
    """``(first_day, days_later, clients, share)``: how many clients first seen on a day return on each later one.

    ``lines`` has value. There is a row for each UTC day up to the last one of the
    table, also if nobody came back.
    """
    seen = lines.select(client_of("value").alias("ip"), utc_day(request_time("value")).alias("day"))
    days = seen.groupBy("ip").agg(F.collect_set("day").alias("days"))
    counts = (
        days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
        .groupBy("first_day", "day").agg(F.count("*").alias("clients"))
    )
    # one entry per day from here on
    found = counts.groupBy("first_day").agg(F.map_from_entries(F.collect_list(F.struct("day", "clients"))).alias("on"))
    last = counts.agg(F.max("day")).scalar()
    each = found.select("first_day", "on", F.explode(F.sequence("first_day", last)).alias("day"))
    clients = F.coalesce(F.col("on")[F.col("day")], F.lit(0))
    return each.select(
        "first_day", F.date_diff("day", "first_day").alias("days_later"), clients.alias("clients"),
        (clients / F.col("on")[F.col("first_day")]).alias("share"),
    )
