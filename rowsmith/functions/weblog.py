"""Field extraction from web-server access-log lines.

A line looks like ``IP - - [dd/Mon/yyyy:HH:MM:SS +0000] "METHOD PATH HTTP/1.1" STATUS SIZE``,
optionally followed by ``"REFERER" "AGENT"``.

* the client is the text before the first space, kept byte for byte
  (IPv4 or IPv6 as written);
* the two transfer fields are the first and second space-separated fields
  after the line's second double quote, trimmed. In the common log format
  these are the HTTP status and the response size; the traffic report names
  them ``up`` and ``down`` and sums them as written, while the status report
  reads them with their standard meaning.

Splits use a limit so that long paths and agents are never split into many
pieces. Strict parsing fails the query on a line without two double quotes or
with a non-integer field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def client_of(line: Column | str) -> Column:
    """Text before the first space."""
    return F.substring_index(_c(line), " ", 1)


def _tail_fields(line: Column) -> Column:
    """The first two space-separated fields after the second double quote."""
    after_request = F.get(F.split(line, '"', 3), 2)
    return F.split(F.trim(after_request), " ", 3)


def transfer_fields(line: Column | str, strict: bool = True) -> tuple[Column, Column]:
    """``(first, second)`` 64-bit integers after the request's closing quote."""
    c = _c(line)
    fields = _tail_fields(c)
    first = F.get(fields, 0).try_cast("long")
    second = F.get(fields, 1).try_cast("long")
    if not strict:
        return first, second
    quoted = F.size(F.split(c, '"', 3)) >= 3

    def checked(value: Column, what: str) -> Column:
        return F.when(
            ~quoted | value.isNull(),
            F.raise_error(F.concat(F.lit(f"unparsable access-log line ({what}): "), c)).cast("long"),
        ).otherwise(value)

    return checked(first, "first transfer field"), checked(second, "second transfer field")


def request_time(line: Column | str) -> Column:
    """The bracketed request time as a TIMESTAMP (an instant; the offset is honoured)."""
    text = F.regexp_extract(_c(line), r"\[([^\]]+)\]", 1)
    return F.to_timestamp(text, REQUEST_TIME_FORMAT)


#: client, two fields, time, method, path, status, size and, where present, referer and agent with their quotes
_REQUEST = (
    r'^(\S*) \S+ \S+ \[([^\]\n]+)\] "(\S+) ([^"\n]*) [^" \n]+" (\d+) (\d+)( "([^"\n]*)" "([^\n]*)")?$'
)


def request_fields(line: Column | str) -> Column:
    """A request as a struct, or NULL for a line of another form.

    Fields: ip, time, method, path, status, bytes, referer and agent. The
    pattern is matched once per line, into fields separated by line feeds.
    """
    c = _c(line)
    parts = F.split(F.regexp_replace(c, _REQUEST, "$1\n$2\n$3\n$4\n$5\n$6\n$7\n$8\n$9"), "\n", -1)

    def typed(p: Column) -> Column:
        with_agent = p[6] != ""
        time = F.try_to_timestamp(p[1], F.lit(REQUEST_TIME_FORMAT))
        status, size = p[4].try_cast("int"), p[5].try_cast("long")
        fields = F.struct(
            p[0].alias("ip"), time.alias("time"), p[2].alias("method"), p[3].alias("path"),
            status.alias("status"), size.alias("bytes"),
            F.when(with_agent, p[7]).alias("referer"), F.when(with_agent, p[8]).alias("agent"),
        )
        return F.when((F.size(p) == 9) & time.isNotNull() & status.isNotNull() & size.isNotNull(), fields)

    # a line feed inside the line would pass for a separator
    whole = F.array(F.when(~F.contains(c, F.lit("\n")), parts).otherwise(F.array(F.lit(""))))
    return F.get(F.transform(whole, lambda p: F.when(F.size(p) == 9, typed(p))), F.lit(0))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to its UTC clock hour, independent of the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, independent of the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))
