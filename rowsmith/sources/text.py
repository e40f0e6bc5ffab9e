"""Line and delimited-record readers.

Records are parsed once at the edge into typed columns; operators downstream
never see raw text fields. Parsing is strict by default: a missing field or a
field that does not convert fails the query (``raise_error``) instead of
turning into NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.text import regex_literal, split_fields
from rowsmith.sources.paths import metadata_path, relative_path

Schema = Sequence[tuple[str, str]]

#: How the writers of this library end a line. Without it Spark also ends lines at carriage returns.
LINE_FEED = "\n"


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    fmt: str = "text",
    column: str = "value",
    line_sep: str | None = None,
) -> DataFrame:
    """One row per line: ``value STRING``.

    ``fmt="text"`` reads files or whole directories of text (``_`` and ``.``
    prefixed files are skipped). Any other format reads an already-tabular
    source and takes ``column`` as the line text. Lines end at a line feed, a
    carriage return or both, or at ``line_sep`` alone.
    """
    if fmt == "text":
        reader = spark.read
        if line_sep is not None:
            reader = reader.option("lineSep", line_sep)
        return reader.text(paths if isinstance(paths, str) else list(paths))
    df = spark.read.format(fmt).load(paths if isinstance(paths, str) else list(paths))
    return df.select(F.col(column).cast("string").alias("value"))


def read_numbered_lines(spark: SparkSession, path: str, fmt: str = "text", column: str = "value") -> DataFrame:
    """``(value, file, line)``: every line with its file below ``path`` and its 0-based number there.

    A line has the same number however the files are split into tasks. Parquet knows
    the numbers. Text is read twice: first to count the lines of each block of a
    file, which gives the number of each block's first line.
    """
    rows = spark.read.format(fmt).load(path)
    file = relative_path(metadata_path(), path).alias("file")
    if fmt == "parquet":
        return rows.select(F.col(column).cast("string").alias("value"), file, F.col("_metadata.row_index").alias("line"))
    if fmt != "text":
        raise ValueError(f"lines of {fmt} files have no numbers")
    rows = rows.select("value", file, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    # one row per block, so its size is a tiny part of the data's
    blocks = rows.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, ["file", "block"]).select("value", "file", (F.col("id") + F.col("shift")).alias("line"))


def parse_fields(
    fields: Column, schema: Schema, strict: bool = True, what: str = "record"
) -> list[Column]:
    """Typed columns for the leading ``len(schema)`` entries of an array of text fields.

    Extra fields are ignored. With ``strict`` a missing field, or a field that
    does not convert to its type, fails the query; otherwise it becomes NULL.
    """
    out = []
    for i, (name, dtype) in enumerate(schema):
        raw = F.get(fields, i)
        if dtype == "string":
            typed = raw
            bad = raw.isNull()
        else:
            typed = F.trim(raw).try_cast(dtype)
            bad = typed.isNull()
        if strict:
            typed = F.when(
                bad,
                F.raise_error(
                    F.concat(F.lit(f"cannot parse field {i} ({name} {dtype}) of {what}: "),
                             F.coalesce(F.array_join(fields, "|"), F.lit("<null>")))
                ).cast(dtype),
            ).otherwise(typed)
        out.append(typed.alias(name))
    return out


def parse_delimited(
    lines: DataFrame, schema: Schema, sep: str = "\t", strict: bool = True, column: str = "value",
    keep_trailing_empty: bool = False,
) -> DataFrame:
    """Split ``column`` on ``sep`` and convert positional fields to ``schema``.

    By default trailing empty fields are dropped before counting (the usual
    line-splitting rule); ``keep_trailing_empty`` keeps them, so an empty last
    field parses as an empty string.
    """
    if keep_trailing_empty:
        fields = F.split(F.col(column), regex_literal(sep), -1)
    else:
        fields = split_fields(F.col(column), sep)
    return lines.select(*parse_fields(fields, schema, strict=strict))


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema,
    sep: str = "\t",
    strict: bool = True,
    keep_trailing_empty: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Read delimited text without header, quoting or escaping into typed columns; lines end as in ``read_lines``."""
    return parse_delimited(
        read_lines(spark, paths, line_sep=line_sep), schema, sep=sep, strict=strict,
        keep_trailing_empty=keep_trailing_empty,
    )
