"""Catalog tables over delimited text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


NULL_MARK = "\\N"  # how NULL is written in delimited text tables


def check_table_name(name: str) -> None:
    """Raise unless ``name`` is a plain (optionally database-qualified) identifier."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")


def sql_text(text: str) -> str:
    """``text`` escaped for use inside a single-quoted SQL string."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def declare_delimited_table(spark: SparkSession, name: str, schema: Sequence[tuple[str, str]],
                            location: str, sep: str = " ") -> bool:
    """Declare ``name`` over delimited text at ``location`` unless it already exists.

    Returns True when this call declared the table. An existing table keeps
    its declaration. Fields are separated by ``sep``, with no header; ``\\N``
    reads as NULL and ``""`` as an empty string.
    """
    check_table_name(name)
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"{col} {dtype.upper()}" for col, dtype in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv "
        f"OPTIONS (sep '{sql_text(sep)}', header 'false', lineSep '\\n', nullValue '{sql_text(NULL_MARK)}', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false') LOCATION '{sql_text(location)}'"
    )
    return True


def write_delimited_table_data(df: DataFrame, location: str, sep: str = " ") -> None:
    """Write ``df`` as headerless delimited text at ``location`` (replaced).

    NULL is written as ``\\N``; text holding the separator or a quote is quoted;
    leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite").option("sep", sep).option("header", "false").option("lineSep", "\n")
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(location)
    )


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that the declared table ``name`` reads."""
    check_table_name(name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return rows.first()["data_type"]
