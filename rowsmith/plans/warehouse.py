"""Moving tables between a database, delimited text and the catalog.

``export_jdbc`` and ``load_delimited`` reach a database by URL with the caller's
credentials. ``export_delimited`` takes any DataFrame, for example a Parquet copy
of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans.scratch import new_run_folder
from rowsmith.sinks.text import delimited_line
from rowsmith.sources.catalog import (
    declare_delimited_table, sql_text, table_location, write_delimited_table_data,
)
from rowsmith.sources.jdbc import append_jdbc, read_jdbc
from rowsmith.sources.tables import read_table
from rowsmith.sources.text import LINE_FEED, parse_delimited, read_lines

DEPARTMENT_COLUMNS = ["deptno", "dname", "loc"]
DEPARTMENT_SCHEMA = [("deptno", "int"), ("dname", "string"), ("loc", "string")]
SCORE_SCHEMA = [("class_id", "int"), ("name", "string"), ("age", "int"), ("sex", "string"),
                ("subject", "string"), ("score", "int")]

DEPARTMENT_EXPORT_SQL = """
SELECT CAST(deptno AS VARCHAR) || chr(9) || dname || chr(9) || coalesce(loc, '') AS line
FROM departments
"""

DEPARTMENT_LOAD_SQL = "SELECT deptno, dname, coalesce(loc, '') AS loc FROM departments"

SCORE_TABLE_SQL = "SELECT class_id, name, age, sex, subject, score FROM exam_scores"


def export_delimited(table: DataFrame, output_path: str, columns=tuple(DEPARTMENT_COLUMNS),
                     sep: str = "\t") -> DataFrame:
    """Write the chosen columns as ``sep``-joined lines, map-only (no filter, order or
    shuffle); NULL becomes an empty field. Returns ``(line)`` read back."""
    table.select(delimited_line(list(columns), sep).alias("value")).write.mode(
        "overwrite").text(output_path)
    spark = table.sparkSession
    return read_lines(spark, output_path, line_sep=LINE_FEED).select(F.col("value").alias("line"))


def export_jdbc(spark: SparkSession, url: str, table: str, output_path: str,
                columns=tuple(DEPARTMENT_COLUMNS), sep: str = "\t", **jdbc) -> DataFrame:
    """``export_delimited`` of a database table; ``jdbc`` takes the further arguments of ``read_jdbc``."""
    return export_delimited(read_jdbc(spark, url, table, columns, **jdbc), output_path, columns, sep)


def load_delimited(spark: SparkSession, lines: DataFrame, target: str, schema=tuple(DEPARTMENT_SCHEMA),
                   sep: str = "\t", jdbc_url: str | None = None,
                   properties: dict | None = None) -> None:
    """Parse ``sep``-separated lines and append each as one row of ``target``.

    An empty last field loads as an empty string. ``target`` is a JDBC table when
    ``jdbc_url`` is given, else an existing catalog table. A line that does not
    parse fails the load. A catalog table then stays as it was; in a database,
    rows of other tasks may already be there.
    """
    rows = parse_delimited(lines, list(schema), sep=sep, keep_trailing_empty=True)
    if jdbc_url:
        append_jdbc(rows, jdbc_url, target, properties)
    else:
        rows.write.insertInto(target)


def store_score_table(spark: SparkSession, scores: DataFrame, name: str, location: str) -> DataFrame:
    """Write scores as space-separated text and return them as read through table ``name``.

    A missing table is declared over ``location``; one that exists keeps its
    declaration, and its own folder gets the new rows.
    """
    if spark.catalog.tableExists(name):
        location = table_location(spark, name)
    write_delimited_table_data(scores.select(*[c for c, _ in SCORE_SCHEMA]), location, sep=" ")
    if not declare_delimited_table(spark, name, SCORE_SCHEMA, location, sep=" "):
        spark.catalog.refreshTable(name)
    return spark.table(name)


# --- table-level queries ---------------------------------------------------------

def department_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Departments exported as ``deptno TAB dname TAB loc`` lines."""
    depts = read_table(spark, base, "departments").select(*DEPARTMENT_COLUMNS)
    return export_delimited(depts, new_run_folder(spark, "department_export"))


def department_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Exported department lines loaded into a fresh table by plain insert."""
    lines = department_export_job(spark, base).select(F.col("line").alias("value"))
    table = f"departments_loaded_{uuid.uuid4().hex[:12]}"
    location = new_run_folder(spark, "department_table")
    spark.sql(f"CREATE TABLE {table} (deptno INT, dname STRING, loc STRING) USING parquet "
              f"LOCATION '{sql_text(location)}'")
    load_delimited(spark, lines, table)
    return spark.table(table)


def score_table_declare_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores stored as space-delimited text under a newly declared catalog table."""
    name = f"exam_scores_text_{uuid.uuid4().hex[:12]}"
    return store_score_table(spark, read_table(spark, base, "exam_scores"), name,
                             new_run_folder(spark, "score_table"))
