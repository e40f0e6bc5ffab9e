"""Validate-route-audit jobs over site records (``site_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import quality as ops
from rowsmith.plans.scratch import new_run_folder, shared_root
from rowsmith.sinks.audit import AuditTarget, append_audit
from rowsmith.sinks.layout import read_routed, write_routed
from rowsmith.sinks.text import refuse_overlap
from rowsmith.sources.tables import read_table, table_path
from rowsmith.sources.topics import single_file_glob
from rowsmith.streaming import sites as site_stream
from rowsmith.sources.text import read_lines

DOMAIN = "example.com"
AUDIT_TABLE = "site_record_audit"
STREAM_AUDIT_TABLE = "site_record_stream_audit"

# Record fields split like the job does, then the same dirty and routing rules.
CLASSIFIED_SQL = """
WITH f AS (
  SELECT value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS fields
  FROM site_lines
), c AS (
  SELECT value, fields,
         CASE WHEN len(fields) < 4 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(trim(fields[4]), '[+-]?[0-9]+')
                        AND TRY_CAST(trim(fields[4]) AS INTEGER) IS NOT NULL) THEN 'bad_age'
         END AS reason
  FROM f
)
SELECT value, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN contains(fields[2], 'example.com') THEN 'matched' ELSE 'other' END END AS route,
       CASE WHEN reason IS NULL THEN
         CASE WHEN contains(fields[2], 'example.com')
              THEN fields[1] || chr(9) || fields[2] || chr(9) || fields[3]
              ELSE fields[1] || ' ' || fields[2] || ' ' || fields[4] END END AS line
FROM c
"""

FLAG_DIRTY_RECORDS_SQL = f"SELECT value, reason IS NOT NULL AS dirty, reason FROM ({CLASSIFIED_SQL})"

ROUTE_RECORDS_SQL = f"SELECT route, line FROM ({CLASSIFIED_SQL}) WHERE reason IS NULL"

CLEAN_ROUTE_AUDIT_SQL = ROUTE_RECORDS_SQL

RECORD_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS all_count, count(reason) AS dirty_count FROM ({CLASSIFIED_SQL})
"""

ROUTE_OUTCOME_COUNTS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}), o AS (SELECT coalesce(reason, route) AS outcome FROM c),
k AS (SELECT unnest(['matched', 'other', 'too_few_fields', 'bad_age']) AS outcome)
SELECT k.outcome, count(o.outcome) AS n FROM k LEFT JOIN o USING (outcome) GROUP BY k.outcome
"""


def _sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_lines").select("value")


def clean_route_audit(spark: SparkSession, input_path: str, output_path: str,
                      audit: AuditTarget, domain: str = DOMAIN,
                      input_format: str = "text") -> DataFrame:
    """Validate, drop dirty records, write routes, then append one audit row.

    One scan counts all and dirty records (an ``Observation``) while the clean
    ones are formatted and written to ``output_path/route=<name>`` with CRLF
    line ends, in a single committed write with no shuffle. Only after that
    write succeeds is the audit row appended. Returns ``(route, line)`` read
    back from the written folders.
    """
    refuse_overlap(input_path, output_path)
    records = read_lines(spark, input_path, fmt=input_format)
    classified = ops.classify(records, domain)
    metrics = Observation("record_quality")
    observed = classified.observe(
        metrics,
        F.count(F.lit(1)).alias("all_count"),
        F.count_if(F.col("reason").isNotNull()).alias("dirty_count"),
    )
    write_routed(observed.where(F.col("reason").isNull()), output_path, line_sep="\r\n")
    counts = metrics.get
    append_audit(spark, audit, uuid.uuid4().hex, counts["all_count"], counts["dirty_count"])
    return read_routed(spark, output_path, line_sep="\r\n")


def _audit_target(spark: SparkSession) -> AuditTarget:
    return AuditTarget(AUDIT_TABLE, location=f"{shared_root(spark)}/rowsmith/tables/{AUDIT_TABLE}")


def flag_dirty_records(spark: SparkSession, base: str) -> DataFrame:
    """Every site record with its dirty flag and reason."""
    return ops.flag_dirty(_sites(spark, base))


def route_records(spark: SparkSession, base: str) -> DataFrame:
    """Route and formatted line of every clean site record."""
    return ops.route_records(_sites(spark, base), DOMAIN)


def record_quality_counts(spark: SparkSession, base: str) -> DataFrame:
    """All and dirty site records, counted in one pass."""
    return ops.quality_counts(ops.flag_dirty(_sites(spark, base)))


def route_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Site records per outcome: matched, other, too_few_fields, bad_age."""
    return ops.outcome_counts(ops.classify(_sites(spark, base), DOMAIN))


def clean_route_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """The validate-route-audit job over ``site_lines``."""
    return clean_route_audit(spark, table_path(base, "site_lines"),
                             new_run_folder(spark, "clean_route_audit"), _audit_target(spark),
                             input_format="parquet")


def audit_log_append(spark: SparkSession, base: str) -> DataFrame:
    """Count site records and append one audit row; returns the appended row."""
    counts = ops.quality_counts(ops.flag_dirty(_sites(spark, base))).first()
    return append_audit(spark, _audit_target(spark), uuid.uuid4().hex,
                        counts["all_count"], counts["dirty_count"])


def clean_route_audit_stream(spark: SparkSession, base: str) -> DataFrame:
    """The validate-route-audit job over ``site_lines`` read as a stream."""
    run = new_run_folder(spark, "clean_route_audit_stream")
    stream = spark.readStream.schema("value STRING").parquet(
        single_file_glob(table_path(base, "site_lines")))
    audit = AuditTarget(STREAM_AUDIT_TABLE,
                        location=f"{shared_root(spark)}/rowsmith/tables/{STREAM_AUDIT_TABLE}")
    site_stream.clean_route_audit_stream(stream, f"{run}/checkpoint", f"{run}/out", audit, DOMAIN,
                                         stream_name=run.rsplit("/", 1)[-1])
    return site_stream.routed_lines(spark, f"{run}/out")
