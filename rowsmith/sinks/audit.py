"""Audit rows: one row per successful run (or per stream batch).

The target is a catalog table (created if absent, at an optional location) or,
with ``jdbc_url``, a database table written through JDBC with the caller's
credentials (also created if absent). Rows are only ever appended; a failed
write raises. The catalog table is partitioned by run, so looking up one run
reads that run's row alone, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.catalog import check_table_name, sql_text
from rowsmith.sources.paths import exists

AUDIT_COLUMNS = "run_id STRING, all_count BIGINT, dirty_count BIGINT, created_at TIMESTAMP"


@dataclass
class AuditTarget:
    """Where audit rows go: a catalog ``table`` (optionally at ``location``) or JDBC."""

    table: str
    location: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)

    def append(self, rows: DataFrame) -> None:
        if self.jdbc_url:
            # a text column without a length cannot be compared or indexed in some databases
            writer = rows.write.option("createTableColumnTypes", "run_id VARCHAR(255)")
            writer.jdbc(self.jdbc_url, self.table, mode="append", properties=self.jdbc_properties)
        else:
            # inserts go by position, and the partition column comes last
            rows.select(*rows.sparkSession.table(self.table).columns).write.insertInto(self.table)

    def ensure(self, spark: SparkSession) -> None:
        if self.jdbc_url:
            self.append(spark.createDataFrame([], AUDIT_COLUMNS))
            return
        check_table_name(self.table)
        if spark.catalog.tableExists(self.table):
            return
        loc = f" LOCATION '{sql_text(self.location)}'" if self.location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({AUDIT_COLUMNS}) USING parquet PARTITIONED BY (run_id){loc}")
        if self.location and exists(spark, self.location):
            spark.sql(f"MSCK REPAIR TABLE {self.table}")  # rows that an earlier session left there

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return spark.read.jdbc(self.jdbc_url, self.table, properties=self.jdbc_properties)
        return spark.table(self.table).select("run_id", "all_count", "dirty_count", "created_at")

    def run(self, spark: SparkSession, run_id: str) -> DataFrame:
        """The row of one run, if there is one."""
        return self.read(spark).where(F.col("run_id") == run_id)


def append_audit(spark: SparkSession, target: AuditTarget, run_id: str, all_count: int,
                 dirty_count: int) -> DataFrame:
    """Append one audit row and return it as read back from the target."""
    row = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(int(all_count)).cast("long").alias("all_count"),
        F.lit(int(dirty_count)).cast("long").alias("dirty_count"),
        F.current_timestamp().alias("created_at"),
    )
    target.ensure(spark)
    target.append(row)
    return target.run(spark, run_id)
