"""The validate-route-audit job run continuously over arriving site records.

Each micro-batch is classified, its clean lines are written to
``<output>/batch_id=<id>/route=<name>`` (CRLF line ends, overwrite, so a
replayed batch replaces its own files), and one audit row with the batch's
counts is appended unless that batch already has one. Progress through the
source lives in the query checkpoint, so a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.quality import classify
from rowsmith.sinks.audit import AuditTarget, append_audit
from rowsmith.sinks.layout import read_routed, write_routed
from rowsmith.streaming.exactly_once import batch_folder, run_until_caught_up


def clean_route_audit_stream(stream: DataFrame, checkpoint: str, output: str,
                             audit: AuditTarget, domain: str, stream_name: str,
                             column: str = "value") -> None:
    """Run the job over ``stream`` until it has caught up."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = Observation()
        classified = classify(batch, domain, column).observe(
            counts, F.count(F.lit(1)).alias("all_count"), F.count_if(F.col("reason").isNotNull()).alias("dirty_count")
        )
        write_routed(classified.where(F.col("reason").isNull()), batch_folder(output, batch_id), line_sep="\r\n")
        run_id = f"{stream_name}:{batch_id}"
        audit.ensure(spark)
        if audit.run(spark, run_id).isEmpty():
            append_audit(spark, audit, run_id, counts.get["all_count"], counts.get["dirty_count"])

    run_until_caught_up(stream, checkpoint, on_batch)


def routed_lines(spark: SparkSession, output: str) -> DataFrame:
    """``(route, line)`` over every batch written so far."""
    return read_routed(spark, output, line_sep="\r\n")
