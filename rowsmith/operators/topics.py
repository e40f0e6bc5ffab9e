"""Batch reports over topic records, identified by ``(topic, partition, offset)``.

Copies of a message are identical rows; every report counts a message once
(except ``deliveries``, which counts copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.sources.topics import MESSAGE_ID

DEFAULT_CHUNK = 1 << 20


def offset_ranges(records: DataFrame) -> DataFrame:
    """``(topic, partition, min_offset, max_offset, messages, deliveries, null_keys)``."""
    per_message = records.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("key").isNull().cast("int")).alias("_null")
    )
    return per_message.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_copies").alias("deliveries"),
        F.sum("_null").cast("long").alias("null_keys"),
    )


def late_messages(records: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``(topic, partition, messages, late, max_lateness_s)``.

    A message is late when its timestamp is earlier than the greatest timestamp
    of any lower offset in its topic partition. The running maximum is computed
    as a prefix scan over offset chunks, so no task ever holds a whole topic
    partition: a window per chunk gives the maximum within the chunk, and a
    window over one row per chunk gives the maximum of all earlier chunks.
    """
    # copies are dropped with partial aggregation before any shuffle, so even a
    # message delivered very many times costs one row per task
    chunked = records.select(*MESSAGE_ID, "timestamp").withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(chunk)).cast("long")
    )
    msgs = chunked.dropDuplicates(["topic", "partition", "_chunk", "offset"])
    by_chunk = (
        chunked.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
        .withColumn(
            "_before",
            F.max("_chunk_max").over(
                Window.partitionBy("topic", "partition").orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("topic", "partition", "_chunk", "_before")
    )
    within = msgs.withColumn(
        "_within",
        F.max("timestamp").over(
            Window.partitionBy("topic", "partition", "_chunk").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = within.join(by_chunk, ["topic", "partition", "_chunk"])
    earlier = F.greatest(F.col("_within"), F.col("_before"))
    late = F.coalesce(F.col("timestamp") < earlier, F.lit(False))
    lateness = F.floor((F.unix_micros(earlier) - F.unix_micros(F.col("timestamp"))) / 1_000_000)
    staged = joined.select("topic", "partition", late.alias("_late"),
                           F.when(late, lateness).alias("_lateness"))
    return staged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_late").alias("late"),
        F.coalesce(F.max("_lateness"), F.lit(0)).cast("long").alias("max_lateness_s"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """``(consumer_group, topic, partition, last_offset, next_offset, lag)`` from each group's last commit.

    The last commit is the one with the greatest ``commit_id``. ``lag`` is the number
    of offsets from ``next_offset`` to the last message; it is negative for a commit beyond
    that message and NULL where the partition has none.
    """
    last = records.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
    committed = commits.groupBy("consumer_group", "topic", "partition").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )
    return committed.join(last, ["topic", "partition"], "left").select(
        "consumer_group", "topic", "partition", "last_offset", "next_offset",
        (F.col("last_offset") + 1 - F.col("next_offset")).alias("lag"),
    )
