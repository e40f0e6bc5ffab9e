"""Streaming jobs over topic records.

Every job takes a stream of topic records (from ``read_topic`` or
``read_topic_files``), a checkpoint location and an output location, runs
until it has caught up, and can be stopped and restarted at any time.

* ``ingest``            - decoded records of chosen partitions, at least once as
  delivered, written by the file sink (exactly once per committed batch)
* ``deduplicate``       - every message exactly once
* ``count_words`` / ``client_traffic`` / ``minute_counts`` - running results
  over distinct messages, kept as per-batch deltas that are compacted into a
  snapshot every ``COMPACT_EVERY`` batches
* ``latest_values``     - upsert of the latest value per (topic, key)
* ``watermarked_minute_counts`` - event-time windows closed after a lateness
  limit; later messages are dropped (native watermark and state store)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.access import parse_access_log
from rowsmith.operators.tokens import tokenize
from rowsmith.sources.paths import exists, read_note, write_note
from rowsmith.sources.topics import MESSAGE_ID, TOPIC_SCHEMA, decode, select_assignment
from rowsmith.streaming.exactly_once import batch_folder, exactly_once, read_batches, run_until_caught_up


def _paths(state: str) -> tuple[str, str]:
    root = state.rstrip("/")
    return f"{root}/checkpoint", f"{root}/state"


def ingest(stream: DataFrame, checkpoint: str, output: str, topic: str,
           partitions: Sequence[int] | None = None) -> None:
    """Decoded ``(partition, offset, key, value, timestamp)`` of the assigned partitions."""
    selected = decode(select_assignment(stream, topic, partitions)).select(
        "partition", "offset", "key", "value", "timestamp"
    )
    query = (
        selected.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()


def deduplicate(stream: DataFrame, state: str, output: str) -> None:
    """Copy every distinct message once into ``output`` (Parquet, per-batch folders)."""
    checkpoint, marks = _paths(state)
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]
    empty = stream.sparkSession.createDataFrame([], TOPIC_SCHEMA).select(*columns)
    empty.write.mode("ignore").parquet(batch_folder(output, -1))

    def handle(fresh: DataFrame, batch_id: int) -> None:
        fresh.select(*columns).write.mode("overwrite").parquet(batch_folder(output, batch_id))

    run_until_caught_up(stream, checkpoint, exactly_once(handle, marks))


def deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated message table written by ``deduplicate``."""
    return read_batches(spark, output).drop("batch_id")


# --- running results: per-batch deltas, compacted into snapshots ------------------

COMPACT_EVERY = 20

Merge = Callable[[DataFrame], DataFrame]


def _deltas(output: str) -> str:
    return f"{output.rstrip('/')}/deltas"


def _snapshots(output: str) -> str:
    return f"{output.rstrip('/')}/snapshots"


def _newest(spark: SparkSession, output: str, before: int | None = None) -> tuple[int, int]:
    """The last batch written (before ``before``) and the last one with a snapshot; -1 for none."""
    found = [(-1, -1)]
    for slot in (0, 1):
        note = read_note(spark, f"{output.rstrip('/')}/newest/{slot}")
        if note.endswith("\n"):  # else a crash cut it off
            batch, snapshot = map(int, note.split())
            if before is None or batch < before:
                found.append((batch, snapshot))
    return max(found)


def _note_newest(spark: SparkSession, output: str, batch_id: int, snapshot: int) -> None:
    """Note a finished batch. Two files take turns, so a crash while writing leaves the note before."""
    write_note(spark, f"{output.rstrip('/')}/newest/{batch_id % 2}", f"{batch_id} {snapshot}\n")


def merged_result(spark: SparkSession, output: str, merge: Merge,
                  through_batch: int | None = None) -> DataFrame:
    """The running result: the latest snapshot merged with the deltas written after it.

    With ``through_batch`` only snapshots before it and deltas up to it count,
    which is how the snapshot for that batch is built. A read opens one snapshot
    and at most ``COMPACT_EVERY`` deltas, and lists no older ones.
    """
    last, snapshot = _newest(spark, output, through_batch)
    last = last if through_batch is None else through_batch
    folders = [batch_folder(_deltas(output), b) for b in range(snapshot + 1, last + 1)]
    # the folder of batch -1 is empty, but has the columns
    parts = spark.read.parquet(batch_folder(_deltas(output), -1), *[f for f in folders if exists(spark, f)])
    if snapshot >= 0:
        parts = spark.read.parquet(batch_folder(_snapshots(output), snapshot)).unionByName(parts)
    return merge(parts)


def _delta_job(stream: DataFrame, state: str, output: str, delta: Merge, merge: Merge,
               compact_every: int = COMPACT_EVERY) -> None:
    """Write each batch's delta; every ``compact_every`` batches also write a snapshot.

    Both are overwritten by batch id, so a replayed batch rewrites the same files.
    """
    checkpoint, marks = _paths(state)
    # an empty delta with the job's schema, so results can be read before any data arrives
    spark = stream.sparkSession
    empty = spark.createDataFrame([], TOPIC_SCHEMA)
    delta(empty).write.mode("ignore").parquet(batch_folder(_deltas(output), -1))

    def handle(fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        delta(fresh).write.mode("overwrite").parquet(batch_folder(_deltas(output), batch_id))
        _, snapshot = _newest(spark, output, batch_id)
        if batch_id - snapshot >= compact_every:
            whole = merged_result(spark, output, merge, through_batch=batch_id)
            whole.write.mode("overwrite").parquet(batch_folder(_snapshots(output), batch_id))
            snapshot = batch_id
        _note_newest(spark, output, batch_id, snapshot)

    run_until_caught_up(stream, checkpoint, exactly_once(handle, marks))


def _sum_words(parts: DataFrame) -> DataFrame:
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def count_words(stream: DataFrame, state: str, output: str, topic: str = "tokens",
                sep: str = "\t", compact_every: int = COMPACT_EVERY) -> None:
    """Running token counts over distinct messages of ``topic``."""

    def delta(fresh: DataFrame) -> DataFrame:
        values = decode(fresh).select("value")
        return tokenize(values, sep=sep).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    _delta_job(select_assignment(stream, topic), state, output, delta, _sum_words, compact_every)


def word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(word, n)``."""
    return merged_result(spark, output, _sum_words)


def _sum_traffic(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ip").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))


def client_traffic(stream: DataFrame, state: str, output: str, topic: str = "access-log",
                   compact_every: int = COMPACT_EVERY) -> None:
    """Running per-client transfer totals over distinct access-log messages."""

    def delta(fresh: DataFrame) -> DataFrame:
        return _sum_traffic(parse_access_log(decode(fresh).select("value"), keep=()))

    _delta_job(select_assignment(stream, topic), state, output, delta, _sum_traffic, compact_every)


def client_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(ip, up, down, total)``."""
    sums = merged_result(spark, output, _sum_traffic)
    return sums.withColumn("total", F.col("up") + F.col("down"))


def minute_of(ts) -> F.Column:
    """Start of the one-minute window holding ``ts`` (UTC, zone independent)."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60)))


def _sum_minute_keys(parts: DataFrame) -> DataFrame:
    return parts.groupBy("topic", "window_start", "key").agg(F.sum("n").alias("n"))


def minute_counts(stream: DataFrame, state: str, output: str,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Per (topic, minute, key) message counts over distinct messages; late ones included."""

    def delta(fresh: DataFrame) -> DataFrame:
        return fresh.groupBy("topic", minute_of(F.col("timestamp")).alias("window_start"), "key").agg(
            F.count(F.lit(1)).alias("n"))

    _delta_job(stream, state, output, delta, _sum_minute_keys, compact_every)


def minute_totals(spark: SparkSession, output: str) -> DataFrame:
    """``(topic, window_start, messages, keys)``: distinct messages and non-NULL keys."""
    per_key = merged_result(spark, output, _sum_minute_keys)
    return per_key.groupBy("topic", "window_start").agg(
        F.sum("n").alias("messages"), F.count("key").alias("keys"))


def _latest_per_key(parts: DataFrame) -> DataFrame:
    row = F.struct("offset", "value", "partition", "timestamp")
    return parts.groupBy("topic", "key").agg(F.max_by(row, "offset").alias("l")).select(
        "topic", "key", "l.value", "l.partition", "l.offset", "l.timestamp")


def latest_values(stream: DataFrame, state: str, output: str,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Upsert the latest message per (topic, key): a later offset always wins.

    Merging keeps the greatest offset per key, so replaying a batch or merging
    in any order gives the same table.
    """

    def delta(fresh: DataFrame) -> DataFrame:
        keyed = decode(fresh).where(F.col("key").isNotNull())
        return _latest_per_key(keyed.select("topic", "key", "value", "partition", "offset",
                                            "timestamp"))

    _delta_job(stream, state, output, delta, _latest_per_key, compact_every)


def latest_table(spark: SparkSession, output: str) -> DataFrame:
    """``(topic, key, value, partition, offset, timestamp)``: greatest offset per key."""
    return merged_result(spark, output, _latest_per_key)


def watermarked_minute_counts(stream: DataFrame, checkpoint: str, output: str,
                              lateness: str = "10 minutes") -> None:
    """Per-minute counts of distinct messages; windows close ``lateness`` after the
    latest event time seen, and messages for closed windows are dropped.

    Uses the state store: copies are dropped within the watermark, and each
    window is emitted once, when it closes (append mode, file sink).
    """
    counts = (
        stream.withWatermark("timestamp", lateness)
        .dropDuplicatesWithinWatermark(MESSAGE_ID)
        .groupBy("topic", F.window("timestamp", "1 minute"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("topic", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "messages")
    )
    query = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
