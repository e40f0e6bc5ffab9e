"""Topic jobs and reports over ``topic_records`` (and publishing ``access_lines``).

The table stands for messages delivered by a broker; the streaming queries
read it as a file stream with the broker's columns and run until caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.weblog import client_of
from rowsmith.operators import topics as ops
from rowsmith.plans.access import CLIENT_TRAFFIC_SQL
from rowsmith.plans.tokens import WORD_COUNT_SQL
from rowsmith.plans.scratch import new_run_folder
from rowsmith.sinks.topics import as_records, publish
from rowsmith.sources.tables import read_table, table_path
from rowsmith.sources.topics import read_topic_files, single_file_glob
from rowsmith.streaming import topics as st

PUBLISH_TOPIC = "access-log-copy"

TOPIC_OFFSET_RANGES_SQL = """
WITH m AS (
  SELECT topic, partition, "offset", count(*) AS copies, max(CAST(key IS NULL AS INTEGER)) AS null_key
  FROM topic_records GROUP BY topic, partition, "offset"
)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       CAST(sum(copies) AS BIGINT) AS deliveries, CAST(sum(null_key) AS BIGINT) AS null_keys
FROM m GROUP BY topic, partition
"""

TOPIC_LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_records),
w AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM m
)
SELECT topic, partition, count(*) AS messages, count(*) FILTER (WHERE timestamp < earlier) AS late,
       CAST(coalesce(max(floor((epoch_us(earlier) - epoch_us(timestamp)) / 1000000))
                     FILTER (WHERE timestamp < earlier), 0) AS BIGINT) AS max_lateness_s
FROM w GROUP BY topic, partition
"""

TOPIC_CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT consumer_group, topic, partition, arg_max(next_offset, commit_id) AS next_offset
  FROM topic_commits GROUP BY ALL
), r AS (SELECT topic, partition, max("offset") AS last_offset FROM topic_records GROUP BY ALL)
SELECT consumer_group, topic, partition, last_offset, next_offset, last_offset + 1 - next_offset AS lag
FROM c LEFT JOIN r USING (topic, partition)
"""

TOPIC_INGEST_SQL = """
SELECT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM topic_records WHERE topic = 'access-log' AND partition IN (0)
"""

TOPIC_DEDUP_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM topic_records
"""

TOPIC_MINUTE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", key, timestamp FROM topic_records)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, count(*) AS messages,
       count(DISTINCT key) AS keys
FROM m GROUP BY 1, 2
"""

TOPIC_LATEST_VALUE_SQL = """
WITH m AS (SELECT DISTINCT * FROM topic_records WHERE key IS NOT NULL)
SELECT topic, decode(key) AS key, decode(arg_max(value, "offset")) AS value,
       arg_max(partition, "offset") AS partition, max("offset") AS "offset",
       arg_max(timestamp, "offset") AS timestamp
FROM m GROUP BY topic, key
"""

TOPIC_WORD_COUNT_SQL = WORD_COUNT_SQL.replace(
    "FROM word_lines",
    "FROM (SELECT DISTINCT topic, partition, \"offset\", decode(value) AS value, NULL AS source "
    "FROM topic_records WHERE topic = 'tokens')",
)

TOPIC_CLIENT_TRAFFIC_SQL = CLIENT_TRAFFIC_SQL.replace(
    "FROM access_lines",
    "FROM (SELECT DISTINCT topic, partition, \"offset\", decode(value) AS value, NULL AS log_file "
    "FROM topic_records WHERE topic = 'access-log')",
)

TOPIC_PUBLISH_SQL = """
SELECT CAST(split_part(value, ' ', 1) AS BLOB) AS key, CAST(value AS BLOB) AS value FROM access_lines
"""


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return read_topic_files(spark, single_file_glob(table_path(base, "topic_records")))


# --- batch reports ---------------------------------------------------------------

def topic_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offsets delivered, distinct messages, deliveries, NULL keys."""
    return ops.offset_ranges(_records(spark, base))


def topic_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: messages older than an earlier offset, and the worst lateness."""
    return ops.late_messages(_records(spark, base))


def topic_consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and topic partition, how far its last commit lies behind the last message."""
    return ops.consumer_lag(_records(spark, base), read_table(spark, base, "topic_commits"))


def topic_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish every access line keyed by its client; returns the records read back."""
    lines = read_table(spark, base, "access_lines")
    target = new_run_folder(spark, "published")
    publish(as_records(lines, client_of("value"), F.col("value"), PUBLISH_TOPIC), PUBLISH_TOPIC,
            path=target)
    return read_topic_files(spark, target, topic=PUBLISH_TOPIC, stream=False).select("key", "value")


# --- streams ---------------------------------------------------------------------

def topic_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decoded records of topic ``access-log``, partition 0, as delivered."""
    run = new_run_folder(spark, "topic_ingest")
    st.ingest(_stream(spark, base), f"{run}/checkpoint", f"{run}/out", "access-log", [0])
    return spark.read.parquet(f"{run}/out")


def topic_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct message exactly once."""
    run = new_run_folder(spark, "topic_dedup")
    st.deduplicate(_stream(spark, base), run, f"{run}/out")
    return st.deduplicated(spark, f"{run}/out")


def topic_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running token counts over distinct messages of topic ``tokens``."""
    run = new_run_folder(spark, "topic_word_count")
    st.count_words(_stream(spark, base), run, f"{run}/out")
    return st.word_counts(spark, f"{run}/out")


def topic_client_traffic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running per-client totals over distinct messages of topic ``access-log``."""
    run = new_run_folder(spark, "topic_client_traffic")
    st.client_traffic(_stream(spark, base), run, f"{run}/out")
    return st.client_totals(spark, f"{run}/out")


def topic_minute_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages and keys per topic and minute of producer time."""
    run = new_run_folder(spark, "topic_minute_counts")
    st.minute_counts(_stream(spark, base), run, f"{run}/out")
    return st.minute_totals(spark, f"{run}/out")


def topic_watermarked_counts_stream(spark: SparkSession, base: str,
                                    lateness: str = "10 minutes") -> DataFrame:
    """Per-minute message counts of the windows closed by the watermark."""
    run = new_run_folder(spark, "topic_watermarked_counts")
    st.watermarked_minute_counts(_stream(spark, base), f"{run}/checkpoint", f"{run}/out", lateness)
    return spark.read.schema(
        "topic STRING, window_start TIMESTAMP, window_end TIMESTAMP, messages BIGINT"
    ).parquet(f"{run}/out")


def topic_latest_value_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest value per topic and key, upserted batch by batch."""
    run = new_run_folder(spark, "topic_latest_value")
    st.latest_values(_stream(spark, base), run, f"{run}/out")
    return st.latest_table(spark, f"{run}/out")
