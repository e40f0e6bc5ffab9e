"""Topic records: ``(key BINARY, value BINARY, topic, partition, offset, timestamp)``.

``read_topic`` builds a Kafka source with an explicit partition assignment
(progress is kept in the streaming checkpoint, not in consumer-group
offsets). ``read_topic_files`` reads the same columns from a folder of
Parquet files, as a stream or a batch, for logs already landed on storage;
it applies the same topic and partition selection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
MESSAGE_ID = ["topic", "partition", "offset"]


def kafka_options(servers: str, topic: str, partitions: Sequence[int] | None = None,
                  starting_offsets: str = "earliest", extra: dict | None = None) -> dict:
    """Reader options for the Kafka source: subscribe, or assign chosen partitions."""
    opts = {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets}
    if partitions is None:
        opts["subscribe"] = topic
    else:
        opts["assign"] = json.dumps({topic: sorted(int(p) for p in partitions)})
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str,
               partitions: Sequence[int] | None = None, stream: bool = True,
               starting_offsets: str = "earliest", extra: dict | None = None) -> DataFrame:
    """Topic records from a Kafka broker (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    opts = kafka_options(servers, topic, partitions, starting_offsets, extra)
    df = reader.format("kafka").options(**opts).load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")


def select_assignment(df: DataFrame, topic: str | None = None,
                      partitions: Sequence[int] | None = None) -> DataFrame:
    """Keep only records of ``topic`` and, if given, of the listed partitions."""
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if partitions is not None:
        df = df.where(F.col("partition").isin([int(p) for p in partitions]))
    return df


def read_topic_files(spark: SparkSession, path: str, topic: str | None = None,
                     partitions: Sequence[int] | None = None, stream: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet under ``path`` (a folder or a glob)."""
    if stream:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        df = reader.parquet(path)
    else:
        df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return select_assignment(df, topic, partitions)


def decode(df: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to text (NULL stays NULL)."""
    return df.withColumn("key", F.col("key").cast("string")).withColumn(
        "value", F.col("value").cast("string")
    )


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``; file stream sources need a folder or a glob."""
    return path[:-1] + "[" + path[-1] + "]"
