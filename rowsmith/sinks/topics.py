"""Publishing keyed text records to a topic.

With ``servers`` the records go to a Kafka broker (batch or stream). Without
it they are appended as Parquet topic records under ``path`` (partitioned by
topic), the same layout ``read_topic_files`` reads. A stream writes through
the file sink, whose commit log makes its output exactly once; readers of such
a folder see only committed stream output, so give streams and batch appends
separate folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_records(df: DataFrame, key: Column, value: Column, topic: str) -> DataFrame:
    """``(topic, key, value)`` with key and value encoded as UTF-8 bytes."""
    return df.select(
        F.lit(topic).alias("topic"),
        key.cast("string").cast("binary").alias("key"),
        value.cast("string").cast("binary").alias("value"),
    )


def publish(records: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
            checkpoint: str | None = None, extra: dict | None = None):
    """Write ``(key, value)`` records to ``topic``; returns the streaming query for streams."""
    if (servers is None) == (path is None):
        raise ValueError("give exactly one of servers (a broker) or path (a folder)")
    out = records.select("key", "value").withColumn("topic", F.lit(topic))
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        writer = out.writeStream.option("checkpointLocation", checkpoint)
        if servers:
            writer = writer.format("kafka").option("kafka.bootstrap.servers", servers)
            for k, v in (extra or {}).items():
                writer = writer.option(k, v)
            return writer.start()
        return writer.format("parquet").partitionBy("topic").start(path)
    if servers:
        writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
        for k, v in (extra or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return None
    out.write.mode("append").partitionBy("topic").parquet(path)
    return None
