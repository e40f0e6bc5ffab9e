"""Exactly-once processing of redelivered topic messages.

A message is known by its topic, partition and offset. Which offsets have been
processed is kept exactly, as one bit each, in bitmaps of ``BLOCK`` offsets. So
neither the order in which messages arrive nor gaps between their offsets (as in
compacted or transactional topics) matter for the record's size. The bitmaps are
stored by section: 256 blocks, or 8 million offsets, of one topic partition.

Each micro-batch (``foreachBatch``) then

1. reads the sections that its messages lie in, and no others,
2. drops the messages that are marked there, and hands one copy of each other
   message to the job's handler, which writes its output under ``batch_id=<id>``
   with overwrite,
3. writes these sections again, with the batch's own offsets marked.

A batch thus costs the same after a million batches as after one. Each section has
two places and is written to them in turn. A batch replayed after a failure ignores
what it wrote itself and rewrites exactly its own places and folders; a crash while
writing leaves the previous state intact. Progress through the source is kept in the
query checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.sources.paths import exists
from rowsmith.sources.topics import MESSAGE_ID

Handler = Callable[[DataFrame, int], None]
#: Offsets that one of Spark's bitmaps holds, and in powers of two: offsets per block and per section.
BLOCK = 32_768
_BLOCK_BITS, _SECTION_BITS = 15, 23
SECTION = ["topic", "partition", "section"]
_MARKS_SCHEMA = "topic STRING, partition INT, section BIGINT, block BIGINT, bits BINARY, slot INT, batch BIGINT"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def _in_section(offset: Column) -> Column:
    return F.shiftright(offset, _SECTION_BITS)


def _in_block(offset: Column) -> Column:
    return F.shiftright(offset, _BLOCK_BITS)


def read_marks(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The newest bitmaps, written before ``batch_id``, of the sections that the messages of ``batch`` lie in."""
    spark = batch.sparkSession
    # one row per topic partition, or per 8 million offsets of it
    touched = batch.select("topic", "partition", _in_section(F.col("offset")).alias("section")).distinct().collect()
    places = [f"{root}/place={r.topic.encode().hex()}-{r.partition}-{r.section}-{slot}" for r in touched for slot in (0, 1)]
    places = [p for p in places if exists(spark, p)]
    if not places:
        return spark.createDataFrame([], _MARKS_SCHEMA)
    marks = spark.read.schema(_MARKS_SCHEMA).parquet(*places).where(F.col("batch") < batch_id)
    newest = F.max("batch").over(Window.partitionBy(*SECTION))
    return marks.withColumn("newest", newest).where("batch = newest").drop("newest")


def fresh_messages(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """One copy of each message of ``batch`` that is not marked as processed."""
    marks = marks.select(*[F.col(c).alias(f"marked_{c}") for c in ("topic", "partition", "block", "bits")])
    same = (
        (F.col("topic") == F.col("marked_topic"))
        & (F.col("partition") == F.col("marked_partition"))
        & (_in_block(F.col("offset")) == F.col("marked_block"))
    )
    at = F.col("offset").bitwiseAND(F.lit(BLOCK - 1))
    byte = F.substring("marked_bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), at.bitwiseAND(F.lit(7)).cast("int")) == 1
    fresh = batch.join(marks, same, "left").where(~F.coalesce(marked, F.lit(False)))
    return fresh.select(*batch.columns).dropDuplicates(MESSAGE_ID)


def write_marks(batch: DataFrame, marks: DataFrame, root: str, batch_id: int) -> None:
    """Write the sections of ``marks`` and of the messages of ``batch`` with these messages marked."""
    blocks = [*SECTION, "block"]
    offset = F.col("offset")
    own = batch.select("topic", "partition", _in_section(offset).alias("section"), _in_block(offset).alias("block"), "offset")
    own = own.groupBy(*blocks).agg(F.bitmap_construct_agg(offset.bitwiseAND(F.lit(BLOCK - 1))).alias("bits"))
    merged = own.withColumn("slot", F.lit(None).cast("int")).unionByName(marks.drop("batch"))
    merged = merged.groupBy(*blocks).agg(F.bitmap_or_agg("bits").alias("bits"), F.max("slot").alias("slot"))
    slot = 1 - F.coalesce(F.max("slot").over(Window.partitionBy(*SECTION)), F.lit(1))
    merged = merged.withColumn("slot", slot).withColumn("batch", F.lit(int(batch_id)).cast("long"))
    place = F.concat_ws("-", F.lower(F.hex("topic")), "partition", "section", "slot")
    (
        merged.withColumn("place", place)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place").parquet(root)
    )


def exactly_once(handler: Handler, state_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``handler`` to fresh messages only."""
    root = f"{state_root.rstrip('/')}/processed"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        marks = read_marks(batch, root, batch_id)
        handler(fresh_messages(batch, marks), batch_id)
        write_marks(batch, marks, root, batch_id)

    return on_batch


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, output_root: str) -> DataFrame:
    """All per-batch outputs under ``output_root`` as one frame (with ``batch_id``)."""
    return spark.read.parquet(output_root)
