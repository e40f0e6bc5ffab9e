"""Streams over a topic that arrives in several files, in any order, with redeliveries and a restart."""

import pytest
from pyspark.sql import functions as F

from rowsmith.sinks.text import refuse_overlap
from rowsmith.sources.topics import MESSAGE_ID, TOPIC_SCHEMA
from rowsmith.streaming import topics as S


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_no_message_is_lost_or_doubled(spark, sf01, workdir, order):
    records = spark.read.schema(TOPIC_SCHEMA).parquet(f"{sf01}/topic_records.parquet")
    part = F.pmod(F.floor(F.col("offset") / 37), F.lit(4))  # offsets of a partition alternate between the files

    def stream():
        return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in")

    for n, k in enumerate(order):
        some = records.where(part == k)
        if n:
            some = some.union(records.where(part == order[0]).limit(50))  # delivered again
        some.coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if n in (1, 3):  # the stream stops and starts again
            S.deduplicate(stream(), f"{workdir}/state", f"{workdir}/out")
            S.count_words(stream(), f"{workdir}/words-state", f"{workdir}/words")
    got = S.deduplicated(spark, f"{workdir}/out")
    want = records.select(*MESSAGE_ID).distinct()
    assert got.count() == want.count()
    assert want.join(got, MESSAGE_ID, "left_anti").count() == 0
    texts = records.dropDuplicates(MESSAGE_ID).where("topic = 'tokens'").select(F.col("value").cast("string"))
    from rowsmith.operators.tokens import word_count

    assert sorted(map(tuple, S.word_counts(spark, f"{workdir}/words").collect())) == sorted(map(tuple, word_count(texts).collect()))


def test_a_path_with_and_without_scheme_is_one_folder(spark, workdir):
    for source, target in ((workdir, f"file:{workdir}/x"), (f"file://{workdir}/a/../b", f"{workdir}/b"), (f"{workdir}/a/b", f"file:{workdir}/a")):
        with pytest.raises(ValueError):
            refuse_overlap(source, target)
    refuse_overlap(f"{workdir}/a", f"{workdir}/ab")
