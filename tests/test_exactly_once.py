"""The record of processed messages: gaps, replays after a failure, and what a batch reads and writes."""

import os

from rowsmith.sources.topics import TOPIC_SCHEMA
from rowsmith.streaming.exactly_once import exactly_once


def messages(spark, offsets, topic="a/b c", partition=0):
    # made-up messages
    return spark.createDataFrame([(None, b"v", topic, partition, o, None) for o in offsets], TOPIC_SCHEMA)


def test_gaps_cost_nothing_and_nothing_is_lost(spark, workdir):
    got = []
    on_batch = exactly_once(lambda fresh, _: got.append(sorted(r.offset for r in fresh.collect())), workdir)
    sizes = []
    for n in range(8):
        new = list(range(200 * n, 200 * n + 200, 2))  # every second offset is missing
        again = new[:3] + ([200 * n - 2] if n else [])
        on_batch(messages(spark, new + again), n)
        assert got.pop() == new
        sizes.append(sum(r.bits is not None for r in spark.read.parquet(f"{workdir}/processed").collect()))
    assert sizes == [1, 2, 2, 2, 2, 2, 2, 2]
    on_batch(messages(spark, range(1600)), 8)
    assert got.pop() == list(range(1, 1600, 2))


def test_a_replayed_batch_sees_the_same_messages(spark, workdir):
    got = []
    on_batch = exactly_once(lambda fresh, _: got.append({(r.topic, r.partition, r.offset) for r in fresh.collect()}), workdir)
    far = 5 * 2**23 + 40_000
    first = messages(spark, [0, 7, 8, 32_767, 32_768, far])
    second = messages(spark, [8, 9, far, far + 1]).union(messages(spark, [8], partition=1)).union(messages(spark, [8], "other"))
    on_batch(first, 0)
    on_batch(first, 0)
    assert got[0] == got[1] == {("a/b c", 0, o) for o in (0, 7, 8, 32_767, 32_768, far)}
    for _ in range(3):
        on_batch(second, 1)
        assert got[-1] == {("a/b c", 0, 9), ("a/b c", 0, far + 1), ("a/b c", 1, 8), ("other", 0, 8)}
    on_batch(second.union(first), 2)
    assert got[-1] == set()


def test_a_batch_rewrites_only_the_sections_it_touches(spark, workdir):
    on_batch = exactly_once(lambda fresh, _: fresh.count(), workdir)

    def written():
        folder = f"{workdir}/processed"
        return {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if d.startswith("place=")}

    on_batch(messages(spark, [1, 2**23 + 1]), 0)
    before = written()
    assert len(before) == 2
    on_batch(messages(spark, [2**23 + 2]), 1)
    after = written()
    assert len(after) == 3 and all(after[d] == files for d, files in before.items())
