import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import topics as ops
from rowsmith.sources.topics import TOPIC_SCHEMA, kafka_options, read_topic_files
from rowsmith.streaming import topics as st

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def rec(topic, part, off, key, value, seconds):
    return (None if key is None else key.encode(), value.encode(), topic, part, off,
            T0 + dt.timedelta(seconds=seconds))


# made-up deliveries: copies, a NULL key, a late message and two topics
BATCH_1 = [
    rec("tokens", 0, 0, "d1", "a\tb", 0),
    rec("tokens", 0, 1, "d1", "a", 70),
    rec("tokens", 0, 1, "d1", "a", 70),
    rec("tokens", 1, 0, None, "", 5),
    rec("access-log", 0, 0, "d2", '10.0.0.1 - - [x] "GET / HTTP/1.1" 200 5', 10),
]
BATCH_2 = [
    rec("tokens", 0, 1, "d1", "a", 70),  # redelivered after a restart
    rec("tokens", 0, 2, "d1", "b\t\t", 30),  # late: older than offset 1
    rec("tokens", 1, 1, "d3", "c", 200),
    rec("access-log", 0, 0, "d2", '10.0.0.1 - - [x] "GET / HTTP/1.1" 200 5', 10),
    rec("access-log", 0, 1, "d2", '10.0.0.1 - - [x] "GET / HTTP/1.1" 404 7', 20),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def _stream(spark, landing):
    return read_topic_files(spark, landing + "/*")


def test_kafka_options_assign_partitions():
    opts = kafka_options("b:9092", "t", [2, 0])
    assert opts["assign"] == '{"t": [0, 2]}' and "subscribe" not in opts


def test_offset_ranges_and_late_messages(spark):
    df = spark.createDataFrame(BATCH_1 + BATCH_2, TOPIC_SCHEMA)
    ranges = {(r.topic, r.partition): (r.min_offset, r.max_offset, r.messages, r.deliveries, r.null_keys)
              for r in ops.offset_ranges(df).collect()}
    assert ranges[("tokens", 0)] == (0, 2, 3, 5, 0)
    assert ranges[("tokens", 1)] == (0, 1, 2, 2, 1)
    assert ranges[("access-log", 0)] == (0, 1, 2, 3, 0)
    for chunk in (1, 2, 1 << 20):
        late = {(r.topic, r.partition): (r.messages, r.late, r.max_lateness_s)
                for r in ops.late_messages(df, chunk=chunk).collect()}
        assert late[("tokens", 0)] == (3, 1, 40)
        assert late[("tokens", 1)] == (2, 0, 0)


def test_late_messages_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for part in range(3):
        for off in range(300):
            rows.append(rec("t", part, off, "k", "v", off * 10 - rnd.choice([0, 0, 0, 500])))
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    want = {}
    for part in range(3):
        seq = [r for r in rows if r[3] == part]
        best, late, worst = None, 0, 0
        for r in seq:
            if best is not None and r[5] < best:
                late += 1
                worst = max(worst, int((best - r[5]).total_seconds()))
            best = r[5] if best is None else max(best, r[5])
        want[part] = (300, late, worst)
    got = {r.partition: (r.messages, r.late, r.max_lateness_s) for r in ops.late_messages(df, chunk=37).collect()}
    assert got == want


def test_dedup_stream_survives_restart(spark, landing, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    _write(spark, BATCH_1, landing, "b1")
    st.deduplicate(_stream(spark, landing), state, out)
    _write(spark, BATCH_2, landing, "b2")
    st.deduplicate(_stream(spark, landing), state, out)
    st.deduplicate(_stream(spark, landing), state, out)  # nothing new: no change
    got = st.deduplicated(spark, out).select("topic", "partition", "offset").collect()
    assert sorted(tuple(r) for r in got) == sorted({(r[2], r[3], r[4]) for r in BATCH_1 + BATCH_2})


def test_word_count_stream_counts_each_message_once(spark, landing, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    _write(spark, BATCH_1, landing, "b1")
    st.count_words(_stream(spark, landing), state, out)
    _write(spark, BATCH_2, landing, "b2")
    st.count_words(_stream(spark, landing), state, out)
    got = {r.word: r.n for r in st.word_counts(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "": 1, "c": 1}


def test_client_traffic_stream(spark, landing, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    _write(spark, BATCH_1, landing, "b1")
    st.client_traffic(_stream(spark, landing), state, out)
    _write(spark, BATCH_2, landing, "b2")
    st.client_traffic(_stream(spark, landing), state, out)
    got = [tuple(r) for r in st.client_totals(spark, out).collect()]
    assert got == [("10.0.0.1", 604, 12, 616)]


def test_latest_value_upsert_never_goes_back(spark, landing, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    _write(spark, BATCH_2, landing, "b2")
    _write(spark, BATCH_1, landing, "b1")
    stream = read_topic_files(spark, landing + "/*", max_files_per_trigger=1)
    st.latest_values(stream, state, out)
    got = {(r.topic, r.key): (r.offset, r.value) for r in st.latest_table(spark, out).collect()}
    assert got[("tokens", "d1")] == (2, "b\t\t")
    assert got[("access-log", "d2")][0] == 1
    assert ("tokens", None) not in got


def test_minute_counts_include_late_messages(spark, landing, tmp_path):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    _write(spark, BATCH_1, landing, "b1")
    st.minute_counts(_stream(spark, landing), state, out)
    _write(spark, BATCH_2, landing, "b2")
    st.minute_counts(_stream(spark, landing), state, out)
    got = {(r.topic, r.window_start.minute): (r.messages, r.keys) for r in st.minute_totals(spark, out).collect()}
    assert got == {("tokens", 0): (3, 1), ("tokens", 1): (1, 1), ("tokens", 3): (1, 1),
                   ("access-log", 0): (2, 1)}


def test_ingest_reads_only_assigned_partitions(spark, landing, tmp_path):
    _write(spark, BATCH_1 + [rec("access-log", 3, 0, "z", "zz", 1)], landing, "b1")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    st.ingest(_stream(spark, landing), ck, out, "access-log", [0])
    _write(spark, BATCH_2, landing, "b2")
    st.ingest(_stream(spark, landing), ck, out, "access-log", [0])
    got = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in got) == [0, 0, 1]
    assert {r.partition for r in got} == {0}


def test_watermark_drops_messages_for_closed_windows(spark, landing, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    early = [rec("t", 0, i, "k", "v", 60 * i) for i in range(10)]
    _write(spark, early, landing, "b1")
    st.watermarked_minute_counts(_stream(spark, landing), ck, out, lateness="2 minutes")
    late = [rec("t", 0, 10, "k", "v", 0), rec("t", 0, 11, "k", "v", 60 * 30)]
    _write(spark, late, landing, "b2")
    st.watermarked_minute_counts(_stream(spark, landing), ck, out, lateness="2 minutes")
    got = {r.window_start.minute: r.messages for r in spark.read.parquet(out).collect()}
    assert got.get(0) == 1  # the late copy of minute 0 arrived after its window closed
    assert all(v == 1 for v in got.values())


def test_running_results_survive_compaction(spark, tmp_path):
    landing = str(tmp_path / "landing")
    drops = [BATCH_1[:2], BATCH_1[2:], BATCH_2[:2], BATCH_2[2:]]
    for every in (1, 2, 1000):
        state, out = str(tmp_path / f"state{every}"), str(tmp_path / f"out{every}")
        for i, rows in enumerate(drops):
            folder = os.path.join(landing + str(every), f"d{i}")
            spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(folder)
            st.count_words(read_topic_files(spark, landing + str(every) + "/*"), state, out,
                           compact_every=every)
        got = {r.word: r.n for r in st.word_counts(spark, out).collect()}
        assert got == {"a": 2, "b": 2, "": 1, "c": 1}
        snapshots = os.path.join(out, "snapshots")
        assert os.path.isdir(snapshots) == (every <= len(drops))


def test_publish_from_a_stream_and_a_batch(spark, landing, tmp_path):
    from rowsmith.sinks.topics import as_records, publish

    _write(spark, BATCH_1, landing, "b1")
    target, ck = str(tmp_path / "topic"), str(tmp_path / "ck")
    records = as_records(_stream(spark, landing), F.col("key").cast("string"),
                         F.col("value").cast("string"), "copy")
    publish(records, "copy", path=target, checkpoint=ck).awaitTermination(60)
    got = read_topic_files(spark, target, topic="copy", stream=False).collect()
    assert sorted(bytes(r.value) for r in got) == sorted(r[1] for r in BATCH_1)
    batch_target = str(tmp_path / "batch_topic")
    batch = spark.createDataFrame([("k", "v")], "key string, value string")
    for _ in range(2):
        publish(as_records(batch, F.col("key"), F.col("value"), "copy"), "copy", path=batch_target)
    again = read_topic_files(spark, batch_target, topic="copy", stream=False).collect()
    assert [(bytes(r.key), bytes(r.value)) for r in again] == [(b"k", b"v")] * 2
    with pytest.raises(ValueError):
        publish(records, "copy")


def test_results_readable_before_any_message(spark, tmp_path):
    landing = tmp_path / "empty_landing"
    landing.mkdir()
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    stream = read_topic_files(spark, str(landing))
    st.count_words(stream, state, out)
    assert st.word_counts(spark, out).count() == 0
    st.deduplicate(read_topic_files(spark, str(landing)), str(tmp_path / "s2"), str(tmp_path / "o2"))
    assert st.deduplicated(spark, str(tmp_path / "o2")).count() == 0


def test_dedup_holds_across_many_restarts(spark, tmp_path):
    landing = str(tmp_path / "many")
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    msgs = [rec("tokens", 0, i, "d", f"w{i}", i) for i in range(7)]
    for k in range(7):
        drop = [msgs[k]] + [msgs[j] for j in (k - 1, k - 3) if j >= 0]  # new plus redeliveries
        spark.createDataFrame(drop, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{landing}/d{k}")
        st.count_words(read_topic_files(spark, landing + "/*"), state, out, compact_every=2)
    got = {r.word: r.n for r in st.word_counts(spark, out).collect()}
    assert got == {f"w{i}": 1 for i in range(7)}
