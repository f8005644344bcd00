"""Continuous jobs on small made-up records, one file (micro-batch) at a time."""

import datetime as dt
import os
import tempfile

import pytest
from tidewater.sources.topics import RECORD_SCHEMA
from tidewater.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# (offset, seconds from T0, payload): late and out-of-order FATAL events.
LATE = [(0, 10, '{"log_event":"FATAL"}'), (1, 50, '{"log_event":"FATAL"}'),
        (2, 70, '{"log_event":"FATAL"}'), (3, 1000, '{"log_event":"INFO"}'),
        (4, 130, '{"log_event":"FATAL"}'), (5, 20, '{"log_event":"FATAL"}'),
        (6, 400, '{"log_event":"FATAL"}'), (6, 400, '{"log_event":"FATAL"}')]


def rel(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def run_one_record_per_batch(spark, job, rows):
    work = tempfile.mkdtemp()
    src = f"{work}/src"
    os.makedirs(src)
    for i, (off, sec, val) in enumerate(rows):
        one = spark.createDataFrame(
            [(None, val.encode(), "t", 0, off, T0 + dt.timedelta(seconds=sec), 0)], RECORD_SCHEMA)
        one.coalesce(1).write.parquet(f"{work}/staged-{i}")
        part = [f for f in os.listdir(f"{work}/staged-{i}") if f.endswith(".parquet")][0]
        os.link(f"{work}/staged-{i}/{part}", f"{src}/r-{i:04d}.parquet")
        q = jobs.start(jobs.read_topic_stream(spark, src), job, f"{work}/ckpt")
        q.awaitTermination()
    return work


def test_fatal_windows_exact_across_batches(spark):
    work = tempfile.mkdtemp()
    job = jobs.FatalWindows(f"{work}/out", f"{work}/state", expected_partitions=1)
    run_one_record_per_batch(spark, job, LATE)
    before = {rel(r.window_start): r["count"] for r in job.result(spark).collect()}
    # Windows are emitted only once every partition has passed them, never revised.
    assert before == {-120: 2, -60: 3, 0: 5, 60: 2, 120: 1}
    job.finish(spark)
    after = {rel(r.window_start): r["count"] for r in job.result(spark).collect()}
    assert after == before  # 240, 300 and 360 stay open: the input ends at 400


def test_word_counts_stream_updates(spark):
    work = tempfile.mkdtemp()
    job = jobs.WordCounts(f"{work}/out", f"{work}/state")
    rows = [(0, 0, "a b a"), (1, 1, "b"), (1, 1, "b"), (2, 2, "")]
    run_one_record_per_batch(spark, job, rows)
    assert {r.word: r["count"] for r in job.result(spark).collect()} == {"a": 2, "b": 2, "": 1}


def test_tumbling_state_drops_windows_past_retention(spark):
    work = tempfile.mkdtemp()
    job = jobs.TumblingWordCounts(f"{work}/out", f"{work}/state", expected_partitions=1)
    two_days = 2 * 86_400
    run_one_record_per_batch(spark, job, [(0, 0, "a"), (1, two_days, "b"), (2, two_days + 1, "b")])
    got = {(r.word, rel(r.window_start)): r["count"] for r in job.result(spark).collect()}
    t0 = int(T0.timestamp())

    def start(sec):  # epoch-aligned 65-second window start, relative to T0
        return (t0 + sec) // 65 * 65 - t0

    assert got == {("a", start(0)): 1, ("b", start(two_days)): 2}
    state = {(r.word, rel(r.window_start)) for r in job.counts.latest(spark).collect()}
    assert state == {("b", start(two_days))}


def fatal_batch(spark, partition, *seconds):
    return spark.createDataFrame([(None, b'{"log_event": "FATAL"}', "t", partition, s, T0 + dt.timedelta(seconds=s), 0)
                                  for s in seconds], RECORD_SCHEMA)


@pytest.mark.parametrize("make_job", [jobs.FatalWindows, jobs.level_windows_stream,
                                      lambda out, state: jobs.FatalWindows(out, state, threshold=2)])
def test_windows_are_sent_once_where_the_partitions_are_unknown(spark, make_job):
    work = tempfile.mkdtemp()
    job = make_job(f"{work}/out", f"{work}/state")
    job.process(fatal_batch(spark, 0, 10, 900), 0)
    job.process(fatal_batch(spark, 1, 10, 900), 1)
    assert job.result(spark).count() == 0
    job.finish(spark)
    found = [(rel(r.window_start), r["count"]) for r in job.result(spark).collect()]
    assert sorted(found) == [(-120, 2), (-60, 2), (0, 2)]


def test_windows_wait_for_a_partition_that_starts_late(spark):
    work = tempfile.mkdtemp()
    job = jobs.FatalWindows(f"{work}/out", f"{work}/state", expected_partitions=2)

    def batch(partition, *seconds):
        return fatal_batch(spark, partition, *seconds)

    job.process(batch(0, 10, 900), 0)
    assert job.result(spark).count() == 0
    job.process(batch(1, 10, 900), 1)
    counts = {rel(r.window_start): r["count"] for r in job.result(spark).collect()}
    assert counts == {-120: 2, -60: 2, 0: 2}
    job.finish(spark)
    with pytest.raises(RuntimeError):
        job.process(batch(0, 1000), 2)


@pytest.mark.parametrize("size", [3, 1000])
def test_running_text_in_pieces(spark, size):
    work = tempfile.mkdtemp()
    job = jobs.RunningText(f"{work}/out", f"{work}/fatal", f"{work}/state", size)
    batches = [[(0, 1, "aé"), (0, 2, None), (1, 1, "")], [(0, 2, None), (0, 3, "b"), (0, 4, "😀xyz12"), (1, 2, "")],
               [(0, 4, "😀xyz12"), (0, 5, ""), (1, 3, "late"), (2, 1, '{"log_event":"FATAL"}')], [(0, 6, "end")]]
    texts, seen = {}, set()
    for number, rows in enumerate(batches):
        job.process(spark.createDataFrame([(None, None if v is None else bytearray(v.encode()), "t:x", p, o, T0, 0) for p, o, v in rows],
                                          RECORD_SCHEMA), number)
        for p, o, v in rows:
            if v is not None and (p, o) not in seen:
                texts[p] = texts.get(p, "") + v
            seen.add((p, o))
        expected = {("t:x", p, k, text[k * size:(k + 1) * size]) for p, text in texts.items()
                    for k in range(max(-(-len(text) // size), 1))}
        assert {tuple(r) for r in job.result(spark).collect()} == expected
    assert [(r.partition, r.offset) for r in job.fatal.result(spark).collect()] == [(2, 1)]
