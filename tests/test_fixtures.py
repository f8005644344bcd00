"""Hand-computed cases on small made-up records (times are seconds from 2024-01-01T00:00:00Z)."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import concat, fatal, logs, words
from tidewater.sources.topics import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, rows, topic="t"):
    """rows: (offset, seconds, value text[, key]) in partition 0."""
    data = []
    for r in rows:
        off, sec, val = r[:3]
        key = r[3] if len(r) > 3 else None
        data.append((key.encode() if key is not None else None,
                     val.encode() if val is not None else None, topic, 0, off,
                     T0 + dt.timedelta(seconds=sec), 0))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def rel(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


LINES = [(0, 0, "Hello, hello WORLD"), (1, 34, " lead"), (2, 35, "trail!"), (3, 36, ""),
         (4, 40, "!!!"), (5, 99, "Été straße_1 don't"), (6, 100, "hello 3.14")]


def test_word_counts_on_text_lines(spark):
    df = records(spark, LINES)
    counts = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert counts["hello"] == 3 and counts[""] == 2
    assert sorted(k for k, v in counts.items() if v == 1) == sorted(
        ["world", "lead", "trail", "été", "straße_1", "don", "t", "3", "14"])
    upd = [r["count"] for r in words.word_count_updates(df).orderBy("offset", "position").collect()
           if r.word == "hello"]
    assert upd == [1, 2, 3]
    tumbling = words.word_count_tumbling_updates(df).orderBy("offset", "position").collect()
    assert [r["count"] for r in tumbling if r.word == "hello"] == [1, 2, 1]
    wins = {(r.word, rel(r.window_start)): r["count"]
            for r in words.word_count_tumbling(df).collect()}
    assert wins[("hello", -30)] == 2 and wins[("hello", 100)] == 1 and wins[("", -30)] == 1


LATE = [(0, 10, '{"log_event":"FATAL"}'), (1, 50, '{"log_event":"FATAL"}'),
        (2, 70, '{"log_event":"FATAL"}'), (3, 1000, '{"log_event":"INFO"}'),
        (4, 130, '{"log_event":"FATAL"}'), (5, 20, '{"log_event":"FATAL"}'),
        (6, 400, '{"log_event":"FATAL"}')]


def test_late_and_out_of_order_fatal_windows(spark):
    df = records(spark, LATE)
    got = {rel(r.window_start): r["count"] for r in fatal.fatal_window_counts(df).collect()}
    assert got == {-120: 2, -60: 3, 0: 5, 60: 2, 120: 1}
    late = {(r.offset, rel(r.window_start)): r.late for r in fatal.late_record_windows(df).collect()}
    assert late[(5, -120)] and late[(5, -60)] and not late[(5, 0)]
    out = fatal.fatal_window_output_records(df).collect()
    rec = {r.value: r.key for r in out}['{"count":5}']
    assert rec == ('{"window_start":1704067200000,"window_end":1704067380000,'
                   '"window_start_ins":"2024-01-01T00:00:00Z",'
                   '"window_end_ins":"2024-01-01T00:03:00Z","key":"value"}')


def test_concatenation_and_tap(spark):
    df = records(spark, [(0, 0, '{"log_event":"INFO"}'), (1, 1, "x"),
                         (2, 2, '{"log_event":"FATAL"}')])
    assert concat.value_concat(df).first().value == '{"log_event":"INFO"}x{"log_event":"FATAL"}'
    assert [r.offset for r in concat.fatal_tap(df).collect()] == [2]


def test_merge_two_topics_keeps_duplicates_and_null_keys(spark):
    a = records(spark, [(0, 0, "a", "k1"), (1, 1, "b", "k2")], topic="A")
    b = records(spark, [(0, 0, "a", "k1"), (1, 1, "c")], topic="B")
    got = sorted(((r.topic, r.key, r.value) for r in logs.merge_topics(a, b)
                  .select("topic", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value")).collect()), key=repr)
    assert got == sorted([("A", "k1", "a"), ("A", "k2", "b"), ("B", None, "c"), ("B", "k1", "a")],
                         key=repr)
