"""Properties that hold whatever the data: window membership, lateness split,
update streams ending at the final counts, and independence from partitioning."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import data_root, to_py
from tidewater.operators import windows as W
from tidewater.plans import fatal, words
from tidewater.sources.topics import read_topic

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**13), min_size=1, max_size=20),
       st.sampled_from([(180, 60), (65, 65), (120, 120), (300, 70)]))
def test_each_time_lands_in_its_windows(spark, micros, size_adv):
    size, adv = size_adv
    df = spark.createDataFrame([(EPOCH + dt.timedelta(microseconds=m),) for m in micros], "timestamp timestamp")
    got = to_py(W.assign_windows(df.withColumn("i", F.monotonically_increasing_id()), size, adv))
    per = {}
    for r in got:
        per.setdefault(r["i"], []).append((r["window_start"], r["window_end"], r["timestamp"]))
    for rows in per.values():
        for s, e, t in rows:
            assert s <= t < e and e - s == size * 10**6 and s >= 0 and s % (adv * 10**6) == 0
    for r in df.withColumn("i", F.monotonically_increasing_id()).collect():
        t = int((r.timestamp.replace(tzinfo=dt.timezone.utc) - EPOCH) / dt.timedelta(microseconds=1))
        expected = sum(1 for k in range(-(size // adv) - 2, 2)
                       if (s := (t // (adv * 10**6) + k) * adv * 10**6) >= 0 and s <= t < s + size * 10**6)
        assert len(per.get(r.i, [])) == expected


def logs(spark, sf="sf0.001"):
    return read_topic(spark, os.path.join(data_root(), sf, "log_records.parquet"))


def test_counted_and_late_split_the_pairs(spark):
    df = logs(spark)
    pairs = to_py(fatal.late_record_windows(df))
    upd = {(r["partition"], r["offset"], r["window_start"]) for r in to_py(
        fatal.fatal_window_updates(df, grace_s=0))}
    on_time = {(r["partition"], r["offset"], r["window_start"]) for r in pairs if not r["late"]}
    assert upd == on_time
    assert len(pairs) == len({(r["partition"], r["offset"], r["window_start"]) for r in pairs})


def test_last_update_equals_final_count(spark):
    lines = read_topic(spark, os.path.join(data_root(), "sf0.001", "text_lines.parquet"))
    upd = to_py(words.word_count_updates(lines))
    last = {}
    for r in sorted(upd, key=lambda r: (r["partition"], r["offset"], r["position"])):
        last[r["word"]] = r["count"]
    assert last == {r["word"]: r["count"] for r in to_py(words.word_count(lines))}


def test_results_do_not_depend_on_partitioning(spark):
    df = logs(spark)
    base = sorted(map(repr, (tuple(r.values()) for r in to_py(fatal.fatal_window_counts(df)))))
    for n in (1, 7):
        again = sorted(map(repr, (tuple(r.values()) for r in to_py(
            fatal.fatal_window_counts(df.repartition(n), bucket_size=16)))))
        assert again == base


def test_small_buckets_change_nothing(spark):
    from tidewater.operators import ordered
    from tidewater.plans import concat
    lines = read_topic(spark, os.path.join(data_root(), "sf0.001", "text_lines.parquet"))
    toks = words.token_rows(lines)
    order = ["topic", "partition", "offset", "position"]
    cols = ["partition", "offset", "position", "count"]
    a = to_py(ordered.running_count(toks, ["word"], order).select(*cols))
    b = to_py(ordered.running_count(toks, ["word"], order, bucket_size=3).select(*cols))
    assert sorted(map(repr, (tuple(r.values()) for r in a))) == \
        sorted(map(repr, (tuple(r.values()) for r in b)))
    df = logs(spark)
    from tidewater.sources.topics import utf8_text
    v = df.filter(F.col("value").isNotNull()).select(
        "partition", "offset", utf8_text("value").alias("text")).dropDuplicates()
    whole = ordered.concat_in_order(v.withColumn("k", F.lit(1)), ["k"], "text", ["partition", "offset"])
    small = ordered.concat_in_order(v.withColumn("k", F.lit(1)), ["k"], "text", ["partition", "offset"],
                                    bucket_size=5)
    assert whole.first().value == small.first().value == concat.value_concat(df).first().value
