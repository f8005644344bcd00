"""Output steps: record encoding, idempotent writes, commits after output, upserts."""

import os
import struct
import tempfile

import pytest
from support import data_root

from tidewater.plans import logs, topics, words
from tidewater.sources import sinks
from tidewater.sources.offsets import read_offsets
from tidewater.sources.topics import SchemaMismatch, read_topic


def tables():
    return os.path.join(data_root(), "sf0.001")


def test_output_records_bytes(spark):
    df = spark.createDataFrame([("héllo", 3), ("", 2**40)], "key string, value long")
    out = sinks.as_output_records(df).collect()
    assert [(bytes(r.key), bytes(r.value)) for r in out] == [
        ("héllo".encode(), struct.pack(">q", 3)), (b"", struct.pack(">q", 2**40))]


def test_read_rejects_wrong_schema(spark):
    d = tempfile.mkdtemp()
    spark.createDataFrame([(1, "x")], "offset int, topic string").write.parquet(f"{d}/bad")
    with pytest.raises(SchemaMismatch):
        read_topic(spark, f"{d}/bad")


def test_log_ingest_rerun_leaves_same_table(spark):
    recs = read_topic(spark, os.path.join(tables(), "log_records.parquet"))
    d = tempfile.mkdtemp()
    for _ in range(2):
        valid, quarantine = logs.log_ingest(recs)
        logs.write_log_ingest(valid, quarantine, f"{d}/logs", f"{d}/quarantine")
    table = spark.read.parquet(f"{d}/logs")
    assert "event_date" in table.columns
    assert table.count() == logs.log_ingest(recs)[0].count()
    q = spark.read.parquet(f"{d}/quarantine")
    assert q.count() == logs.log_ingest(recs)[1].count()
    assert q.filter("reason IS NULL").count() == 0


def test_loads_of_one_date_keep_each_others_rows(spark):
    recs = read_topic(spark, os.path.join(tables(), "log_records.parquet"))
    first, late = recs.where("offset % 3 != 0"), recs.where("offset % 3 = 0")
    d = tempfile.mkdtemp()
    for part in (first, late, first, late):
        logs.write_log_ingest(*logs.log_ingest(part), f"{d}/logs", f"{d}/quarantine")
    valid, quarantine = logs.log_ingest(recs)
    assert spark.read.parquet(f"{d}/logs").count() == valid.count()
    assert spark.read.parquet(f"{d}/quarantine").count() == quarantine.count()


def test_resume_commits_after_write(spark):
    d = tempfile.mkdtemp()
    commits_path = f"{d}/commits"
    read_offsets(spark, os.path.join(tables(), "consumer_offsets.parquet")) \
        .write.parquet(commits_path)
    names = ("log_records", "mirror_records", "text_lines")
    tops = [read_topic(spark, os.path.join(tables(), f"{n}.parquet")) for n in names]
    todo = topics.resume_from_commits(read_offsets(spark, commits_path), tops, "merge-app")
    n = todo.count()
    assert n > 0
    topics.commit_after_write(todo, f"{d}/out", commits_path, "merge-app")
    again = topics.resume_from_commits(read_offsets(spark, commits_path), tops, "merge-app")
    assert again.count() == 0
    assert spark.read.parquet(f"{d}/out").count() == n


def test_upsert_latest_in_parts_equals_whole(spark):
    recs = read_topic(spark, os.path.join(tables(), "log_records.parquet"))
    d = tempfile.mkdtemp()
    first = recs.filter("offset % 2 = 0")
    second = recs.filter("offset % 2 = 1")
    logs.upsert_latest(spark, f"{d}/t", first, 0)
    logs.upsert_latest(spark, f"{d}/t", first, 0)
    got = logs.upsert_latest(spark, f"{d}/t", second, 1)
    want = logs.latest_value_per_key(recs)
    cols = ["key", "value", "timestamp", "partition", "offset"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_encode_word_counts_roundtrip(spark):
    lines = read_topic(spark, os.path.join(tables(), "text_lines.parquet"))
    enc = {bytes(r.key).decode(): struct.unpack(">q", bytes(r.value))[0]
           for r in words.encode_word_counts(lines).collect()}
    assert enc == {r.word: r["count"] for r in words.word_count(lines).collect()}


def test_command_line_run(spark):
    from tidewater.cli import JOBS, main
    assert "fatal_window_counts" in JOBS
    d = tempfile.mkdtemp()
    assert main(["run", "fatal_total", "--tables", tables(), "--out", f"{d}/t"]) == 0
    assert spark.read.parquet(f"{d}/t").first()["key"] == "value"


def test_flagship_output_records_round_trip(spark):
    from tidewater.plans import fatal
    recs = read_topic(spark, os.path.join(tables(), "log_records.parquet"))
    d = tempfile.mkdtemp()
    out = fatal.fatal_window_output_records(recs)
    sinks.write_records(out, f"{d}/topic", mode="overwrite")
    back = {(bytes(r.key).decode("utf-8"), bytes(r.value).decode("utf-8"))
            for r in spark.read.parquet(f"{d}/topic").collect()}
    assert back == {(r.key, r.value) for r in out.collect()}
    again = {(r.key, r.value) for r in fatal.fatal_window_output_records(recs).collect()}
    assert again == back
