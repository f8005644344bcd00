"""Topic folders read as streams, output folders, and the FATAL window service between them."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.sources.files import ARROW_SCHEMA
from tidewater.sources.record_stream import RecordWriter
from tidewater.sources.topic_stream import END_OF_TOPIC, TopicReader
from tidewater.sources.topics import SchemaMismatch, read_topic
from tidewater.streaming.window_service import start_fatal_output

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def add_file(folder, name, rows, topic="t"):
    """Append made-up FATAL records (partition, offset, seconds from T0)."""
    os.makedirs(folder, exist_ok=True)
    value = b'{"log_event": "FATAL"}'
    table = pa.Table.from_pylist([
        {"key": None, "value": value, "topic": topic, "partition": p, "offset": o,
         "timestamp": T0 + dt.timedelta(seconds=s), "timestampType": 0} for p, o, s in rows], schema=ARROW_SCHEMA)
    pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=3)


def offsets(reader, start, end):
    return [(r["topic"], r["partition"], r["offset"]) for task in reader.partitions(start, end)
            for batch in reader.read(task) for r in batch.to_pylist()]


def test_progress_is_an_offset_for_each_partition():
    folder = tempfile.mkdtemp()
    add_file(folder, "a", [(0, 5, 0), (0, 6, 0), (0, 6, 0), (0, 9, 0), (1, 7_000_000_000, 0)])
    add_file(folder, "_hidden", [(0, 50, 0)])
    reader = TopicReader({"path": folder, "offsets_per_task": "2"})
    first = reader.latestOffset()
    assert first["next"] == {"t": {"0": 10, "1": 7_000_000_001}}
    assert offsets(reader, reader.initialOffset(), first) == [("t", 0, 5), ("t", 0, 6), ("t", 0, 9), ("t", 1, 7_000_000_000)]
    # Copies of what was read before, in a new file, and after a restart.
    add_file(folder, "b", [(0, 6, 0), (0, 9, 0), (0, 10, 0), (2, 0, 0)])
    reader = TopicReader({"path": folder, "ended": "true"})
    second = reader.latestOffset()
    assert offsets(reader, first, second) == [("t", 0, 10), ("t", 2, 0), ("", END_OF_TOPIC, -1)]
    assert offsets(TopicReader({"path": folder}), first, second) == offsets(reader, first, second)  # planned again
    assert offsets(reader, second, reader.latestOffset()) == []


def test_a_large_row_group_is_read_by_one_task():
    folder = tempfile.mkdtemp()
    add_file(folder, "a", [(0, o, 0) for o in range(12)])
    add_file(folder, "b", [(0, o, 0) for o in (14, 12, 14, 11, 13, 90_000, 90_001)])  # out of order, with copies
    reader = TopicReader({"path": folder, "offsets_per_task": "1"})
    end = reader.latestOffset()
    tasks = reader.partitions(reader.initialOffset(), end)
    read = [group for task in tasks for group in task.groups if group[0].endswith("a.parquet")]
    assert len(read) <= 5  # four row groups, one of which shares an offset with the other file
    assert [o for _, _, o in offsets(reader, reader.initialOffset(), end)] == [*range(15), 90_000, 90_001]


def test_several_topics_and_an_empty_folder():
    one, two = tempfile.mkdtemp(), tempfile.mkdtemp()
    add_file(one, "a", [(0, 1, 0)])
    add_file(two, "a", [(0, 1, 0)], topic="u")
    reader = TopicReader({"path": f"{one}, {two}"})
    assert offsets(reader, reader.initialOffset(), reader.latestOffset()) == [("t", 0, 1), ("u", 0, 1)]
    assert TopicReader({"path": f"{one}/none"}).latestOffset()["next"] == {}


def test_every_file_is_checked():
    folder = tempfile.mkdtemp()
    add_file(folder, "a", [(0, 1, 0)])
    pq.write_table(pq.read_table(f"{folder}/a.parquet").drop_columns(["value"]), f"{folder}/b.parquet")
    with pytest.raises(SchemaMismatch, match=r"b\.parquet: value is missing"):
        TopicReader({"path": folder}).latestOffset()


def test_batch_reads_check_every_file_too(spark):
    folder = tempfile.mkdtemp()
    add_file(folder, "a", [(0, 1, 0)])
    add_file(folder, "b", [(0, 2, 0)])
    assert read_topic(spark, folder).count() == 2
    pq.write_table(pq.read_table(f"{folder}/a.parquet").drop_columns(["value"]), f"{folder}/c.parquet")
    with pytest.raises(SchemaMismatch, match=r"c\.parquet: value is missing"):
        read_topic(spark, folder)


def shown(folder):
    return sorted(r["value"] for f in pq.ParquetDataset(folder).files for r in pq.read_table(f).to_pylist())


def test_a_batch_is_shown_whole_and_once():
    folder = tempfile.mkdtemp()
    writer = RecordWriter(folder)

    def records(*values):
        return iter([pa.record_batch({"value": pa.array(values, pa.int64())})])

    def fails_halfway():
        yield from records(7)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        writer.write(fails_halfway())
    done = [writer.write(records(1, 2)), writer.write(records()), None]
    assert not [n for n in os.listdir(folder) if not n.startswith("_")]
    writer.commit(done, 0)
    writer.commit([writer.write(records(1, 2))], 0)  # the batch runs again after a stop
    writer.abort([writer.write(records(9))], 1)
    writer.commit([writer.write(records(3))], 1)
    assert shown(f"{folder}/batch=0") == [1, 2] and shown(f"{folder}/batch=1") == [3]


def test_window_service_with_a_stop_and_a_late_partition(spark):
    work = tempfile.mkdtemp()

    def run(ended=False):
        for query in start_fatal_output(spark, f"{work}/topic", f"{work}/out", f"{work}/state", partitions=2, ended=ended):
            query.awaitTermination()
        sent = os.path.isdir(f"{work}/out") and any(n.startswith("batch=") for n in os.listdir(f"{work}/out"))
        rows = spark.read.parquet(f"{work}/out").collect() if sent else []
        start = int(T0.timestamp() * 1000)
        return sorted(((json.loads(r.key)["window_start"] - start) // 1000, json.loads(r.value)["count"]) for r in rows)

    add_file(f"{work}/topic", "a", [(0, 1, 10), (0, 2, 900), (0, 2, 900)])
    assert run() == []
    add_file(f"{work}/topic", "b", [(0, 2, 900), (0, 3, 30), (1, 1, 10), (1, 2, 500)])
    assert run() == [(-120, 2), (-60, 2), (0, 2)]
    add_file(f"{work}/topic", "c", [(1, 3, 560)])
    assert run(ended=True) == [(-120, 2), (-60, 2), (0, 2), (360, 1), (420, 2), (480, 2), (540, 1)]
