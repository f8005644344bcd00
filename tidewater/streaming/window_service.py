"""FATAL windows as a running service: closed windows sent once, or open ones updated as they grow.

Two stateful steps, both in Spark's state store.  The first keeps the stream time
of each topic partition and counts its records in windows, so a busy partition sends on a
few rows a batch.  The second adds these up.  A window is closed when every
partition of the topic, also one not seen yet, has passed its end; then its
state goes.  The topic's last row (see :mod:`tidewater.sources.topic_stream`)
releases what the greatest time closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.functions import encoding
from tidewater.operators.windows import event_micros, seconds
from tidewater.plans import fatal, logs
from tidewater.session import apply_required_conf
from tidewater.sources.record_stream import RecordFolder
from tidewater.sources.topic_stream import END_OF_TOPIC, TopicFolder

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NO_WINDOW = -1
SHARES = "topic string, partition int, stream_time long, window_start long, count long"


class PartitionWindows(StatefulProcessor):
    """Counts one partition's records in windows by its own stream time; keeps nothing but that time."""

    def __init__(self, size_s: float, advance_s: float, grace_s: float) -> None:
        self.size, self.advance, self.grace = seconds(size_s), seconds(advance_s), seconds(grace_s)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("stream_time", "time long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        records = pd.concat(list(rows)).sort_values("offset")
        time = records["time"].to_numpy(np.int64)
        known = self.clock.get()
        reached = np.maximum.accumulate(time if known is None else np.maximum(time, known[0]))
        self.clock.update((int(reached[-1]),))
        starts = []
        for back in range(0, self.size, self.advance):
            start = time - time % self.advance - back
            starts.append(start[(start >= 0) & (start + self.size > time) & (start + self.size + self.grace > reached)])
        windows, counts = np.unique(np.concatenate(starts), return_counts=True)
        topic, partition = key
        yield pd.DataFrame({
            "topic": topic, "partition": partition, "stream_time": int(reached[-1]),
            "window_start": np.append(windows, NO_WINDOW), "count": np.append(counts, 0)})


class TopicWindows(StatefulProcessor):
    """Adds up the partitions' counts, and drops each window when no record can count in it any more.

    Sends a window then, or with ``updates`` its new count whenever it has grown.
    """

    def __init__(self, partitions: int, size_s: float, grace_s: float, updates: bool) -> None:
        self.partitions, self.open_for, self.updates = partitions, seconds(size_s) + seconds(grace_s), updates

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clocks = handle.getMapState("stream_times", "topic string, partition int", "time long")
        self.windows = handle.getMapState("windows", "start long", "count long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        shares = pd.concat(list(rows))
        ended = bool((shares["partition"] == END_OF_TOPIC).any())
        shares = shares[shares["partition"] != END_OF_TOPIC]
        for (topic, partition), time in shares.groupby(["topic", "partition"])["stream_time"].max().items():
            self.clocks.updateValue((topic, int(partition)), (int(time),))
        grown, closed = [], []
        for start, count in shares[shares["window_start"] != NO_WINDOW].groupby("window_start")["count"].sum().items():
            held = self.windows.getValue((int(start),))
            grown.append((int(start), int(count) + (held[0] if held else 0)))
            self.windows.updateValue(grown[-1][:1], grown[-1][1:])
        times = [time for time, in self.clocks.values()]
        if times and (ended or len(times) >= self.partitions):
            passed = max(times) if ended else min(times)
            closed = [(start, count) for (start,), (count,) in self.windows.iterator() if start + self.open_for <= passed]
            for start, _ in closed:
                self.windows.removeKey((start,))
        yield pd.DataFrame(grown if self.updates else closed, columns=["window_start", "count"], dtype=np.int64)


def window_stream(events: DataFrame, partitions: int, size_s: float = fatal.SIZE_S, advance_s: float = fatal.ADVANCE_S,
                  grace_s: float = 0, updates: bool = False) -> DataFrame:
    """(window_start, window_end, count) of each closed window, once, from a stream of records that count.

    With ``updates``, the new count of each window that has grown in a batch,
    open ones included.  ``events`` has topic, partition, offset and timestamp;
    ``partitions`` is the number of partitions of all topics in it.
    """
    times = events.select("topic", "partition", "offset", event_micros("timestamp").alias("time"))
    shares = times.groupBy("topic", "partition").transformWithStateInPandas(
        PartitionWindows(size_s, advance_s, grace_s), SHARES, "append", "none")
    windows = shares.withColumn("key", F.lit(fatal.OUTPUT_KEY)).groupBy("key").transformWithStateInPandas(
        TopicWindows(partitions, size_s, grace_s, updates), "window_start long, count long", "append", "none")
    return windows.select(F.timestamp_micros("window_start").alias("window_start"),
                          F.timestamp_micros(F.col("window_start") + seconds(size_s)).alias("window_end"), "count")


def fatal_events(records: DataFrame) -> DataFrame:
    """FATAL records of a topic stream, and its last row."""
    return records.where((F.col("partition") == END_OF_TOPIC) | fatal.fatal_flag("value"))


def output_records(records: DataFrame, partitions: int) -> DataFrame:
    """The topic's closed FATAL windows as key and value bytes."""
    return window_stream(fatal_events(records), partitions).select(
        encoding.utf8_bytes(encoding.window_key_json("window_start", "window_end", F.lit(fatal.OUTPUT_KEY))).alias("key"),
        encoding.utf8_bytes(encoding.count_json("count")).alias("value"))


def output_updates(records: DataFrame, partitions: int) -> DataFrame:
    """Bounds, key text and new count of each FATAL window that has grown; late records count for a day."""
    grace_s = fatal.DEFAULT_RETENTION_S - fatal.SIZE_S
    return window_stream(fatal_events(records), partitions, grace_s=grace_s, updates=True).select(
        "window_start", "window_end",
        encoding.windowed_key_text(F.lit(fatal.OUTPUT_KEY), "window_start", "window_end").alias("key"), "count")


def read_topic_folder(spark: SparkSession, path: str, ended: bool = False) -> DataFrame:
    """A growing topic folder as a stream that resumes at saved offsets."""
    spark.dataSource.register(TopicFolder)
    return spark.readStream.format("topic_folder").option("ended", str(ended).lower()).load(path)


def start_fatal_output(spark: SparkSession, topic: str, out: str, checkpoint: str, partitions: int,
                       rejects: str | None = None, ended: bool = False, updates: bool = False,
                       processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the service; without ``processing_time`` it stops after what is there now.

    Closed windows, or with ``updates`` the counts of growing ones, go to the
    folder ``out`` and, with ``rejects``, unusable payloads and the reason to
    another.  Start it again with the same ``checkpoint`` to go on.
    """
    apply_required_conf(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.dataSource.register(RecordFolder)
    when = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    records = read_topic_folder(spark, topic, ended)
    windows = (output_updates if updates else output_records)(records, partitions)
    queries = [windows.writeStream.format("record_folder").trigger(**when)
               .option("checkpointLocation", f"{checkpoint}/windows").start(out)]
    if rejects:
        bad = logs.rejected_payloads(records.where(F.col("partition") != END_OF_TOPIC))
        queries.append(bad.writeStream.format("parquet").trigger(**when)
                       .option("checkpointLocation", f"{checkpoint}/rejects").start(rejects))
    return queries
