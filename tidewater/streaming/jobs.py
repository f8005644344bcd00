"""Continuous jobs over topic streams.

Each job is a ``foreachBatch`` handler plus the small state it carries from
batch to batch.  Why not Spark's built-in streaming state alone:

- Lateness here is judged per topic partition (each partition's own stream
  time), while a Spark watermark is one global clock that silently drops
  rows behind it.
- Dump copies must be dropped exactly.  Each partition arrives in offset
  order, so remembering the highest offset per partition is enough; Spark's
  streaming ``dropDuplicates`` would instead keep one state row per record.

State is a handful of rows per partition plus the job's own open results
(open windows, running counts), versioned per batch in shared storage; see
:mod:`tidewater.streaming.state` for the exactly-once rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.text import explode_tokens
from tidewater.operators import windows as W
from tidewater.plans import concat, fatal, logs, words
from tidewater.session import apply_required_conf
from tidewater.sources.topics import RECORD_SCHEMA, distinct_records, utf8_text
from tidewater.streaming.state import VersionedTable, batch_written, read_output, write_batch_output

FINAL_BATCH = 999_999_999_999  # batch id of the end-of-input flush


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic dump folder as a stream: every new Parquet file is new input."""
    apply_required_conf(spark)
    r = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      starting_offsets: str = "earliest") -> DataFrame:
    """Topics from a Kafka cluster as a stream, in the same record schema.

    A new consumer starts at the earliest offset, as a fresh stream
    application does; several topics are read as one stream.  Needs the
    Spark Kafka connector on the classpath.
    """
    apply_required_conf(spark)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*[f.name for f in RECORD_SCHEMA.fields]))


def start(stream: DataFrame, job, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Run ``job.process`` on every micro-batch, with progress saved at ``checkpoint``."""
    w = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


_PARTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("max_offset", T.LongType()), T.StructField("stream_time", T.TimestampType())])


def _new_records(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows past each partition's highest offset already processed (dump copies dropped)."""
    seen = parts.select("topic", "partition", "max_offset")
    return (distinct_records(rows).join(seen, ["topic", "partition"], "left")
            .filter(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset")))
            .drop("max_offset"))


def _advance(parts: DataFrame, rows: DataFrame, ts: str | None = "timestamp") -> DataFrame:
    """New per-partition state: highest offset and greatest event time so far."""
    inc = rows.groupBy("topic", "partition").agg(
        F.max("offset").alias("max_offset"),
        (F.max(ts) if ts else F.lit(None).cast("timestamp")).alias("stream_time"))
    return (parts.unionByName(inc).groupBy("topic", "partition")
            .agg(F.max("max_offset").alias("max_offset"), F.max("stream_time").alias("stream_time")))


def _with_prior_stream_time(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Stream time of each row: running max within the batch, after the partition's past."""
    st = W.with_stream_time(rows)
    prior = parts.select("topic", "partition", F.col("stream_time").alias("_st0"))
    return (st.join(prior, ["topic", "partition"], "left")
              .withColumn("stream_time", F.greatest("stream_time", "_st0")).drop("_st0"))


def _passed_by_all(parts: DataFrame, expected: int | None):
    """The time that all expected partitions have reached; null while one may still start before it."""
    if expected is None:
        return F.lit(None).cast("timestamp")
    return parts.select(F.when(F.count(F.lit(1)) >= expected, F.min("stream_time"))).scalar()


class AppendRecords:
    """Append selected records once each: FATAL forwarding and topic merging."""

    def __init__(self, out_dir: str, state_dir: str, select=None):
        self.out_dir, self.select = out_dir, select or (lambda df: df)
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self.parts.read(spark, batch_id)
        new = _new_records(self.select(batch), parts).persist()
        write_batch_output(new, self.out_dir, batch_id)
        self.parts.write(_advance(parts, new, ts=None), batch_id)
        new.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.out_dir, RECORD_SCHEMA).drop("batch_id")


def fatal_records_stream(out_dir: str, state_dir: str) -> AppendRecords:
    return AppendRecords(out_dir, state_dir, lambda df: df.filter(fatal.fatal_flag("value")))


class RunningText:
    """The text of each topic partition, all its values in order, in numbered pieces of ``size`` code points.

    Every batch appends the pieces that are new or have grown; a full piece
    never changes.  The last piece of each partition is all that is carried on:
    it goes before the new values as if it were one of them.  FATAL records
    also go to a side output as they pass.
    """

    _PIECES = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("piece", T.LongType()), T.StructField("value", T.StringType())])

    def __init__(self, out_dir: str, fatal_dir: str, state_dir: str, size: int = 65_536):
        self.out_dir, self.size = out_dir, size
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)
        self.last = VersionedTable(f"{state_dir}/last", self._PIECES)
        self.fatal = fatal_records_stream(fatal_dir, f"{state_dir}/fatal")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts, last = self.parts.read(spark, batch_id), self.last.read(spark, batch_id)
        new = _new_records(batch.filter(F.col("value").isNotNull())
                           .select("topic", "partition", "offset", "value"), parts).persist()
        carried = last.select("topic", "partition", F.lit(-1).cast("long").alias("offset"), F.col("value").alias("text"))
        values = new.select("topic", "partition", "offset", utf8_text("value").alias("text")).unionByName(carried)
        place = F.concat_ws(":", F.col("partition").cast("string"), "topic")
        texts = concat.cut_pieces(values.select(place.alias("key"), "partition", "offset", "text"), self.size)
        before = last.select(place.alias("key"), F.col("piece").alias("first"), F.length("value").alias("held"))
        pieces = texts.join(before, "key", "left").select(
            F.substring_index("key", ":", 1).cast("int").alias("partition"), F.expr("substring(key, instr(key, ':') + 1)").alias("topic"),
            (F.col("piece") + F.coalesce("first", F.lit(0))).alias("piece"), "value",
            ((F.col("piece") > 0) | F.col("held").isNull() | (F.length("value") > F.col("held"))).alias("grown")).persist()
        write_batch_output(pieces.filter("grown").select(self._PIECES.names), self.out_dir, batch_id)
        self.last.write(pieces.groupBy("topic", "partition").agg(
            F.max("piece").alias("piece"), F.max_by("value", "piece").alias("value")), batch_id)
        self.parts.write(_advance(parts, new, ts=None), batch_id)
        for d in (pieces, new):
            d.unpersist()
        self.fatal.process(batch, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """The latest state of every piece."""
        return (read_output(spark, self.out_dir, self._PIECES).groupBy("topic", "partition", "piece")
                .agg(F.max_by("value", "batch_id").alias("value")))


def merge_topics_stream(out_dir: str, state_dir: str) -> AppendRecords:
    return AppendRecords(out_dir, state_dir)


class FatalWindows:
    """Windowed counts, continuously: each closed window appended once, never revised.

    By default the flagship FATAL count; ``events`` and ``group_cols`` make it
    count other records per group (see :func:`level_windows_stream`).

    A FATAL record counts in a window unless ``end + grace <= stream time``
    of its partition.  A window is final once the stream time of every partition
    has passed ``end + grace``: then no record can still count in it, so it
    is emitted and its state dropped.  At the end of the input,
    :meth:`finish` emits the windows that are closed by the greatest FATAL
    time seen, as the batch job does.
    """

    def __init__(self, out_dir: str, state_dir: str, grace_s: float = 0.0,
                 threshold: int | None = None, rejects_dir: str | None = None,
                 events=None, group_cols: tuple[str, ...] = (), expected_partitions: int | None = None):
        """``events(batch)`` picks the counted records as (topic, partition,
        offset, timestamp, *group_cols); the default picks FATAL records.
        Group columns are text (for example the log level).
        ``expected_partitions`` is the number of partitions of the topics:
        windows wait until that many have delivered counted records, so one
        that starts late still counts.  Where it is unknown they wait for
        :meth:`finish`."""
        self.expected_partitions = expected_partitions
        self.out_dir, self.grace_s, self.threshold = out_dir, grace_s, threshold
        self.rejects_dir = rejects_dir
        self.events = events or (lambda b: b.filter(fatal.fatal_flag("value")).select(
            "topic", "partition", "offset", "timestamp"))
        self.group_cols = list(group_cols)
        self._open_schema = T.StructType(
            [T.StructField(g, T.StringType()) for g in self.group_cols]
            + [T.StructField("window_start", T.TimestampType()),
               T.StructField("window_end", T.TimestampType()),
               T.StructField("count", T.LongType())])
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)
        self.open = VersionedTable(f"{state_dir}/open", self._open_schema)
        self.read_parts = VersionedTable(f"{state_dir}/read_parts", _PARTS)

    def _emit(self, ready: DataFrame) -> DataFrame:
        out = ready.select(*self.group_cols, "window_start", "window_end", "count")
        return out.filter(F.col("count") >= self.threshold) if self.threshold else out

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_written(spark, self.out_dir, FINAL_BATCH):
            raise RuntimeError("finish() has closed the windows of this output; start a new one")
        parts, opened = self.parts.read(spark, batch_id), self.open.read(spark, batch_id)
        ev = _new_records(self.events(batch), parts).persist()
        st = _with_prior_stream_time(ev, parts)
        pairs = W.assign_windows(st, fatal.SIZE_S, fatal.ADVANCE_S) \
            .filter(W.counted("window_end", "stream_time", self.grace_s))
        key = [*self.group_cols, "window_start", "window_end"]
        inc = pairs.groupBy(*key).agg(F.count(F.lit(1)).alias("count"))
        new_parts = _advance(parts, ev).persist()
        low = _passed_by_all(new_parts, self.expected_partitions)
        merged = (opened.unionByName(inc).groupBy(*key)
                  .agg(F.sum("count").cast("long").alias("count"))
                  .withColumn("_done", F.coalesce(W.closed("window_end", low, self.grace_s), F.lit(False)))).persist()
        write_batch_output(self._emit(merged.filter("_done")), self.out_dir, batch_id)
        self.open.write(merged.filter(~F.col("_done")), batch_id)
        self.parts.write(new_parts, batch_id)
        for d in (merged, new_parts, ev):
            d.unpersist()
        if self.rejects_dir:
            self._set_aside(batch, batch_id)

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        """Side output: records whose payload cannot be evaluated, with the reason."""
        spark = batch.sparkSession
        seen = self.read_parts.read(spark, batch_id)
        new = _new_records(batch, seen).persist()
        write_batch_output(logs.payload_rejects(new), self.rejects_dir, batch_id)
        self.read_parts.write(_advance(seen, new, ts=None), batch_id)
        new.unpersist()

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("topic", T.StringType()),
                               T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()),
                               T.StructField("reason", T.StringType()),
                               T.StructField("value_text", T.StringType())])
        return read_output(spark, self.rejects_dir, schema).drop("batch_id")

    def finish(self, spark: SparkSession) -> None:
        """End of input: emit open windows closed by the greatest FATAL time seen."""
        parts, opened = self.parts.latest(spark), self.open.latest(spark)
        horizon = parts.select(F.max("stream_time")).scalar()
        write_batch_output(self._emit(opened.filter(W.closed("window_end", horizon, self.grace_s))),
                           self.out_dir, FINAL_BATCH)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.out_dir, self._open_schema).drop("batch_id")


def level_windows_stream(out_dir: str, state_dir: str, grace_s: float = 0.0,
                         expected_partitions: int | None = None) -> FatalWindows:
    """Closed 3-minute/1-minute windows per log level, each emitted once.

    Records with a string ``log_event`` count and advance stream time; the
    level is the group.
    """
    def leveled(batch: DataFrame) -> DataFrame:
        return (logs.parsed(batch)
                .select("topic", "partition", "offset", "timestamp",
                        logs.level_of().alias("log_event"))
                .filter(F.col("log_event").isNotNull()))
    return FatalWindows(out_dir, state_dir, grace_s=grace_s, events=leveled,
                        group_cols=("log_event",), expected_partitions=expected_partitions)


class WordCounts:
    """All-time word counts; each batch appends the updated count of every word it touched."""

    _COUNTS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("count", T.LongType())])

    def __init__(self, out_dir: str, state_dir: str):
        self.out_dir = out_dir
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)
        self.counts = VersionedTable(f"{state_dir}/counts", self._COUNTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts, counts = self.parts.read(spark, batch_id), self.counts.read(spark, batch_id)
        lines = _new_records(batch.filter(F.col("value").isNotNull())
                             .select("topic", "partition", "offset", "value"), parts).persist()
        toks = explode_tokens(lines.withColumn("text", utf8_text("value")).drop("value"), "text")
        inc = toks.groupBy("word").agg(F.count(F.lit(1)).alias("_inc"))
        updated = (inc.join(counts, ["word"], "left")
                   .select("word", (F.coalesce("count", F.lit(0)) + F.col("_inc")).alias("count")))
        write_batch_output(updated, self.out_dir, batch_id)
        kept = counts.join(inc.select("word"), ["word"], "left_anti")
        self.counts.write(kept.unionByName(updated), batch_id)
        self.parts.write(_advance(parts, lines, ts=None), batch_id)
        lines.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        out = read_output(spark, self.out_dir, self._COUNTS)
        return out.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


class TumblingWordCounts:
    """65-second word counts, updated every batch, late tokens kept for a day less the size.

    A (word, window) leaves the state once the stream time of every partition
    has passed its end plus the grace: no token can count in it any more.
    Without ``expected_partitions``, the number of partitions of the topic, one
    may always still start, and all windows stay.
    """

    _COUNTS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("window_start", T.TimestampType()),
                            T.StructField("window_end", T.TimestampType()),
                            T.StructField("count", T.LongType())])

    def __init__(self, out_dir: str, state_dir: str, size_s: float = words.SIZE_S,
                 grace_s: float = words.GRACE_S, expected_partitions: int | None = None):
        self.expected_partitions = expected_partitions
        self.out_dir, self.size_s, self.grace_s = out_dir, size_s, grace_s
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)
        self.counts = VersionedTable(f"{state_dir}/counts", self._COUNTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts, counts = self.parts.read(spark, batch_id), self.counts.read(spark, batch_id)
        lines = _new_records(batch.filter(F.col("value").isNotNull())
                             .select("topic", "partition", "offset", "timestamp", "value"), parts)
        toks = explode_tokens(lines.withColumn("text", utf8_text("value")).drop("value"), "text") \
            .persist()
        yielding = toks.select("topic", "partition", "offset", "timestamp").dropDuplicates(
            ["topic", "partition", "offset"])
        st = _with_prior_stream_time(yielding, parts).select("topic", "partition", "offset",
                                                             "stream_time")
        win = W.assign_windows(toks, self.size_s).join(st, ["topic", "partition", "offset"]) \
            .filter(W.counted("window_end", "stream_time", self.grace_s))
        key = ["word", "window_start", "window_end"]
        inc = win.groupBy(*key).agg(F.count(F.lit(1)).alias("_inc"))
        updated = (inc.join(counts, key, "left")
                   .select(*key, (F.coalesce("count", F.lit(0)) + F.col("_inc")).alias("count")))
        write_batch_output(updated, self.out_dir, batch_id)
        new_parts = _advance(parts, yielding)
        low = _passed_by_all(new_parts, self.expected_partitions)
        state = counts.join(inc.select(*key), key, "left_anti").unionByName(updated)
        self.counts.write(state.filter(~F.coalesce(W.closed("window_end", low, self.grace_s), F.lit(False))), batch_id)
        self.parts.write(new_parts, batch_id)
        toks.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        out = read_output(spark, self.out_dir, self._COUNTS)
        return out.groupBy("word", "window_start", "window_end") \
            .agg(F.max_by("count", "batch_id").alias("count"))


class LatestValues:
    """Upsert the latest value per key into a stored table, batch by batch.

    The winner per key depends on each partition's highest-offset record, so
    the state keeps one row per (key, partition); the stored table is its
    reduction per key, rewritten each batch as a new version.
    """

    _ROWS = T.StructType([T.StructField("key", T.StringType()),
                          T.StructField("value", T.BinaryType()),
                          T.StructField("timestamp", T.TimestampType()),
                          T.StructField("partition", T.IntegerType()),
                          T.StructField("offset", T.LongType())])

    def __init__(self, table_dir: str, state_dir: str):
        self.per_partition = VersionedTable(f"{state_dir}/per_partition", self._ROWS)
        self.table = VersionedTable(table_dir, self._ROWS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self.per_partition.read(spark, batch_id)
        kv = batch.filter(F.col("key").isNotNull() & F.col("value").isNotNull()) \
            .select(utf8_text("key").alias("key"), "value", "timestamp", "partition", "offset")
        both = prev.unionByName(kv)
        per_part = (both.groupBy("key", "partition")
                    .agg(F.max(F.struct("offset", "timestamp", "value")).alias("_p"))
                    .select("key", F.col("_p.value").alias("value"),
                            F.col("_p.timestamp").alias("timestamp"), "partition",
                            F.col("_p.offset").alias("offset")))
        self.per_partition.write(per_part, batch_id)
        self.table.write(logs.latest_per_key(self.per_partition.read(spark, batch_id + 1)),
                         batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.latest(spark)


class LogIngest:
    """Append typed log rows (partitioned by event date) and quarantined records."""

    def __init__(self, table_dir: str, quarantine_dir: str, state_dir: str):
        self.table_dir, self.quarantine_dir = table_dir, quarantine_dir
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self.parts.read(spark, batch_id)
        new = _new_records(batch, parts).persist()
        valid, quarantine = logs.log_ingest(new)
        write_batch_output(valid.withColumn("event_date", F.to_date("timestamp")),
                           self.table_dir, batch_id, ["event_date"])
        write_batch_output(quarantine.withColumn("event_date", F.to_date("timestamp")),
                           self.quarantine_dir, batch_id, ["event_date"])
        self.parts.write(_advance(parts, new, ts=None), batch_id)
        new.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        cols = logs.LOG_COLUMNS
        return spark.read.option("basePath", self.table_dir).parquet(self.table_dir).select(*cols)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", self.quarantine_dir).parquet(self.quarantine_dir)


class RecordDelivery:
    """Hand every merged record, once, to a user-supplied action.

    ``action(row)`` runs on the executors, one call per record, in each
    partition's offset order within a batch (``foreachPartition``): printing,
    or a call to an external system.  The job also appends a delivery log
    (topic, partition, offset, batch) so deliveries can be audited; after a
    failure a batch is replayed, so the action must tolerate a repeat of the
    last batch (at-least-once towards external systems).
    """

    _LOG = T.StructType([T.StructField("topic", T.StringType()),
                         T.StructField("partition", T.IntegerType()),
                         T.StructField("offset", T.LongType())])

    def __init__(self, log_dir: str, state_dir: str, action):
        self.log_dir, self.action = log_dir, action
        self.parts = VersionedTable(f"{state_dir}/parts", _PARTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self.parts.read(spark, batch_id)
        new = _new_records(batch, parts).persist()
        action = self.action

        def deliver(rows):
            for r in rows:
                action(r)

        (new.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
         .foreachPartition(deliver))
        write_batch_output(new.select("topic", "partition", "offset"), self.log_dir, batch_id)
        self.parts.write(_advance(parts, new, ts=None), batch_id)
        new.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.log_dir, self._LOG)
