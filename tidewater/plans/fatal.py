"""FATAL log windows: the flagship job and its variants.

A record is FATAL when its payload is one strict JSON object whose top-level
``log_event`` (the last if repeated) is exactly the string ``"FATAL"``.  FATAL
records are counted in epoch-aligned hopping windows (3 minutes, advancing by
1 minute).  Lateness is judged per topic partition: a record counts in a
window unless ``end + grace <= stream time``, the greatest FATAL event time of
its partition up to its offset.  A window is *closed* once ``end + grace`` is
at or below the greatest FATAL event time of the whole input, and only closed
windows are final.

Plan shape (batch): scan (only the columns used) -> cheap substring
pre-filter -> strict parse -> narrow projection -> one shuffle by (partition,
offset bucket) that both drops dump copies and feeds the stream-time scan ->
window expansion -> partial count -> shuffle by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import encoding, payload
from tidewater.operators import ordered
from tidewater.operators import windows as W
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.topics import distinct_rows, read_topic, utf8_text

SIZE_S = 180
ADVANCE_S = 60
DEFAULT_RETENTION_S = 86_400  # a windowed store keeps one day by default
OUTPUT_KEY = "value"          # the constant key every FATAL record is grouped under


def fatal_flag(raw_value: Column | str = "value", level: str = "FATAL") -> Column:
    """Exact FATAL test on raw value bytes, with the substring pre-filter first."""
    pv = payload.parse_object(utf8_text(raw_value))
    return payload.may_hold_word(raw_value, level) & payload.is_level(pv, level)


def fatal_records(records: DataFrame, level: str = "FATAL") -> DataFrame:
    """The FATAL records, all columns unchanged, each ``(topic, partition, offset)`` once."""
    return distinct_rows(records.filter(fatal_flag("value", level)))


def fatal_events(records: DataFrame, keep: tuple[str, ...] = (), level: str = "FATAL",
                 dedupe: bool = True) -> DataFrame:
    """Narrow FATAL rows: topic, partition, offset, timestamp (+ ``keep``).

    With ``dedupe=False`` dump copies are left for a later step that
    shuffles by partition anyway (see :func:`counted_windows`).
    """
    cols = ["topic", "partition", "offset", "timestamp", *keep]
    rows = records.filter(fatal_flag("value", level)).select(*cols)
    return distinct_rows(rows) if dedupe else rows


def counted_windows(events: DataFrame, grace_s: float, size_s: float = SIZE_S,
                    advance_s: float = ADVANCE_S, bucket_size: int = W.DEFAULT_BUCKET,
                    partition_cols: tuple[str, ...] = ("topic", "partition"),
                    dedupe: bool = True, keep: Column | None = None,
                    horizon: str | None = None) -> DataFrame:
    """(event, window) pairs with ``stream_time`` and a ``counted`` flag.

    ``events`` may still hold dump copies; they are dropped in the stream-time
    shuffle (``dedupe``), so the events cross the network once.  ``keep``
    picks the events that count and advance stream time (see
    :func:`tidewater.operators.windows.with_stream_time`).
    """
    st = W.with_stream_time(events, partition_cols=partition_cols, bucket_size=bucket_size,
                            dedupe=dedupe, keep=keep, horizon=horizon)
    win = W.assign_windows(st, size_s, advance_s)
    return win.withColumn("counted", W.counted("window_end", "stream_time", grace_s))


def window_counts(events: DataFrame, grace_s: float = 0.0, size_s: float = SIZE_S,
                  advance_s: float = ADVANCE_S, group_cols: tuple[str, ...] = (),
                  closed_only: bool = True, bucket_size: int = W.DEFAULT_BUCKET,
                  partition_cols: tuple[str, ...] = ("topic", "partition"),
                  keep: Column | None = None) -> DataFrame:
    """Final count per (group, window) of counted events.

    Records are first counted in panes, so none is repeated for each window it lies in.
    ``closed_only`` keeps windows with ``end + grace <= max event time``.  The
    greatest event time comes with every row from the stream-time bucket
    table, so the input is read once and no row of it passes through one task.
    """
    timed = W.with_stream_time(events, partition_cols=partition_cols, bucket_size=bucket_size,
                               dedupe=True, keep=keep, horizon="_horizon")
    counts = W.count_in_windows(timed, size_s, advance_s, grace_s, group_cols, carry="_horizon")
    if closed_only:
        counts = counts.filter(W.closed("window_end", F.col("_horizon"), grace_s))
    return counts.select(*group_cols, "window_start", "window_end", "count")


# --- jobs over DataFrames -------------------------------------------------

def fatal_window_counts(records: DataFrame, grace_s: float = 0.0,
                        bucket_size: int = W.DEFAULT_BUCKET) -> DataFrame:
    """Count FATAL records per 3-minute window advancing by 1 minute; closed windows only."""
    return window_counts(fatal_events(records, dedupe=False), grace_s=grace_s,
                         bucket_size=bucket_size)


def fatal_alert_windows(records: DataFrame, threshold: int = 20) -> DataFrame:
    """Closed FATAL windows whose count reaches ``threshold``."""
    return fatal_window_counts(records).filter(F.col("count") >= threshold)


def fatal_window_output_records(records: DataFrame) -> DataFrame:
    """Closed FATAL windows as output records: JSON key text and ``{"count":N}`` value."""
    counts = fatal_window_counts(records)
    return counts.select(
        encoding.window_key_json("window_start", "window_end", F.lit(OUTPUT_KEY)).alias("key"),
        encoding.count_json("count").alias("value"))


def fatal_window_updates(records: DataFrame,
                         grace_s: float = DEFAULT_RETENTION_S - SIZE_S) -> DataFrame:
    """Every update of the windowed FATAL count, one per counted (record, window).

    Updates are ordered by (partition, offset); ``count`` is the window's
    running count at that update.  Open windows are included.
    """
    pairs = counted_windows(fatal_events(records, dedupe=False), grace_s).filter("counted")
    upd = ordered.running_count(pairs, ["window_start"], ["topic", "partition", "offset"])
    return upd.select(
        "partition", "offset", "window_start", "window_end",
        encoding.windowed_key_text(F.lit(OUTPUT_KEY), "window_start", "window_end").alias("key"),
        "count")


def late_record_windows(records: DataFrame, grace_s: float = 0.0) -> DataFrame:
    """Each FATAL record per window containing it, flagged ``late`` under the grace."""
    pairs = counted_windows(fatal_events(records, dedupe=False), grace_s)
    return pairs.select("partition", "offset", "window_start", "window_end",
                        (~F.col("counted")).alias("late"))


def fatal_total(records: DataFrame) -> DataFrame:
    """Global FATAL count under the constant key; no row when there is none."""
    ev = fatal_events(records)
    return ev.groupBy(F.lit(OUTPUT_KEY).alias("key")).agg(F.count(F.lit(1)).alias("count"))


def fatal_counts_by_key_window(records: DataFrame, grace_s: float = 0.0) -> DataFrame:
    """Closed FATAL window counts per record key (null keys dropped).

    Stream time spans every FATAL record of a partition, keyed or not, and
    the closing horizon is the greatest FATAL time of the whole input, so
    null keys are counted like any other group and only dropped at the end.
    """
    ev = records.filter(fatal_flag("value")).select(
        "topic", "partition", "offset", "timestamp", utf8_text("key").alias("key"))
    counts = window_counts(ev, grace_s=grace_s, group_cols=("key",))
    return counts.filter(F.col("key").isNotNull())


def merged_fatal_window_counts(*topics: DataFrame) -> DataFrame:
    """The flagship count over several topics merged; stream time per (topic, partition)."""
    merged = topics[0]
    for t in topics[1:]:
        merged = merged.unionByName(t)
    return fatal_window_counts(merged)


# --- jobs over a tables folder ---------------------------------------------

def _logs(spark: SparkSession, tables_dir: str, name: str = "log_records") -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, name))


def fatal_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_window_counts(_logs(spark, tables_dir))


def fatal_window_output_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_window_output_records(_logs(spark, tables_dir))


def fatal_window_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_window_updates(_logs(spark, tables_dir))


def grace_window_counts_job(spark: SparkSession, tables_dir: str, grace_s: float = 600) -> DataFrame:
    return fatal_window_counts(_logs(spark, tables_dir), grace_s=grace_s)


def fatal_alert_windows_job(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    return fatal_alert_windows(_logs(spark, tables_dir), threshold)


def late_record_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_record_windows(_logs(spark, tables_dir))


def fatal_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_total(_logs(spark, tables_dir))


def fatal_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_records(_logs(spark, tables_dir))


def fatal_counts_by_key_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fatal_counts_by_key_window(_logs(spark, tables_dir))


def merged_fatal_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_fatal_window_counts(_logs(spark, tables_dir),
                                      _logs(spark, tables_dir, "mirror_records"))
