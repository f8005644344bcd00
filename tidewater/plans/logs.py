"""Jobs over JSON log records: levels, keys, rejects, typed loading and rollups.

Records are one row per ``(topic, partition, offset)``: each job first filters
and projects to the few columns it needs, then drops dump copies, so the
de-duplicating shuffle moves narrow rows only.  Payloads are parsed with the
strict rules of :mod:`tidewater.functions.payload`.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import payload as P
from tidewater.operators import ordered
from tidewater.operators import windows as W
from tidewater.plans import fatal
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.topics import (RECORD_COLUMNS, distinct_records, distinct_rows, read_topic,
                                      utf8_text, utf8_valid)

ID = ["topic", "partition", "offset"]

_KEY_ROWS = T.StructType([T.StructField("key", T.StringType()),
                          T.StructField("value", T.BinaryType()),
                          T.StructField("timestamp", T.TimestampType()),
                          T.StructField("partition", T.IntegerType()),
                          T.StructField("offset", T.LongType())])


def parsed(records: DataFrame) -> DataFrame:
    """Add ``value_text`` and ``pv`` (VARIANT of a strict single object, else null)."""
    return (records.withColumn("value_text", utf8_text("value"))
                   .withColumn("pv", P.parse_object(F.col("value_text"))))


def level_of(pv: Column | str = "pv") -> Column:
    """The top-level ``log_event`` when it is a JSON string."""
    return P.string_member(pv, "log_event")


# --- levels and keys --------------------------------------------------------

def level_counts(records: DataFrame) -> DataFrame:
    """Records per ``log_event`` string, compared exactly; others dropped."""
    lv = distinct_records(parsed(records).select(*ID, level_of().alias("log_event")))
    return lv.filter("log_event IS NOT NULL").groupBy("log_event").agg(F.count(F.lit(1)).alias("count"))


def count_by_key(records: DataFrame) -> DataFrame:
    """All-time records per record key (UTF-8 text); null keys dropped."""
    keyed = records.filter(F.col("key").isNotNull()).select(*ID, "key")
    return (distinct_rows(keyed).groupBy(utf8_text("key").alias("key"))
            .agg(F.count(F.lit(1)).alias("count")))


def hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys whose share of all records (null keys in the total) reaches ``min_share``."""
    per_key = (distinct_rows(records.select(*ID, "key"))
               .groupBy(utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("records")))
    total = per_key.select(F.sum("records")).scalar()
    return (per_key.filter(F.col("key").isNotNull())
            .withColumn("share", F.col("records") / total)
            .filter(F.col("share") >= F.lit(min_share)))


def level_window_counts(records: DataFrame, grace_s: float = 0.0) -> DataFrame:
    """Closed 3-minute/1-minute window counts per log level string."""
    ev = parsed(records).select("topic", "partition", "offset", "timestamp",
                                level_of().alias("log_event"))
    return fatal.window_counts(ev, grace_s=grace_s, group_cols=("log_event",),
                               keep=F.col("log_event").isNotNull())


def fatal_ratio_minute(records: DataFrame) -> DataFrame:
    """Per minute: leveled records, FATAL records and the FATAL share."""
    lv = distinct_records(parsed(records)
                          .select(*ID, "timestamp", level_of().alias("lv"))).filter("lv IS NOT NULL")
    win = W.assign_windows(lv, 60)
    return (win.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("leveled"),
                 F.count(F.when(F.col("lv") == "FATAL", 1)).alias("fatal"))
            .withColumn("fatal_ratio", F.col("fatal") / F.col("leveled")))


def total_bytes(start: int = 0) -> Column:
    """Sum of ``bytes`` from ``start``; null when it does not fit in 64 bits."""
    exact = F.coalesce(F.sum(F.col("bytes").cast("decimal(38,0)")), F.lit(0))
    return (exact + F.lit(start)).try_cast("long")


def service_level_daily(records: DataFrame) -> DataFrame:
    """Per UTC day, service and level: records and the sum of integer ``bytes``."""
    rows = distinct_records(parsed(records).select(
        *ID, F.to_date("timestamp").alias("day"),
        P.string_member("pv", "svc").alias("svc"), level_of().alias("log_event"),
        P.int64_member("pv", "bytes").alias("bytes"))).filter("svc IS NOT NULL AND log_event IS NOT NULL")
    return (rows.groupBy("day", "svc", "log_event")
            .agg(F.count(F.lit(1)).alias("records"),
                 total_bytes().alias("bytes_total")))


# --- rejects and typed loading ---------------------------------------------

def classify(records: DataFrame) -> DataFrame:
    """Add ``reason`` (empty, malformed, missing_field, bad_type or null) and ``pv``."""
    p = parsed(records)
    reason = P.reject_reason("value_text", "pv")
    lv = P.member("pv", "log_event")
    return p.withColumn("reason", F.coalesce(
        reason, F.when(F.schema_of_variant(lv) != "STRING", F.lit(P.REASON_BAD_TYPE))))


def rejected_payloads(records: DataFrame) -> DataFrame:
    """Rows whose payload cannot be evaluated, with the first reason that applies; also on streams."""
    # A filter on a generated column stays above the parse; on a plain one it would repeat the parse for each use.
    return _rejected(classify(records).select(*ID, F.explode(F.array("reason")).alias("reason"), "value_text"))


def _rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull() & (F.col("reason") != P.REASON_BAD_TYPE))


def payload_rejects(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be evaluated, with the first reason that applies."""
    return _rejected(distinct_records(classify(records).select(*ID, "reason", "value_text")))


def filter_metrics(records: DataFrame) -> DataFrame:
    """One row of tap counts for the FATAL filter: read, FATAL, other and per reject reason."""
    c = classify(records)
    kind = (F.when(F.col("reason").isNull() | (F.col("reason") == P.REASON_BAD_TYPE),
                   F.when(level_of() == "FATAL", "fatal").otherwise("other"))
            .otherwise(F.col("reason")))
    d = distinct_records(c.select(*ID, kind.alias("kind")))
    return d.agg(F.count(F.lit(1)).alias("records"),
                 *[F.count(F.when(F.col("kind") == k, 1)).alias(k)
                   for k in ("fatal", "other", P.REASON_EMPTY, P.REASON_MALFORMED,
                             P.REASON_MISSING_FIELD)])


LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "log_event", "svc", "host",
               "msg", "bytes", "latency_ms", "trace"]


def log_ingest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into the typed log table and the quarantine.

    Valid: a strict object with a string ``log_event``; fields are typed only
    when their JSON type fits (``bytes`` a 64-bit integer, ``latency_ms`` a
    number, the rest strings), else null.  The quarantine keeps the reason and
    the raw value bytes and text.
    """
    c = classify(records)
    valid = distinct_records(c.select(
        "topic", "partition", "offset", "timestamp", "reason", utf8_text("key").alias("key"),
        level_of().alias("log_event"), P.string_member("pv", "svc").alias("svc"),
        P.string_member("pv", "host").alias("host"), P.string_member("pv", "msg").alias("msg"),
        P.int64_member("pv", "bytes").alias("bytes"),
        P.number_member("pv", "latency_ms").alias("latency_ms"),
        P.string_member("pv", "trace").alias("trace")))
    quarantine = distinct_records(c.select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason", "value_text"))
    return (valid.filter(F.col("reason").isNull()).drop("reason"),
            quarantine.filter(F.col("reason").isNotNull()))


def write_log_ingest(valid: DataFrame, quarantine: DataFrame, table_dir: str,
                     quarantine_dir: str, load: str | None = None) -> None:
    """Add one load to the log table and the quarantine, partitioned by load and event date.

    ``load`` names the load, for example after its dump; by default the name
    is derived from the records it holds.  Repeating a load replaces its own
    rows only, so late records never displace what earlier loads wrote for
    the same date.
    """
    valid, quarantine = valid.persist(), quarantine.persist()
    if load is None:
        ids = valid.select(*ID).union(quarantine.select(*ID))
        n, digest = ids.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64(*ID), 24))).first()
        load = f"{n}-{digest or 0:x}"
    for rows, path in ((valid, table_dir), (quarantine, quarantine_dir)):
        (rows.withColumns({"load": F.lit(load), "event_date": F.to_date("timestamp")})
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load", "event_date").parquet(path))
        rows.unpersist()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with validity flags."""
    raw = distinct_rows(records.select(*ID, "key", "value"))
    return raw.select(
        *ID, utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
        utf8_valid("key").alias("key_valid"), utf8_valid("value").alias("value_valid"))


def rekey_by_service(records: DataFrame) -> DataFrame:
    """Re-key each record by its payload's top-level ``svc`` string (else null)."""
    raw = distinct_rows(records.select(*ID, "value", "timestamp"))
    return parsed(raw).select(*ID, P.string_member("pv", "svc").alias("key"), "value", "timestamp")


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Per top-level member name and JSON type: records holding it with that type.

    Payloads are parsed where they are read.  The records with a field and
    type are kept as one bit for each of 64 neighbouring offsets, so a dump's
    copies set the same bit, and tasks hold and shuffle a few rows for every 64
    records, without the payload text.
    """
    spark = records.sparkSession
    p = parsed(records.select(*ID, "value")).select(*ID, "pv", "value_text")
    members = p.lateralJoin(spark.tvf.variant_explode(F.col("pv").outer()))
    rows = members.select("topic", "partition", F.shiftright("offset", 6).alias("stretch"), F.col("key").alias("field"),
                          P.json_type(F.col("value"), F.col("value_text"), F.col("key")).alias("json_type"),
                          F.expr("shiftleft(1L, int(offset & 63))").alias("bit"))
    held = rows.groupBy("topic", "partition", "stretch", "field", "json_type").agg(F.bit_or("bit").alias("bits"))
    # Without an offset there is no bit, and the rows count as one record.
    return held.groupBy("field", "json_type").agg(F.sum(F.coalesce(F.bit_count("bits"), F.lit(1))).alias("records"))


def quarantine_rate_hourly(records: DataFrame) -> DataFrame:
    """Per hour and reject reason: rejected records, all records, and their share.

    A producer that starts sending unusable payloads shows up as a jump in
    one reason's share.  Every hour with records has a row per reason seen
    in it; hours come from the record timestamp (records before 1970 have none).
    """
    c = distinct_records(classify(records).select(*ID, "timestamp", "reason"))
    win = W.assign_windows(c, 3600)
    counted = win.groupBy("window_start", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    records_in_hour = F.sum("rejected").over(Window.partitionBy("window_start"))
    return (counted.withColumn("records", records_in_hour).filter(F.col("reason").isNotNull())
            .select("window_start", "reason", "rejected", "records",
                    (F.col("rejected") / F.col("records")).alias("share")))


# --- record-level selections ------------------------------------------------

def dedup_replays(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once, all columns unchanged."""
    return distinct_rows(records)


def dedup_producer_retries(records: DataFrame) -> DataFrame:
    """Drop producer re-sends: keep the lowest offset of equal (key, value, timestamp).

    One aggregation does both de-duplications (dump copies share every
    column); binary keys and values are compared exactly, nulls equal, and
    the partial aggregate folds repeats before the shuffle.
    """
    g = (records.groupBy("topic", "partition", "key", "value", "timestamp")
         .agg(F.min("offset").alias("offset"), F.min_by("timestampType", "offset").alias("timestampType")))
    return g.select(*RECORD_COLUMNS)


def merge_topics(*topics: DataFrame) -> DataFrame:
    """Union of topics, every record once and unchanged; nothing is matched."""
    merged = topics[0]
    for t in topics[1:]:
        merged = merged.unionByName(t)
    return distinct_rows(merged)


def replay_from_time(records: DataFrame, start: str = "2026-02-05T00:00:00Z") -> DataFrame:
    """Per partition, every record from the first offset whose timestamp reaches ``start``.

    From that offset on, the partition's stream time has reached ``start``.  It
    is computed over ranges of offsets, so no task holds a whole partition.
    """
    clocked = W.with_stream_time(records, dedupe=True, bucket_size=1 << 16)
    return clocked.where(F.col("stream_time") >= F.to_timestamp(F.lit(start))).select(*RECORD_COLUMNS)


def latest_value_per_key(records: DataFrame) -> DataFrame:
    """Latest value per key: each partition's highest offset, then newest timestamp, then partition.

    Two partial aggregates (per key and partition, then per key), so a hot
    key is combined map-side at both levels.
    """
    kv = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .select(utf8_text("key").alias("key"), "value", "timestamp", "partition", "offset")
    return latest_per_key(kv)


def latest_per_key(kv: DataFrame) -> DataFrame:
    """Reduce rows (key, value, timestamp, partition, offset) to the winner per key.

    Idempotent: applying it to its own output unioned with new rows gives the
    table for the combined input, which is what an upsert needs.
    """
    per_part = (kv.groupBy("key", "partition")
                .agg(F.max(F.struct("offset", "timestamp", "value")).alias("_p")))
    win = (per_part.groupBy("key")
           .agg(F.max(F.struct(F.col("_p.timestamp"), F.col("partition"), F.col("_p.offset"),
                               F.col("_p.value"))).alias("_w")))
    return win.select("key", F.col("_w.value").alias("value"),
                      F.col("_w.timestamp").alias("timestamp"),
                      F.col("_w.partition").alias("partition"), F.col("_w.offset").alias("offset"))


def upsert_latest(spark: SparkSession, table: str, records: DataFrame, version: int) -> DataFrame:
    """Merge records into the stored latest-value table and write it as ``version``.

    The stored table keeps one row per (key, partition): the partition's
    highest-offset record, which is what later records are compared with.
    Re-running a version rewrites it from the same inputs, so a rerun or
    restart leaves the same table.  Returns the per-key table.
    """
    from tidewater.streaming.state import VersionedTable
    state = VersionedTable(f"{table}/per_partition", _KEY_ROWS)
    kv = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .select(utf8_text("key").alias("key"), "value", "timestamp", "partition", "offset")
    both = state.read(spark, version).unionByName(kv)
    per_part = (both.groupBy("key", "partition")
                .agg(F.max(F.struct("offset", "timestamp", "value")).alias("_p"))
                .select("key", F.col("_p.value").alias("value"), F.col("_p.timestamp").alias("timestamp"),
                        "partition", F.col("_p.offset").alias("offset")))
    state.write(per_part, version)
    return latest_per_key(state.read(spark, version + 1))


# --- windowed reductions ----------------------------------------------------

def bytes_sum_window(records: DataFrame, size_s: float = 180,
                     grace_s: float = fatal.DEFAULT_RETENTION_S - 180, init: int = 0) -> DataFrame:
    """Fold FATAL ``bytes`` (JSON integers only, others add 0) per tumbling window from ``init``."""
    ev = parsed(records.filter(P.may_hold_word("value", "FATAL"))).select(
        "topic", "partition", "offset", "timestamp", P.is_level("pv").alias("_fatal"),
        P.int64_member("pv", "bytes").alias("bytes"))
    pairs = fatal.counted_windows(ev, grace_s, size_s, size_s, keep=F.col("_fatal")) \
        .filter("counted")
    return (pairs.groupBy("window_start", "window_end")
            .agg(total_bytes(init).alias("total"),
                 F.count(F.lit(1)).alias("records")))


def max_latency_by_key_window(records: DataFrame, size_s: float = 120,
                              reducer: Callable[[str], Column] = F.max) -> DataFrame:
    """Per key and tumbling window, ``latency_ms`` reduced by an aggregate function of the caller's (default: max)."""
    rows = distinct_records(parsed(records.filter(F.col("key").isNotNull()))
                            .select(*ID, "timestamp", utf8_text("key").alias("key"),
                                    P.number_member("pv", "latency_ms").alias("latency_ms"))) \
        .filter("latency_ms IS NOT NULL")
    win = W.assign_windows(rows, size_s)
    return win.groupBy("key", "window_start", "window_end").agg(
        reducer("latency_ms").alias("max_latency_ms"), F.count(F.lit(1)).alias("records"))


def approx_distinct_keys_hourly(records: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct record keys (as bytes) per hour of event time.

    By default the count is exact, by two partial aggregates: (hour, key)
    pairs, then pairs per hour.  The pair table is bounded by hours x keys,
    and an exact count meets any error bound, including for hours with a
    handful of keys where a sketch's relative error is largest.  Pass ``rsd``
    to use a HyperLogLog++ sketch instead (one aggregate, fixed memory per
    hour).  Copies do not change a distinct count, so nothing is de-duplicated.
    """
    keyed = records.filter(F.col("key").isNotNull()).select("key", "timestamp")
    win = W.assign_windows(keyed, 3600)
    if rsd is not None:
        return (win.groupBy("window_start")
                .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")))
    pairs = win.select("window_start", "key").distinct()
    return (pairs.groupBy("window_start")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_keys")))


def approx_latency_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per service and hour: exact n, and approximate p50, p95, p99 of ``latency_ms``."""
    rows = distinct_records(parsed(records).select(
        *ID, "timestamp", P.string_member("pv", "svc").alias("svc"),
        P.number_member("pv", "latency_ms").alias("latency_ms"))) \
        .filter("svc IS NOT NULL AND latency_ms IS NOT NULL")
    win = W.assign_windows(rows, 3600)
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (win.groupBy("svc", "window_start")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("svc", "window_start", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def top_fatal_messages(records: DataFrame, k: int = 5) -> DataFrame:
    """Per service, the ``k`` most frequent FATAL messages (ties by message)."""
    rows = distinct_records(parsed(records.filter(P.may_hold_word("value", "FATAL")))
                            .select(*ID, P.is_level("pv").alias("_fatal"),
                                    P.string_member("pv", "svc").alias("svc"),
                                    P.string_member("pv", "msg").alias("msg"))) \
        .filter("_fatal AND svc IS NOT NULL AND msg IS NOT NULL")
    counts = rows.groupBy("svc", "msg").agg(F.count(F.lit(1)).alias("count"))
    top = ordered.top_k(counts, ["svc"], [F.desc("count"), F.asc("msg")], k, ["msg"])
    return top.select("svc", "rank", "msg", "count")


def fatal_bursts(records: DataFrame, gap_s: float = 300, chunk_s: float = 3600) -> DataFrame:
    """Per key, FATAL records grouped into bursts split by gaps longer than ``gap_s``.

    Sessionizing needs each record's predecessor in time order.  Records are
    cut into (key, time chunk) pieces; the predecessor of a piece's first
    record is the max time of the key's earlier chunks (a scan over the small
    chunk table).  Burst ids are then a running sum of burst starts, done the
    same way, and bursts are a partial aggregate by (key, burst id).
    """
    ev = fatal.fatal_events(records, keep=("key",)).filter(F.col("key").isNotNull()) \
        .withColumn("key", utf8_text("key")) \
        .withColumn("_t", W.event_micros("timestamp")) \
        .withColumn("_chunk", F.coalesce(F.floor(F.col("_t") / F.lit(W.seconds(chunk_s))).cast("long"),
                                         F.lit(0).cast("long")))
    order = ["_t", "topic", "partition", "offset"]
    with_prev = ordered.prefix_scan_max(ev, ["key"], "_chunk", order, "_t", "_prev")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > W.seconds(gap_s)),
                         1).otherwise(0))
    ids = ordered.prefix_scan_sum(starts, ["key"], "_chunk", order, "_start", "_burst")
    return (ids.groupBy("key", "_burst")
            .agg(F.min("timestamp").alias("burst_start"), F.max("timestamp").alias("burst_end"),
                 F.count(F.lit(1)).alias("records"))
            .drop("_burst"))


def fatal_count_anomalies(records: DataFrame, z_threshold: float = 3.0, slot_minutes: int = 60,
                          min_history: int = 60) -> DataFrame:
    """Flag closed FATAL windows whose count departs from the usual count for their time of day.

    The usual count is learned from history only: for a window in a given
    time-of-day slot (default: its hour of day), the mean and standard
    deviation of the closed window counts of that slot *before* it, windows
    without FATAL records counting as zero.  A window is flagged when at
    least ``min_history`` earlier windows exist, the deviation is positive
    and ``|count - mean| >= z_threshold * stddev``.  The per-slot history is
    bounded by the time span, not by the number of records.
    """
    counts = fatal.fatal_window_counts(records)
    bounds = counts.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    # Days first, dealt out to tasks: one record dated decades back would else fill a single row with minutes.
    days = bounds.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day")).repartition("day")
    midnight = F.col("day").cast("timestamp")
    minute = F.explode(F.sequence(midnight, midnight + F.expr("INTERVAL 1439 MINUTES"), F.expr("INTERVAL 60 SECONDS")))
    grid = (days.select("lo", "hi", minute.alias("window_start"))
            .filter("window_start BETWEEN lo AND hi").select("window_start"))
    full = (grid.join(counts, ["window_start"], "left")
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 180 SECONDS")).alias("window_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    minute_of_day = F.hour("window_start") * 60 + F.minute("window_start")
    full = full.withColumn("slot", (minute_of_day / slot_minutes).cast("int"))
    # The two windows before this one share records with it, so they are no history.
    past = Window.partitionBy("slot").orderBy(F.unix_seconds("window_start")) \
        .rangeBetween(Window.unboundedPreceding, -180)
    out = full.select("window_start", "window_end", "count", "slot",
                      F.avg("count").over(past).alias("expected"),
                      F.stddev_pop("count").over(past).alias("stddev"),
                      F.count("count").over(past).alias("history"))
    z = (F.col("count") - F.col("expected")) / F.col("stddev")
    usable = (F.col("history") >= min_history) & (F.col("stddev") > 0)
    return out.select("window_start", "window_end", "count", "slot", "expected", "stddev",
                      "history", F.when(usable, z).alias("z"),
                      F.coalesce(usable & (F.abs(z) >= z_threshold), F.lit(False)).alias("anomaly"))


# --- the same results stated in SQL (DuckDB, over views named after the tables) ---

DEDUP_REPLAYS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM log_records
"""

MERGE_TOPICS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT * FROM log_records UNION ALL SELECT * FROM mirror_records)
"""

DEDUP_PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_records)
SELECT key, value, topic, "partition", min("offset") AS "offset", "timestamp",
       arg_min(timestampType, "offset") AS timestampType
FROM r GROUP BY topic, "partition", key, value, "timestamp"
"""

REPLAY_FROM_2026_02_05_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_records),
s AS (SELECT topic, "partition", min("offset") AS first_offset FROM r
      WHERE "timestamp" >= TIMESTAMPTZ '2026-02-05 00:00:00+00' GROUP BY ALL)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType
FROM r JOIN s USING (topic, "partition") WHERE r."offset" >= s.first_offset
"""


# --- jobs over a tables folder ---------------------------------------------

def _logs(spark: SparkSession, tables_dir: str, name: str = "log_records") -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, name))


def level_counts_job(spark, tables_dir):
    return level_counts(_logs(spark, tables_dir))


def count_by_key_job(spark, tables_dir):
    return count_by_key(_logs(spark, tables_dir))


def hot_keys_job(spark, tables_dir, min_share: float = 0.01):
    return hot_keys(_logs(spark, tables_dir), min_share)


def level_window_counts_job(spark, tables_dir):
    return level_window_counts(_logs(spark, tables_dir))


def fatal_ratio_minute_job(spark, tables_dir):
    return fatal_ratio_minute(_logs(spark, tables_dir))


def service_level_daily_job(spark, tables_dir):
    return service_level_daily(_logs(spark, tables_dir))


def payload_rejects_job(spark, tables_dir):
    return payload_rejects(_logs(spark, tables_dir))


def filter_metrics_job(spark, tables_dir):
    return filter_metrics(_logs(spark, tables_dir))


def log_ingest_job(spark, tables_dir):
    return log_ingest(_logs(spark, tables_dir))[0]


def decode_records_job(spark, tables_dir):
    return decode_records(_logs(spark, tables_dir))


def rekey_by_service_job(spark, tables_dir):
    return rekey_by_service(_logs(spark, tables_dir))


def payload_field_profile_job(spark, tables_dir):
    return payload_field_profile(_logs(spark, tables_dir))


def dedup_replays_job(spark, tables_dir):
    return dedup_replays(_logs(spark, tables_dir))


def dedup_producer_retries_job(spark, tables_dir):
    return dedup_producer_retries(_logs(spark, tables_dir))


def merge_topics_job(spark, tables_dir):
    return merge_topics(_logs(spark, tables_dir), _logs(spark, tables_dir, "mirror_records"))


def replay_from_time_job(spark, tables_dir, start: str = "2026-02-05T00:00:00Z"):
    return replay_from_time(_logs(spark, tables_dir), start)


def latest_value_per_key_job(spark, tables_dir):
    return latest_value_per_key(_logs(spark, tables_dir))


def bytes_sum_window_job(spark, tables_dir):
    return bytes_sum_window(_logs(spark, tables_dir))


def max_latency_by_key_window_job(spark, tables_dir):
    return max_latency_by_key_window(_logs(spark, tables_dir))


def approx_distinct_keys_hourly_job(spark, tables_dir):
    return approx_distinct_keys_hourly(_logs(spark, tables_dir))


def approx_latency_quantiles_job(spark, tables_dir):
    return approx_latency_quantiles(_logs(spark, tables_dir))


def top_fatal_messages_job(spark, tables_dir, k: int = 5):
    return top_fatal_messages(_logs(spark, tables_dir), k)


def fatal_bursts_job(spark, tables_dir, gap_s: float = 300):
    return fatal_bursts(_logs(spark, tables_dir), gap_s)


def quarantine_rate_hourly_job(spark, tables_dir):
    return quarantine_rate_hourly(_logs(spark, tables_dir))


def fatal_count_anomalies_job(spark, tables_dir):
    return fatal_count_anomalies(_logs(spark, tables_dir))
