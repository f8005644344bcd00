"""Topic health and consumer-position jobs: offsets, gaps, ordering, lag, resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators import windows as W
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.offsets import last_commits, read_offsets
from tidewater.sources.topics import distinct_records, distinct_rows, read_topic, utf8_text

TOPIC_TABLES = ("log_records", "mirror_records", "text_lines")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def partition_offset_report(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, records, offset range, missing offsets, repeated rows.

    Two partial aggregates: rows per offset, then per partition.
    """
    per_offset = (_union([t.select("topic", "partition", "offset") for t in topics])
                  .groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n")))
    r = per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return r.select("topic", "partition", "rows", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    (F.col("rows") - F.col("records")).alias("repeated_rows"))


def out_of_order_report(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): records behind an earlier record's timestamp, and by how much."""
    recs = _union([t.select("topic", "partition", "offset", "timestamp", "timestampType")
                   for t in topics])
    st = W.with_stream_time(recs, dedupe=True)
    behind = W.event_micros("stream_time") - W.event_micros("timestamp")
    return (st.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(behind > 0, 1)).alias("out_of_order"),
                 F.coalesce(F.max(F.when(behind > 0, F.floor(behind / 1000))), F.lit(0))
                 .cast("long").alias("max_lateness_ms"),
                 F.count(F.when(F.col("timestampType") == -1, 1)).alias("no_timestamp")))


def key_partition_spread(*topics: DataFrame) -> DataFrame:
    """Keys (as bytes) found in two or more partitions of a topic, with record counts."""
    keyed = distinct_rows(_union([t.filter(F.col("key").isNotNull())
                                  .select("topic", "partition", "offset", "key") for t in topics]))
    per_part = keyed.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_part.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("partitions"),
                                                   F.sum("_n").alias("records"))
    return (per_key.filter(F.col("partitions") >= 2)
            .select("topic", utf8_text("key").alias("key"), "partitions", "records"))


def consumer_lag(commits: DataFrame, *topics: DataFrame) -> DataFrame:
    """Per (group, topic, partition): last commit, partition end and records still unread.

    The last-commit table is one row per group and partition; the join with
    records is on (topic, partition), planned by AQE from its measured size.
    """
    last = last_commits(commits.dropDuplicates())
    recs = distinct_records(_union([t.select("topic", "partition", "offset") for t in topics]))
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (recs.join(last.select("group_id", "topic", "partition", "committed_offset"),
                        ["topic", "partition"])
              .filter(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("lag_records")))
    return (last.join(ends, ["topic", "partition"], "left")
            .join(behind, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "commit_time",
                    "end_offset", F.coalesce("lag_records", F.lit(0)).alias("lag_records")))


def consumer_time_lag(commits: DataFrame, *topics: DataFrame) -> DataFrame:
    """Per (group, topic, partition): how far behind in event time the group is.

    ``last_read_time`` is the timestamp of the last record before the
    committed position, ``newest_time`` that of the partition's last record;
    ``time_lag_ms`` is their difference (0 when nothing is left to read, null
    when the group has read nothing of the partition).
    """
    last = last_commits(commits.dropDuplicates()).select("group_id", "topic", "partition",
                                                         "committed_offset")
    recs = distinct_records(_union([t.select("topic", "partition", "offset", "timestamp")
                                    for t in topics]))
    newest = recs.groupBy("topic", "partition").agg(
        F.max_by("timestamp", "offset").alias("newest_time"), F.max("offset").alias("_end"))
    read = (recs.join(last, ["topic", "partition"])
            .filter(F.col("offset") < F.col("committed_offset"))
            .groupBy("group_id", "topic", "partition")
            .agg(F.max_by("timestamp", "offset").alias("last_read_time"),
                 F.max("offset").alias("_last_read")))
    out = (last.join(newest, ["topic", "partition"], "left")
           .join(read, ["group_id", "topic", "partition"], "left"))
    lag = F.when(F.col("_last_read") >= F.col("_end"), F.lit(0)).otherwise(
        F.floor((W.event_micros("newest_time") - W.event_micros("last_read_time")) / 1000))
    return out.select("group_id", "topic", "partition", "committed_offset", "last_read_time",
                      "newest_time", lag.cast("long").alias("time_lag_ms"))


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards, with the step back."""
    c = commits.dropDuplicates()
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "committed_offset")
    prev = c.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return (prev.filter(F.col("committed_offset") < F.col("previous_offset"))
            .select("group_id", "topic", "partition", "commit_time", "committed_offset",
                    "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("rewound_by")))


def delivery_audit(commits: DataFrame, *topics: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Per (group, topic, partition): records read, deliveries, and records read more than once.

    Up to each commit a group read from its previous position to the new one, or
    nothing after a rewind.  A sweep over the ends of these stretches gives how
    often each range between two ends was read; how many records lie before
    an end is counted once for all groups, in chunks of offsets.
    """
    key, place = ["group_id", "topic", "partition"], ["topic", "partition"]
    line = Window.partitionBy(*key).orderBy("commit_time", "committed_offset")
    steps = commits.select(*key, "commit_time", "committed_offset").distinct().select(
        *key, F.coalesce(F.lag("committed_offset").over(line), F.lit(-1)).alias("from"), F.col("committed_offset").alias("to"))
    turn = F.explode(F.array(F.struct(F.col("from").alias("offset"), F.lit(1).alias("change")),
                             F.struct(F.col("to").alias("offset"), F.lit(-1).alias("change")))).alias("end")
    ends = (steps.filter("to > from").select(*key, turn).groupBy(*key, "end.offset")
            .agg(F.sum("end.change").alias("change")))

    records = distinct_records(_union([t.select(*place, "offset") for t in topics])).withColumn("record", F.lit(1))
    marks = ends.select(*place, "offset").distinct().withColumn("record", F.lit(0))
    points = records.unionByName(marks).withColumn("chunk", W.offset_bucket("offset", chunk))
    counted = ordered.prefix_scan_sum(points, place, "chunk", ["offset", "record"], "record", "before")
    before = counted.filter("record = 0").select(*place, "offset", "before")

    sweep = Window.partitionBy(*key).orderBy("offset")
    ranges = ends.join(before, [*place, "offset"]).select(
        *key, F.sum("change").over(sweep).alias("times"), (F.lead("before").over(sweep) - F.col("before")).alias("records"))
    read = ranges.filter("times > 0 AND records > 0").groupBy(*key).agg(
        F.sum("records").alias("records_read"), F.sum(F.col("records") * F.col("times")).alias("deliveries"),
        F.sum(F.when(F.col("times") > 1, F.col("records")).otherwise(0)).alias("redelivered"),
        F.max("times").alias("max_deliveries"))
    totals = ["records_read", "deliveries", "redelivered", "max_deliveries"]
    return commits.select(*key).distinct().join(read, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals])


def resume_from_commits(commits: DataFrame, topics: list[DataFrame],
                        group_id: str = "fatal-window-app") -> DataFrame:
    """Records a group still has to process: at or after its last commit per partition.

    Partitions of the group's topics without a commit start at their first record.
    """
    mine = commits.filter(F.col("group_id") == group_id)
    # One small value, looked up while scanning, instead of a join that would
    # shuffle payloads by topic: an entry for each of the group's partitions.
    last = last_commits(mine, keys=("topic", "partition")).select(F.map_from_entries(F.collect_list(
        F.struct(_partition_name(), "committed_offset")))).scalar()
    group_topics = mine.select(F.collect_set("topic")).scalar()
    recs = _union([t.select("topic", "partition", "offset", "key", "value", "timestamp")
                   for t in topics])
    committed = F.try_element_at(last, _partition_name())
    return distinct_rows(recs.where(F.array_contains(group_topics, F.col("topic"))
                                    & (committed.isNull() | (F.col("offset") >= committed))))


def _partition_name():
    return F.concat_ws(":", F.col("partition").cast("string"), "topic")


def commit_after_write(todo: DataFrame, out_path: str, commits_path: str,
                       group_id: str) -> None:
    """Process a resume: write the records, then commit the new positions.

    The commit (next offset = highest written offset + 1 per partition) is
    appended only after the output write has succeeded, so a failure in
    between replays the same records instead of skipping them.
    """
    todo.write.mode("overwrite").parquet(out_path)
    written = todo.sparkSession.read.parquet(out_path)
    new = (written.groupBy("topic", "partition")
           .agg((F.max("offset") + 1).alias("committed_offset"))
           .select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                   F.current_timestamp().alias("commit_time"),
                   F.lit(None).cast("string").alias("metadata")))
    new.write.mode("append").parquet(commits_path)


# --- the same results stated in SQL (DuckDB, over views named after the tables) ---

PARTITION_OFFSET_REPORT_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset" FROM log_records
  UNION ALL SELECT topic, "partition", "offset" FROM mirror_records
  UNION ALL SELECT topic, "partition", "offset" FROM text_lines),
per AS (
  SELECT topic, "partition", count(*) AS "rows", count(DISTINCT "offset") AS records,
         min("offset") AS min_offset, max("offset") AS max_offset
  FROM recs GROUP BY topic, "partition")
SELECT topic, "partition", "rows", records, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing, "rows" - records AS repeated_rows
FROM per
"""

OUT_OF_ORDER_REPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType FROM (
    SELECT topic, "partition", "offset", "timestamp", timestampType FROM log_records
    UNION ALL SELECT topic, "partition", "offset", "timestamp", timestampType FROM mirror_records
    UNION ALL SELECT topic, "partition", "offset", "timestamp", timestampType FROM text_lines)),
prev AS (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us
  FROM recs)
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE epoch_us("timestamp") < before_us) AS out_of_order,
       coalesce(max((before_us - epoch_us("timestamp")) // 1000)
                FILTER (WHERE epoch_us("timestamp") < before_us), 0)::BIGINT AS max_lateness_ms,
       count(*) FILTER (WHERE timestampType = -1) AS no_timestamp
FROM prev GROUP BY topic, "partition"
"""

COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
p AS (
  SELECT group_id, topic, "partition", commit_time, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time, committed_offset) AS previous_offset
  FROM c)
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS rewound_by
FROM p WHERE committed_offset < previous_offset
"""

CONSUMER_LAG_SQL = """
WITH last AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM consumer_offsets GROUP BY group_id, topic, "partition"),
recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM log_records
    UNION ALL SELECT topic, "partition", "offset" FROM mirror_records
    UNION ALL SELECT topic, "partition", "offset" FROM text_lines)),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, l.commit_time, e.end_offset,
       (SELECT count(*) FROM recs r WHERE r.topic = l.topic AND r."partition" = l."partition"
          AND r."offset" >= l.committed_offset) AS lag_records
FROM last l LEFT JOIN ends e USING (topic, "partition")
"""

RESUME_FATAL_WINDOW_APP_SQL = """
WITH mine AS (SELECT * FROM consumer_offsets WHERE group_id = 'fatal-window-app'),
last AS (SELECT topic, "partition",
                arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
         FROM mine GROUP BY ALL),
recs AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM (
    SELECT topic, "partition", "offset", key, value, "timestamp" FROM log_records
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM mirror_records
    UNION ALL SELECT topic, "partition", "offset", key, value, "timestamp" FROM text_lines))
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM recs r LEFT JOIN last l USING (topic, "partition")
WHERE r.topic IN (SELECT topic FROM mine)
  AND (l.committed_offset IS NULL OR r."offset" >= l.committed_offset)
"""


# --- jobs over a tables folder ---------------------------------------------

def _topics(spark: SparkSession, tables_dir: str, names=TOPIC_TABLES) -> list[DataFrame]:
    apply_required_conf(spark)
    return [read_topic(spark, table_path(tables_dir, n)) for n in names]


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_offsets(spark, table_path(tables_dir, "consumer_offsets"))


def partition_offset_report_job(spark, tables_dir):
    return partition_offset_report(*_topics(spark, tables_dir))


def out_of_order_report_job(spark, tables_dir):
    return out_of_order_report(*_topics(spark, tables_dir))


def key_partition_spread_job(spark, tables_dir):
    return key_partition_spread(*_topics(spark, tables_dir, ("log_records", "mirror_records")))


def consumer_lag_job(spark, tables_dir):
    return consumer_lag(_commits(spark, tables_dir), *_topics(spark, tables_dir))


def consumer_time_lag_job(spark, tables_dir):
    return consumer_time_lag(_commits(spark, tables_dir), *_topics(spark, tables_dir))


def delivery_audit_job(spark, tables_dir):
    return delivery_audit(_commits(spark, tables_dir), *_topics(spark, tables_dir))


def commit_rewinds_job(spark, tables_dir):
    apply_required_conf(spark)
    return commit_rewinds(_commits(spark, tables_dir))


def resume_from_commits_job(spark, tables_dir, group_id: str = "fatal-window-app"):
    return resume_from_commits(_commits(spark, tables_dir), _topics(spark, tables_dir), group_id)
