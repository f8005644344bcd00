"""Jobs for finding out what went wrong: message patterns and outages after a FATAL record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import payload as P
from tidewater.operators import windows as W
from tidewater.plans.fatal import ADVANCE_S, SIZE_S, fatal_flag, fatal_window_counts
from tidewater.plans.logs import ID, level_of, parsed
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.topics import distinct_records, read_topic, utf8_text

NO_TIMESTAMP = -1  # timestampType of a record without time
BLANKS = r"[\x09-\x0D\x20]+"


def message_pattern(message: Column) -> Column:
    """The first line of a message with every word that holds a digit replaced by ``<*>``."""
    words = F.filter(F.split(F.substring_index(message, "\n", 1), BLANKS), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "<*>").otherwise(w)), " ")


def log_patterns(records: DataFrame) -> DataFrame:
    """Per level and message pattern: records, services, and first and last sighting.

    Messages that differ only in numbers and identifiers share a pattern, so a
    new kind of failure shows up as a new row.  Records need a text level and message.
    """
    dated = F.coalesce(F.col("timestampType") != NO_TIMESTAMP, F.lit(True))
    rows = distinct_records(parsed(records).select(
        *ID, F.when(dated, F.col("timestamp")).alias("seen"), level_of().alias("log_event"),
        P.string_member("pv", "svc").alias("svc"), message_pattern(P.string_member("pv", "msg")).alias("pattern")))
    return (rows.filter("log_event IS NOT NULL AND pattern IS NOT NULL").groupBy("log_event", "pattern")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("svc").alias("services"),
                 F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))


def fatal_outages(records: DataFrame, quiet_s: float = 3600, chunk_s: float = 86_400) -> DataFrame:
    """FATAL records after which their service instance was silent for more than ``quiet_s``.

    The silence must have ended, or lasted that long, before the newest record
    of all.  A key's records are reduced to its distinct times and looked at
    in chunks of ``chunk_s``, so a busy key is spread over tasks; the time that
    follows a chunk comes from the small table of chunks.
    """
    dated = records.filter(F.col("key").isNotNull() & F.coalesce(F.col("timestampType") != NO_TIMESTAMP, F.lit(True)))
    times = (dated.select(utf8_text("key").alias("key"), "timestamp", fatal_flag("value").alias("fatal"))
             .groupBy("key", "timestamp").agg(F.coalesce(F.bool_or("fatal"), F.lit(False)).alias("fatal"))
             .withColumn("chunk", F.coalesce(F.floor(W.event_micros("timestamp") / W.seconds(chunk_s)), F.lit(0))))
    chunks = times.groupBy("key", "chunk").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    following = F.lead("first").over(Window.partitionBy("key").orderBy("chunk"))
    within = F.lead("timestamp").over(Window.partitionBy("key", "chunk").orderBy("timestamp"))
    placed = (times.withColumn("within", within)
              .join(chunks.select("key", "chunk", following.alias("following")), ["key", "chunk"])
              .withColumn("resumed", F.coalesce("within", "following")))
    begun, back = W.event_micros("timestamp"), W.event_micros("resumed")
    newest = dated.agg(F.max(W.event_micros("timestamp"))).scalar()
    quiet = W.seconds(quiet_s)
    return (placed.filter(F.col("fatal") & (begun + quiet < newest) & (back.isNull() | (back > begun + quiet)))
            .select("key", F.col("timestamp").alias("fatal_time"), "resumed",
                    F.floor((back - begun) / 1000).cast("long").alias("silent_ms")))


def fatal_incidents(records: DataFrame, factor: float = 4) -> DataFrame:
    """FATAL-heavy windows merged into incidents, with their span, peak, records and services.

    A closed window of the flagship job is alarming when its count is at least
    ``factor`` times the mean of all of them.  Alarming windows that overlap
    or touch are one incident.  Its records are all FATAL ones in its span,
    late ones too: they are counted by minute and service first, and only
    those counts are placed in incidents, whose bounds are whole minutes.
    """
    # One row a minute at most, however many records: few enough for one task.
    whole, line = Window.partitionBy(), Window.partitionBy().orderBy("start")
    alarming = (fatal_window_counts(records).select(W.event_micros("window_start").alias("start"), "count",
                                                    F.avg("count").over(whole).alias("usual"))
                .filter(F.col("count") >= factor * F.col("usual")))
    apart = F.col("start") - F.lag("start").over(line) > W.seconds(SIZE_S)
    windows = alarming.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("incident", F.sum("begins").over(line))
    spans = windows.groupBy("incident").agg(
        F.min("start").alias("from"), (F.max("start") + W.seconds(SIZE_S)).alias("to"),
        F.count(F.lit(1)).alias("windows"), F.max("count").alias("peak_count"))

    minute = W.seconds(ADVANCE_S)
    fatal = distinct_records(records.filter(fatal_flag("value")).select(
        *ID, W.event_micros("timestamp").alias("time"), P.string_member(P.parse_object(utf8_text("value")), "svc").alias("svc")))
    by_minute = (fatal.groupBy((F.col("time") - F.pmod("time", F.lit(minute))).alias("minute"), "svc")
                 .agg(F.count(F.lit(1)).alias("records")))
    held = spans.select("incident", F.explode(F.sequence("from", F.col("to") - minute, F.lit(minute))).alias("minute"))
    by_service = by_minute.join(held, "minute").groupBy("incident", "svc").agg(F.sum("records").alias("records"))
    found = by_service.groupBy("incident").agg(
        F.sum("records").alias("records"), F.count("svc").alias("services"),
        F.min(F.when(F.col("svc").isNotNull(), F.struct(-F.col("records"), "svc"))).alias("top"))
    return spans.join(found, "incident").select(
        F.timestamp_micros("from").alias("incident_start"), F.timestamp_micros("to").alias("incident_end"),
        "windows", "peak_count", "records", "services", F.col("top.svc").alias("top_svc"))


def failure_precursors(records: DataFrame, lead_s: float = 1800) -> DataFrame:
    """Per message pattern: how often a FATAL record of the same key follows within ``lead_s``.

    ``lift`` compares that share with the share over all patterns.  A key's
    records are cut into stretches of ``lead_s``; the first FATAL record of the
    next stretch is shown to each, so none needs the key's whole history.
    """
    lead = W.seconds(lead_s)
    dated = records.filter(F.col("key").isNotNull() & F.coalesce(F.col("timestampType") != NO_TIMESTAMP, F.lit(True)))
    message = F.when(level_of().isNotNull(), message_pattern(P.string_member("pv", "msg")))
    rows = distinct_records(parsed(dated).select(
        *ID, utf8_text("key").alias("key"), W.event_micros("timestamp").alias("time"),
        F.coalesce(level_of() == "FATAL", F.lit(False)).alias("fatal"), message.alias("pattern")))
    # One row for all records of a key with the same pattern and time.
    events = (rows.filter("fatal OR pattern IS NOT NULL")
              .groupBy("key", "time", F.when(~F.col("fatal"), F.col("pattern")).alias("pattern"))
              .agg(F.count(F.lit(1)).alias("records"))
              .withColumn("stretch", F.floor(F.col("time") / lead)))
    failures = events.filter("pattern IS NULL").groupBy("key", "stretch").agg(F.min("time").alias("time"))
    ahead = failures.select("key", "time", F.lit(None).cast("string").alias("pattern"), F.lit(0).cast("long").alias("records"),
                            (F.col("stretch") - 1).alias("stretch"))
    later = Window.partitionBy("key", "stretch").orderBy("time").rangeBetween(1, Window.unboundedFollowing)
    following = F.min(F.when(F.col("pattern").isNull(), F.col("time"))).over(later)
    judged = events.unionByName(ahead).withColumn("following", following).filter("pattern IS NOT NULL")
    followed = F.sum(F.when(F.col("following") <= F.col("time") + lead, F.col("records")).otherwise(0))
    patterns = judged.groupBy("pattern").agg(F.sum("records").alias("records"), followed.alias("followed"))
    usual = patterns.agg(F.sum("followed") / F.sum("records")).scalar()
    share = F.col("followed") / F.col("records")
    return patterns.select("pattern", "records", "followed", share.alias("share"),
                           F.when(usual > 0, share / usual).alias("lift"))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, "log_records"))


def log_patterns_job(spark, tables_dir):
    return log_patterns(_logs(spark, tables_dir))


def fatal_outages_job(spark, tables_dir, quiet_s: float = 3600):
    return fatal_outages(_logs(spark, tables_dir), quiet_s)


def fatal_incidents_job(spark, tables_dir, factor: float = 4):
    return fatal_incidents(_logs(spark, tables_dir), factor)


def failure_precursors_job(spark, tables_dir, lead_s: float = 1800):
    return failure_precursors(_logs(spark, tables_dir), lead_s)
