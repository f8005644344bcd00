"""Reports on services and their instances: availability, stack traces and daily traffic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import payload as P
from tidewater.operators import windows as W
from tidewater.operators.stretches import aggregate_stretches
from tidewater.plans.incidents import NO_TIMESTAMP
from tidewater.plans.logs import ID, level_of, parsed
from tidewater.session import apply_required_conf, scratch_path, table_path
from tidewater.sources.topics import distinct_records, read_topic, utf8_text

# --- availability ------------------------------------------------------------

#: What a stretch of one instance's records says.  A stretch may begin with failed records, whose
#: outage may have begun before it: they are kept apart (lead) from the outages that begin inside.
UPTIME = ("records long, first long, last long, lead boolean, first_up long, failures long, down long, longest long,"
          " open_since long")


def fold_uptime(records: pa.RecordBatch) -> dict:
    """The state of some records in order of time."""
    time, failed = records["time"].to_numpy(), records["failed"].to_numpy(zero_copy_only=False)
    begins = np.flatnonzero(np.diff(failed.astype(np.int8), prepend=-1))
    state = {"records": len(time), "first": int(time[0]), "last": int(time[-1]), "lead": bool(failed[0]),
             "first_up": None, "failures": 0, "down": 0, "longest": 0, "open_since": None}
    for begin in begins.tolist():
        now = int(time[begin])
        if failed[begin]:
            if begin:
                state["failures"] += 1
                state["open_since"] = now
        else:
            if state["first_up"] is None:
                state["first_up"] = now
            if state["open_since"] is not None:
                close_outage(state, state["open_since"], now)
                state["open_since"] = None
    return state


def close_outage(state: dict, since: int, until: int) -> None:
    state["down"] += until - since
    state["longest"] = max(state["longest"], until - since)


def merge_uptime(one: dict, two: dict) -> dict:
    """The state of two stretches that follow each other."""
    both = {"records": one["records"] + two["records"], "first": one["first"], "last": two["last"], "lead": one["lead"],
            "first_up": one["first_up"] if one["first_up"] is not None else two["first_up"],
            "failures": one["failures"] + two["failures"], "down": one["down"] + two["down"],
            "longest": max(one["longest"], two["longest"]), "open_since": two["open_since"]}
    if one["first_up"] is None:  # all failed so far: the leading outage goes on into the second stretch
        return both
    since = one["open_since"]
    if since is None and two["lead"]:
        since = two["first"]
        both["failures"] += 1
    if since is not None and two["first_up"] is not None:
        close_outage(both, since, two["first_up"])
    elif since is not None:
        both["open_since"] = since
    return both


def instance_availability(records: DataFrame, failed: Callable[[Column, Column], Column] | None = None,
                          stretch_s: float = 3600) -> DataFrame:
    """Per key: how often it failed, how long it was down, and the share of time it was up.

    An instance is down from a failed record to its next record that has not failed, or
    else to its last.  ``failed(key, value)`` is the user's own test of a
    record, any Column, a ``pandas_udf`` too; by default the level is FATAL.
    Records need a key, a time and a level.
    """
    dated = parsed(records.filter(F.col("key").isNotNull() & F.coalesce(F.col("timestampType") != NO_TIMESTAMP, F.lit(True))))
    test = level_of() == "FATAL" if failed is None else failed(F.col("key"), F.col("value"))
    rows = distinct_records(dated.select(
        *ID, utf8_text("key").alias("key"), W.event_micros("timestamp").alias("time"), level_of().isNotNull().alias("leveled"),
        F.coalesce(test, F.lit(False)).alias("failed"))).filter("leveled")
    rows = rows.select("key", "time", "partition", "offset", "failed", F.floor(F.col("time") / W.seconds(stretch_s)).alias("stretch"))
    states = aggregate_stretches(rows, "key", "stretch", ["time", "partition", "offset"], fold_uptime, merge_uptime, UPTIME)
    leading = F.when(F.col("lead"), F.coalesce("first_up", "last") - F.col("first")).otherwise(0)
    trailing = F.coalesce(F.col("last") - F.col("open_since"), F.lit(0))
    down, observed = F.col("down") + leading + trailing, F.col("last") - F.col("first")
    return states.select(
        "key", "records", (F.col("failures") + F.col("lead").cast("int")).alias("failures"),
        F.floor(down / 1000).cast("long").alias("down_ms"),
        F.floor(F.greatest("longest", leading, trailing) / 1000).cast("long").alias("longest_ms"),
        F.floor(observed / 1000).cast("long").alias("observed_ms"),
        F.when(observed > 0, 1 - down / observed).alias("availability"))


# --- stack traces --------------------------------------------------------------

FRAME = re.compile(r"[\x09-\x0D ]*at ([^()\x09-\x0D ]+)\(([^()]*)\)[\x09-\x0D ]*")


def java_frames(message: str) -> Iterable[tuple[str, str]]:
    """(function, place) of each line such as ``at shop.Cart.add(Cart.java:12)``."""
    found = (FRAME.fullmatch(line) for line in message.split("\n"))
    return [f.groups() for f in found if f]


#: Messages whose frames a task holds at once; a trace can have hundreds.
TRACES_AT_ONCE = 200


def frame_tables(batch: pa.RecordBatch, frames: Callable[[str], Iterable[tuple[str, str]]]) -> Iterator[pa.Table]:
    """The frames of a batch of messages, a few messages at a time."""
    for begin in range(0, batch.num_rows, TRACES_AT_ONCE):
        some = batch.slice(begin, TRACES_AT_ONCE)
        found = [(row, depth, *frame) for row, message in enumerate(some.column("msg").to_pylist())
                 for depth, frame in enumerate(frames(message))]
        rows, depths, functions, places = zip(*found, strict=True) if found else ((),) * 4
        held = some.select([*ID, "svc"]).take(pa.array(rows, pa.int64()))
        yield pa.table([*held.columns, pa.array(depths, pa.int32()), pa.array(functions, pa.string()),
                        pa.array(places, pa.string())], names=[*ID, "svc", "depth", "function", "place"])


def stack_frames(records: DataFrame, frames: Callable[[str], Iterable[tuple[str, str]]] = java_frames,
                 may_hold: Callable[[Column], Column] | None = None) -> DataFrame:
    """Each frame of each message: topic, partition, offset, svc, depth (from 0), function and place.

    ``frames`` is the user's own function from a message to its frames, for
    other formats of traces; it runs as an Arrow table function where the
    records lie.  ``may_hold`` may rule messages out before, as the default
    does for those without "at " and a parenthesis.
    """
    if may_hold is None:
        def may_hold(message: Column) -> Column:
            return message.contains("at ") & message.contains("(") if frames is java_frames else F.lit(True)

    class Frames:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            yield from frame_tables(batch, frames)

    function = F.arrow_udtf(Frames, returnType="topic string, partition int, offset long, svc string, depth int,"
                                               " function string, place string")
    messages = distinct_records(parsed(records).select(
        *ID, P.string_member("pv", "svc").alias("svc"), P.string_member("pv", "msg").alias("msg")))
    return function(messages.filter(F.col("msg").isNotNull() & may_hold(F.col("msg"))).asTable())


def stack_trace_hotspots(frames: DataFrame) -> DataFrame:
    """Per function: records with a frame of it, frames, records it is on top of, places and services."""
    by_record = frames.groupBy("function", *ID).agg(
        F.count(F.lit(1)).alias("frames"), F.min("depth").alias("depth"), F.first("svc").alias("svc"))
    totals = by_record.groupBy("function").agg(
        F.count(F.lit(1)).alias("records"), F.sum("frames").alias("frames"), F.count_if(F.col("depth") == 0).alias("on_top"),
        F.count_distinct("svc").alias("services"))
    places = frames.groupBy("function").agg(F.count_distinct("place").alias("places"))
    return totals.join(places, "function").select("function", "records", "frames", "on_top", "places", "services")


# --- daily traffic ---------------------------------------------------------------

#: Sizes of the sketches: distinct counts within about 1 %, ranks within about 0.3 %.
HLL_BITS, KLL_SIZE = 14, 1000


def hourly_summaries(records: DataFrame) -> DataFrame:
    """Per service and hour, a summary of bounded size: counts, and sketches of keys and latencies."""
    dated = records.filter(F.coalesce(F.col("timestampType") != NO_TIMESTAMP, F.lit(True)))
    rows = distinct_records(parsed(dated).select(
        *ID, "key", F.date_trunc("hour", "timestamp").alias("hour"), P.string_member("pv", "svc").alias("svc"),
        P.number_member("pv", "latency_ms").alias("latency"))).filter("svc IS NOT NULL")
    return rows.groupBy("svc", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("key", HLL_BITS).alias("keys"),
        F.count("latency").alias("latencies"), F.kll_sketch_agg_double("latency", KLL_SIZE).alias("latency"))


def service_daily_rollup(summaries: DataFrame) -> DataFrame:
    """Whole days from hourly summaries alone: records, active instances and latency quantiles."""
    measured = F.when(F.col("latencies") > 0, F.col("latency"))
    days = summaries.groupBy(F.to_date("hour").alias("day"), "svc").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("instances"),
        F.sum("latencies").alias("latencies"), F.kll_merge_agg_double(measured, KLL_SIZE).alias("latency"))
    return days.select("day", "svc", "records", "instances", "latencies", *[
        F.when(F.col("latencies") > 0, F.kll_sketch_get_quantile_double("latency", F.lit(q))).alias(f"p{100 * q:.0f}")
        for q in (0.5, 0.95, 0.99)])


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, "log_records"))


def instance_availability_job(spark, tables_dir):
    return instance_availability(_logs(spark, tables_dir))


def stack_trace_hotspots_job(spark, tables_dir):
    return stack_trace_hotspots(stack_frames(_logs(spark, tables_dir)))


def service_daily_rollup_job(spark, tables_dir):
    """Stores the hourly summaries, and adds up days from what is stored."""
    stored = f"{scratch_path(spark, 'hourly-summaries')}"
    hourly_summaries(_logs(spark, tables_dir)).write.parquet(stored)
    return service_daily_rollup(spark.read.parquet(stored))
