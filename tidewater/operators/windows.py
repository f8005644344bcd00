"""Event-time windows and per-partition stream time.

Windows are epoch-aligned, half-open ``[start, start + size)``, with starts
that are non-negative multiples of ``advance``.  Bounds are computed in
integer microseconds, so no window is lost or doubled by rounding.

*Stream time* is the lateness clock of a topic partition: the greatest event
time seen in that partition up to and including the current offset.  A record
counts in a window unless ``window end + grace <= stream time``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
DEFAULT_BUCKET = 1 << 20  # offsets per stream-time bucket


def seconds(x: float) -> int:
    """Seconds as integer microseconds."""
    return int(round(x * US))


def event_micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def assign_windows(df: DataFrame, size_s: float, advance_s: float | None = None,
                   ts: str = "timestamp", start: str = "window_start", end: str = "window_end",
                   keep_micros: bool = False) -> DataFrame:
    """One row per (input row, window containing its event time).

    ``advance_s`` defaults to ``size_s`` (tumbling).  Each row yields at most
    ``ceil(size / advance)`` windows; windows that would start before the
    epoch are not produced, so rows before 1970 may yield none.
    """
    size, adv = seconds(size_s), seconds(advance_s if advance_s else size_s)
    n = math.ceil(size / adv)
    t = event_micros(ts)
    first = t - F.pmod(t, F.lit(adv))
    out = df.withColumn("_t", t).withColumn("_s0", first)
    if n == 1:
        out = out.withColumn("_ws", F.col("_s0"))
    else:
        out = out.withColumn("_i", F.explode(F.array(*[F.lit(i) for i in range(n)])))
        out = out.withColumn("_ws", F.col("_s0") - F.col("_i") * F.lit(adv)).drop("_i")
    out = out.filter((F.col("_ws") >= 0) & (F.col("_ws") + F.lit(size) > F.col("_t")))
    out = out.withColumn("_we", F.col("_ws") + F.lit(size))
    if keep_micros:
        out = out.withColumn("window_start_us", F.col("_ws")).withColumn("window_end_us", F.col("_we"))
    return (out.withColumn(start, F.timestamp_micros("_ws"))
               .withColumn(end, F.timestamp_micros("_we"))
               .drop("_t", "_s0", "_ws", "_we"))


def count_in_windows(timed: DataFrame, size_s: float, advance_s: float, grace_s: float,
                     group_cols: tuple[str, ...] = (), carry: str = "_horizon") -> DataFrame:
    """Records per (group, window) that were on time; ``carry`` is a column equal in all rows.

    ``timed`` has timestamp and stream_time.  The time axis is cut into panes at
    every window start and end.  A late record misses the earliest of its
    windows only, so records are counted by pane and the first window that
    still takes them, and those few counts are then added up for each window.
    """
    size, adv, grace = seconds(size_s), seconds(advance_s), seconds(grace_s)
    t = event_micros("timestamp")
    last = t - F.pmod(t, F.lit(adv))
    # The earliest window of the record's time, and the earliest that its stream time has not closed.
    first = last - F.lit((size - 1) // adv * adv)
    first = first + F.when(first + size <= t, F.lit(adv)).otherwise(F.lit(0))
    behind = event_micros("stream_time") - F.lit(size + grace)
    still_open = behind - F.pmod(behind, F.lit(adv)) + F.lit(adv)
    panes = (timed.select(*group_cols, carry, last.alias("_last"), F.greatest(first, still_open, F.lit(0)).alias("_first"))
             .filter("_first <= _last").groupBy(*group_cols, "_first", "_last")
             .agg(F.count(F.lit(1)).alias("_n"), F.max(carry).alias(carry)))
    start = F.explode(F.sequence("_first", "_last", F.lit(adv))).alias("_start")
    return (panes.select(*group_cols, carry, "_n", start)
            .groupBy(*group_cols, "_start").agg(F.sum("_n").alias("count"), F.max(carry).alias(carry))
            .select(*group_cols, F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + size).alias("window_end"), "count", carry))


def offset_bucket(offset: str, bucket_size: int) -> Column:
    """Offset range of a row, never null.

    Non-null matters for the plan: a nullable join key makes Catalyst add an
    ``IS NOT NULL`` filter to one side of the self-join only, after which the
    two sides no longer share one exchange and the input is scanned twice.
    """
    return F.coalesce(F.floor(F.col(offset) / F.lit(bucket_size)).cast("long"), F.lit(0).cast("long"))


def with_stream_time(df: DataFrame, ts: str = "timestamp",
                     partition_cols: tuple[str, ...] = ("topic", "partition"),
                     offset: str = "offset", out: str = "stream_time",
                     bucket_size: int = DEFAULT_BUCKET, dedupe: bool = False,
                     keep: Column | None = None, horizon: str | None = None) -> DataFrame:
    """Add each row's stream time: max ``ts`` over its partition at offsets <= its own.

    A running max is associative, so it is computed as a scan in two levels
    instead of one window over a whole partition (which would put a hot
    partition into one task):

    1. offsets are cut into buckets; each bucket's max is a partial aggregate;
    2. the max over all earlier buckets is a window over the small bucket
       table (one row per bucket);
    3. the running max inside a bucket, combined with (2), gives the result.

    The records are shuffled once, by (partition, bucket); the join with the
    bucket table shuffles only the small side, and AQE broadcasts it at run
    time when its measured size allows.  With ``dedupe``, rows repeating a
    (partition, offset) are dropped inside that same shuffle: the bucket is a
    function of the offset, so copies already meet in one task.  ``keep``
    selects the rows that take part (and advance stream time); it is applied
    after the de-duplicating aggregate, so a predicate on parsed payload
    fields is not pushed into the parse and evaluated twice.  ``horizon``
    names an extra column holding the greatest ``ts`` of the whole input,
    taken from the bucket table (one row per partition and offset bucket),
    so closing windows needs no second pass over the input.
    """
    keys = list(partition_cols)
    # Partition columns are never null in a topic; saying so up front gives
    # both sides of the self-join the same scan, so its exchange is shared.
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    b = df.filter(present).withColumn("_bucket", offset_bucket(offset, bucket_size))
    if dedupe:
        b = b.repartition(*keys, "_bucket").dropDuplicates([*keys, "_bucket", offset])
    if keep is not None:
        b = b.filter(keep)
    bucket_max = b.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.max("_bmax").over(Window.partitionBy()).alias(horizon)] if horizon else []
    prior = bucket_max.select(*keys, "_bucket", F.max("_bmax").over(before).alias("_prior"), *extra)
    running = Window.partitionBy(*keys, "_bucket").orderBy(offset) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = b.join(prior, on=[*keys, "_bucket"], how="inner")
    return (joined.withColumn(out, F.greatest(F.col("_prior"), F.max(ts).over(running)))
                  .drop("_bucket", "_prior"))


def counted(window_end: Column | str, stream_time: Column | str, grace_s: float) -> Column:
    """A record counts in a window unless ``end + grace <= stream time``."""
    we = F.col(window_end) if isinstance(window_end, str) else window_end
    st = F.col(stream_time) if isinstance(stream_time, str) else stream_time
    return event_micros(we) + F.lit(seconds(grace_s)) > event_micros(st)


def closed(window_end: Column | str, horizon: Column, grace_s: float) -> Column:
    """A window is closed once ``end + grace <= horizon`` (the greatest event time)."""
    we = F.col(window_end) if isinstance(window_end, str) else window_end
    return event_micros(we) + F.lit(seconds(grace_s)) <= event_micros(horizon)
