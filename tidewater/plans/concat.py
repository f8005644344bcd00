"""Ordered concatenation of log values: global, per key and per key and window.

Concatenation is associative but not commutative, so the order is explicit:
ascending (partition, offset).  :func:`concat_pieces` cuts each text into numbered
pieces of equal length, so it has no limit.  The other forms return a whole text in one
cell, which suits keys, windows and topics of less than a gigabyte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators import windows as W
from tidewater.operators.windows import offset_bucket
from tidewater.plans.fatal import OUTPUT_KEY, fatal_flag
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.topics import distinct_records, distinct_rows, read_topic, utf8_text

ORDER = ["partition", "offset"]
WINDOW_S = 120
GRACE_S = 86_400 - WINDOW_S


def _values(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    rows = records.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", *keep, "value")
    return distinct_rows(rows).withColumn("text", utf8_text("value")).drop("value")


def value_concat(records: DataFrame) -> DataFrame:
    """All non-null values concatenated in (partition, offset) order under the key ``value``."""
    v = _values(records).withColumn("key", F.lit(OUTPUT_KEY))
    return ordered.concat_in_order(v, ["key"], "text", ORDER)


def fatal_tap(records: DataFrame) -> DataFrame:
    """The side output of the concatenation: FATAL records as they pass."""
    return distinct_records(records.filter(fatal_flag("value")))


def concat_by_key(records: DataFrame) -> DataFrame:
    """Per key, its non-null values concatenated in (partition, offset) order."""
    v = _values(records.filter(F.col("key").isNotNull()), keep=("key",)) \
        .withColumn("key", utf8_text("key"))
    return ordered.concat_in_order(v, ["key"], "text", ORDER)


def concat_pieces(records: DataFrame, size: int = 65_536, whole_topic: bool = False) -> DataFrame:
    """Per key, the text of :func:`concat_by_key` in pieces of ``size`` code points, numbered from 0.

    Only the last piece of a key may be shorter.  A key whose values are all
    empty has one empty piece.  With ``whole_topic``, all values form one
    text, as in :func:`value_concat`.  Every value's place in its key's text is
    a running sum of lengths over offset ranges; the value is then cut at the
    piece bounds, so no task holds more of a key than one range or one piece.
    """
    if whole_topic:
        values = _values(records).withColumn("key", F.lit(OUTPUT_KEY))
    else:
        values = _values(records.filter(F.col("key").isNotNull()), keep=("key",)).withColumn("key", utf8_text("key"))
    return cut_pieces(values, size)


def cut_pieces(values: DataFrame, size: int) -> DataFrame:
    """The pieces of :func:`concat_pieces` from distinct values: key, partition, offset and text."""
    values = values.withColumns({"length": F.length("text").cast("long"),
                                 "range": F.struct("partition", offset_bucket("offset", 1 << 12))})
    placed = ordered.prefix_scan_sum(values, ["key"], "range", ["offset"], "length", "end")
    placed = placed.withColumn("start", F.col("end") - F.col("length"))

    def part(piece: Column) -> Column:
        begin = F.greatest(piece * size - F.col("start"), F.lit(0))
        stop = F.least((piece + 1) * size - F.col("start"), F.col("length"))
        return F.struct(piece.alias("piece"), F.substring("text", (begin + 1).cast("int"), (stop - begin).cast("int"))
                        .alias("text"))

    touched = F.sequence(F.floor(F.col("start") / size), F.floor((F.col("end") - 1) / size))
    nothing = F.array(F.struct(F.lit(0).cast("long").alias("piece"), F.lit("").alias("text")))
    parts = F.when(F.col("length") > 0, F.transform(touched, part)).otherwise(nothing)
    filled = F.when(F.length("part.text") > 0, F.struct("start", "part.text"))
    return (placed.select("key", "start", F.explode(parts).alias("part")).groupBy("key", F.col("part.piece").alias("piece"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(filled)), lambda x: x["text"]), "").alias("value")))


def concat_by_key_window(records: DataFrame, size_s: float = WINDOW_S,
                         grace_s: float = GRACE_S) -> DataFrame:
    """Per key and tumbling window, values concatenated in order; late ones dropped.

    Stream time is per partition over the kept records (non-null key and
    value); dump copies are dropped inside the stream-time shuffle.
    """
    raw = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    st = W.with_stream_time(raw, dedupe=True, bucket_size=1 << 16)
    v = st.withColumn("key", utf8_text("key")).withColumn("text", utf8_text("value")).drop("value")
    win = W.assign_windows(v, size_s).filter(W.counted("window_end", "stream_time", grace_s))
    return ordered.concat_in_order(win, ["key", "window_start", "window_end"], "text", ORDER)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, "log_records"))


def value_concat_job(spark, tables_dir):
    return value_concat(_logs(spark, tables_dir))


def concat_by_key_job(spark, tables_dir):
    return concat_by_key(_logs(spark, tables_dir))


def concat_pieces_job(spark, tables_dir, size: int = 65_536, whole_topic: bool = False):
    return concat_pieces(_logs(spark, tables_dir), size, whole_topic)


def concat_by_key_window_job(spark, tables_dir):
    return concat_by_key_window(_logs(spark, tables_dir))
