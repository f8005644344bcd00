"""Word-count jobs over a text topic.

Lines are decoded (invalid UTF-8 becomes U+FFFD), de-duplicated by
``(topic, partition, offset)`` *before* tokenizing, so the shuffle moves
lines, not tokens, and then split with :mod:`tidewater.functions.text`.
Counting is a partial aggregate, so very frequent words are combined
map-side.  Order-sensitive outputs (update streams) use the bucketed
running count of :mod:`tidewater.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import encoding
from tidewater.functions.text import explode_tokens, tokens
from tidewater.operators import ordered
from tidewater.operators import windows as W
from tidewater.session import apply_required_conf, table_path
from tidewater.sources.topics import distinct_rows, read_topic, utf8_text

SIZE_S = 65                                  # tumbling window of the windowed word count
RETENTION_S = 86_400                         # one day of window retention
GRACE_S = RETENTION_S - SIZE_S               # late data accepted for a day less the size


def lines(records: DataFrame, keep: tuple[str, ...] = (), with_time: bool = False) -> DataFrame:
    """Distinct records with a non-null line, decoded to ``text``.

    Only the columns a job uses are read and shuffled: ``timestamp`` only
    with ``with_time``, plus any ``keep`` columns.
    """
    cols = ["topic", "partition", "offset", *(["timestamp"] if with_time else []), *keep]
    rows = records.filter(F.col("value").isNotNull()).select(*cols, "value")
    return distinct_rows(rows).withColumn("text", utf8_text("value")).drop("value")


def token_rows(records: DataFrame, keep: tuple[str, ...] = (), with_time: bool = False) -> DataFrame:
    """One row per token: topic, partition, offset, [timestamp,] keep..., position, word."""
    return explode_tokens(lines(records, keep, with_time), text="text")


def tokenize(records: DataFrame) -> DataFrame:
    return token_rows(records).select("partition", "offset", "position", "word")


def word_count(records: DataFrame) -> DataFrame:
    return token_rows(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_key(records: DataFrame) -> DataFrame:
    toks = token_rows(records.filter(F.col("key").isNotNull()), keep=("key",))
    return (toks.groupBy(utf8_text("key").alias("key"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_updates(records: DataFrame) -> DataFrame:
    """After each token, in (partition, offset, position) order, its word's running count."""
    toks = token_rows(records)
    upd = ordered.running_count(toks, ["word"], ["topic", "partition", "offset", "position"])
    return upd.select("partition", "offset", "position", "word", "count")


def counted_tokens(records: DataFrame, grace_s: float = GRACE_S, size_s: float = SIZE_S) -> DataFrame:
    """Tokens with their tumbling window, kept when not too late for it.

    Stream time is per partition over lines that yield a token.  Raw lines
    cross the network once, in the stream-time shuffle, which also drops dump
    copies; they are split into tokens afterwards, so tokens are never shuffled.
    """
    raw = records.filter(F.col("value").isNotNull()) \
        .select("topic", "partition", "offset", "timestamp", "value")
    yields_token = F.size(tokens(utf8_text("value"))) > 0
    st = W.with_stream_time(raw, dedupe=True, keep=yields_token, bucket_size=1 << 16)
    toks = explode_tokens(st.withColumn("text", utf8_text("value")).drop("value"), text="text")
    return W.assign_windows(toks, size_s).filter(W.counted("window_end", "stream_time", grace_s))


def word_count_tumbling(records: DataFrame) -> DataFrame:
    """Count per word and 65-second window, late tokens accepted for a day less the size."""
    return (counted_tokens(records).groupBy("word", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_tumbling_updates(records: DataFrame) -> DataFrame:
    """Per counted token, its word's running count within its window (window not output)."""
    c = counted_tokens(records)
    upd = ordered.running_count(c, ["word", "window_start"],
                                ["topic", "partition", "offset", "position"])
    return upd.select("partition", "offset", "position", "word", "count")


def top_words(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words; ties by word in code point order."""
    counts = word_count(records).filter(F.col("word") != "")
    top = ordered.top_k(counts, [], [F.desc("count"), F.asc("word")], k, ["word"])
    return top.select("rank", "word", "count")


def top_words_per_window(records: DataFrame, k: int = 10, size_s: float = SIZE_S) -> DataFrame:
    """Per tumbling window, the ``k`` most frequent non-empty words (every token counts)."""
    toks = W.assign_windows(token_rows(records, with_time=True).filter(F.col("word") != ""), size_s)
    counts = toks.groupBy("window_start", "window_end", "word").agg(F.count(F.lit(1)).alias("count"))
    top = ordered.top_k(counts, ["window_start", "window_end"], [F.desc("count"), F.asc("word")],
                        k, ["word"])
    return top.select("window_start", "window_end", "rank", "word", "count")


def encode_word_counts(records: DataFrame) -> DataFrame:
    """Word counts as output records: UTF-8 word bytes and 8-byte big-endian counts."""
    return word_count(records).select(encoding.utf8_bytes("word").alias("key"),
                                      encoding.long_be_bytes("count").alias("value"))


def approx_distinct_words(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct words."""
    return token_rows(records).agg(F.count(F.lit(1)).alias("tokens"),
                                   F.approx_count_distinct("word", rsd).cast("double")
                                   .alias("distinct_words"))


def approx_heavy_words(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all non-empty tokens, with their counts.

    Counts come from the partial-aggregated word count, which is exact; the
    reported ``est_count`` therefore has zero error, inside any tolerance,
    and every word at or above the share is reported.
    """
    counts = word_count(records).filter(F.col("word") != "")
    total = counts.select(F.sum("count")).scalar()
    return (counts.filter(F.col("count") >= F.lit(share) * total)
            .select("word", F.col("count").cast("double").alias("est_count")))


# --- jobs over a tables folder ---------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_topic(spark, table_path(tables_dir, "text_lines"))


def tokenize_job(spark, tables_dir):
    return tokenize(_lines(spark, tables_dir))


def word_count_job(spark, tables_dir):
    return word_count(_lines(spark, tables_dir))


def word_count_by_key_job(spark, tables_dir):
    return word_count_by_key(_lines(spark, tables_dir))


def word_count_updates_job(spark, tables_dir):
    return word_count_updates(_lines(spark, tables_dir))


def word_count_tumbling_job(spark, tables_dir):
    return word_count_tumbling(_lines(spark, tables_dir))


def word_count_tumbling_updates_job(spark, tables_dir):
    return word_count_tumbling_updates(_lines(spark, tables_dir))


def top_words_job(spark, tables_dir, k: int = 100):
    return top_words(_lines(spark, tables_dir), k)


def top_words_per_window_job(spark, tables_dir, k: int = 10):
    return top_words_per_window(_lines(spark, tables_dir), k)


def encode_word_counts_job(spark, tables_dir):
    return encode_word_counts(_lines(spark, tables_dir))


def approx_distinct_words_job(spark, tables_dir):
    return approx_distinct_words(_lines(spark, tables_dir))


def approx_heavy_words_job(spark, tables_dir, share: float = 0.001):
    return approx_heavy_words(_lines(spark, tables_dir), share)
