"""Output encodings: record bytes, JSON keys and the windowed key's text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.operators.windows import event_micros


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(text: Column | str) -> Column:
    """Text as UTF-8 bytes; the empty string gives zero bytes."""
    return F.encode(_c(text), "UTF-8")


def long_be_bytes(n: Column | str) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(_c(n).cast("long")), 16, "0"))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.floor(event_micros(ts) / F.lit(1000)).cast("long")


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 UTC instant with seconds and a ``Z`` suffix (needs a UTC session)."""
    return F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def window_key_json(start: Column | str, end: Column | str, key: Column | str) -> Column:
    """Compact JSON for a windowed key, members in a fixed order."""
    return F.to_json(F.struct(
        epoch_millis(start).alias("window_start"),
        epoch_millis(end).alias("window_end"),
        iso_utc(start).alias("window_start_ins"),
        iso_utc(end).alias("window_end_ins"),
        _c(key).cast("string").alias("key"),
    ))


def count_json(count: Column | str) -> Column:
    return F.to_json(F.struct(_c(count).cast("long").alias("count")))


def windowed_key_text(key: Column | str, start: Column | str, end: Column | str) -> Column:
    """``[key@startMs/endMs]``, the text form of a windowed key."""
    return F.format_string("[%s@%d/%d]", _c(key), epoch_millis(start), epoch_millis(end))
