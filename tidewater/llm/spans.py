"""Finding all matches of a pattern with their places, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def located(text: Column, pattern: str | Column) -> Column:
    """The leftmost non-overlapping matches as an array of (start, end, value).

    Places count code points from 0; the end is exclusive.  The text between
    the matches gives the distances, since the regular expression functions
    return no places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    kind = "struct<start:int,end:int,value:string>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["between"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(
            F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    none = F.array().cast(f"array<{kind}>")
    pairs = F.filter(F.arrays_zip(between.alias("between"), values.alias("value")), lambda x: x["value"].isNotNull())
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def joined(spans: Column) -> Column:
    """Spans with (kind, start, end) as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_frequency(words: Column) -> Column:
    """The distinct lower-cased words of letters and digits in a text, to be counted over documents."""
    return F.array_distinct(F.split(F.lower(words), r"[^\p{L}\p{N}]+"))
