"""Word tokens of text lines.

A line is lower-cased (Unicode full mapping, final sigma included) and split
at maximal runs of non-word characters.  Word characters are Unicode
Alphabetic, marks (Mn, Mc, Me), decimal digits, connector punctuation and the
two join controls U+200C/U+200D -- exactly ``\\w`` of a Unicode-aware regex,
so the split is ``(?U)\\W+``.

Empty pieces follow the rules of a classic regex split: a line that starts
with a non-word character and holds a word character gets a leading empty
token; the empty line is one empty token; trailing and all-separator pieces
are dropped.  Only the first and last pieces of a split can be empty, so the
surviving pieces keep their split index as their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_WORD = r"(?U)\W+"
WORD_CHAR = r"(?U)\w"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: Column | str) -> Column:
    return F.lower(_c(text))


def tokens(text: Column | str) -> Column:
    """Array of the line's tokens (null for a null line)."""
    low = lower_text(text)
    pieces = F.split(low, NON_WORD)
    has_word = F.regexp_like(low, F.lit(WORD_CHAR))
    kept = F.filter(pieces, lambda p, i: (p != "") | ((i == 0) & has_word))
    return F.when(low.isNull(), F.lit(None)) \
        .when(low == "", F.array(F.lit(""))) \
        .otherwise(kept)


def explode_tokens(df: DataFrame, text: str = "text", position: str = "position",
                   word: str = "word") -> DataFrame:
    """One row per token: the input's other columns plus ``position`` and ``word``."""
    others = [c for c in df.columns if c != text]
    return df.select(*others, F.posexplode(tokens(text)).alias(position, word))
