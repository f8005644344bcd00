"""Strict JSON log payloads as column expressions.

A payload is *usable* when its text is exactly one JSON object with only JSON
whitespace around it.  ``try_parse_json`` gives a VARIANT that is strict about
quotes, commas, numbers and control characters, and keeps the last of repeated
member names (with ``spark.sql.variant.allowDuplicateKeys``); it does accept
text after the first value, so :func:`single_object` checks that the object
closes at the end of the text.

Everything here is a built-in expression: parsing stays in the JVM, inside
whole-stage code generation, and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's four whitespace characters (RFC 8259): space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Reasons a payload cannot be evaluated, in the order they are tested.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_TYPE = "bad_type"

# Every JSON string literal, escapes included (possessive, so it never backtracks).
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_trim(text: Column | str) -> Column:
    return F.btrim(_c(text), F.lit(JSON_WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Null, empty, or only whitespace (Unicode White_Space)."""
    t = _c(text)
    return t.isNull() | F.regexp_like(t, F.lit(r"(?U)^\s*$"))


def _depth_step(ch: Column) -> Column:
    return F.when(ch.isin("{", "["), 1).otherwise(-1)


def single_object(text: Column | str) -> Column:
    """True when the text's first top-level JSON value is an object that ends the text.

    The trimmed text must start with ``{`` and end with ``}``.  When that
    last ``}`` is the only one in the text, a successful parse can only end
    there, so the common flat payload is settled by counting braces.
    Otherwise string literals are blanked out and the brackets left over are
    examined: a flat object leaves exactly ``{}``, and nested payloads get a
    walk over their brackets, where the depth must return to zero exactly
    once, at the last bracket.  Used together
    with a successful parse, this rejects trailing text, a second value and
    stray brackets.  It runs before the parse, so text that fails it is
    never parsed.
    """
    t = json_trim(text)
    closes = F.length(t) - F.length(F.replace(t, F.lit("}"), F.lit("")))
    brackets = F.regexp_replace(F.regexp_replace(t, F.lit(_STRING_LITERAL), F.lit('""')),
                                F.lit(r"[^\[\]{}]"), F.lit(""))
    walk = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, ch: F.struct(
            (acc["d"] + _depth_step(ch)).alias("d"),
            (acc["z"] + F.when(acc["d"] + _depth_step(ch) == 0, 1).otherwise(0)).alias("z")),
    )
    return (F.when(~(t.startswith("{") & t.endswith("}")), F.lit(False))
            .when(closes == 1, F.lit(True))
            .when(brackets == "{}", F.lit(True))
            .otherwise((walk["z"] == 1) & (walk["d"] == 0)))


def parse_object(text: Column | str) -> Column:
    """VARIANT of a strict single JSON object, else null (never an error)."""
    t = _c(text)
    return F.when(single_object(t), F.try_parse_json(t))


def member(pv: Column | str, name: str) -> Column:
    """Top-level member as a VARIANT; SQL null when absent."""
    return F.variant_get(_c(pv), f"$.{name}", "variant")


def written_as_integer(text: Column, name: Column) -> Column:
    """Whether the number that a JSON text holds under a top-level name has no fraction or exponent."""
    numbers = F.map_entries(F.from_json(text, "map<string,string>"))  # a float keeps its point, an integer its digits
    last = F.element_at(F.filter(numbers, lambda e: e.key == name), -1)
    return last.value.rlike("^-?[0-9]+$")


def json_type(v: Column, text: Column, name: Column) -> Column:
    """JSON type of a top-level member: string, integer, number, boolean, null, object, array.

    ``integer`` is a number written without fraction or exponent.  The VARIANT
    ``v`` keeps 64-bit integers as BIGINT.  A DOUBLE or a DECIMAL of 19 digits
    or more without scale may have been either, which only the text tells.
    """
    s = F.schema_of_variant(v)
    prec = F.regexp_extract(s, r"^DECIMAL\((\d+),0\)$", 1)
    unclear = (s == "DOUBLE") | F.coalesce(prec.try_cast("int") >= 19, F.lit(False))
    return (F.when(v.isNull(), F.lit(None))
            .when(s == "STRING", "string")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(unclear, F.when(written_as_integer(text, name), "integer").otherwise("number"))
            .when((s == "DOUBLE") | (s == "FLOAT") | s.startswith("DECIMAL"), "number")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("other"))


def string_member(pv: Column | str, name: str) -> Column:
    """Top-level member when it is a JSON string, else null."""
    m = member(pv, name)
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def int64_member(pv: Column | str, name: str) -> Column:
    """Top-level member when it is a JSON integer that fits in 64 bits, else null."""
    m = member(pv, name)
    return F.when(F.schema_of_variant(m).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.variant_get(m, "$", "bigint"))


def number_member(pv: Column | str, name: str) -> Column:
    """Top-level member when it is any JSON number, as a double, else null."""
    m = member(pv, name)
    s = F.schema_of_variant(m)
    return F.when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                  | s.startswith("DECIMAL"), F.variant_get(m, "$", "double"))


def reject_reason(text: Column | str, pv: Column | str, field: str = "log_event") -> Column:
    """Why a payload cannot be evaluated, or null when it can.

    ``empty``: null or blank; ``malformed``: not exactly one JSON object;
    ``missing_field``: the object has no top-level ``field`` or its last
    occurrence is JSON null.  A non-string ``field`` is not a reject here.
    """
    m = member(pv, field)
    return (F.when(is_blank(text), F.lit(REASON_EMPTY))
            .when(_c(pv).isNull(), F.lit(REASON_MALFORMED))
            .when(m.isNull() | F.is_variant_null(m), F.lit(REASON_MISSING_FIELD)))


def may_hold_word(raw_value: Column | str, word: str) -> Column:
    """Cheap, exact pre-filter for "some string in the payload equals ``word``".

    The word appears literally in the raw bytes unless it is spelled with
    ``\\u`` escapes, so either test passing keeps the row for the full parse.
    Invalid bytes never hide ASCII letters, so the raw bytes are searched.
    """
    raw = _c(raw_value).cast("string")
    return F.contains(raw, F.lit(word)) | F.contains(raw, F.lit("\\u"))


def is_level(pv: Column | str, level: str = "FATAL", field: str = "log_event") -> Column:
    """The object's top-level ``field`` is exactly the JSON string ``level``.

    Read as text, a JSON number, boolean, array or object never equals a
    level name, so one extraction is enough and the payload is referenced once.
    """
    got = F.try_variant_get(_c(pv), f"$.{field}", "string")
    return F.coalesce(got == F.lit(level), F.lit(False))
