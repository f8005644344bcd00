"""Strict payload rules on hand-written values (all payloads here are made up for the test)."""

import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions import payload as P
from tidewater.functions.text import tokens
from tidewater.plans import logs
from tidewater.sources.topics import RECORD_SCHEMA

CASES = [
    ('{"log_event":"FATAL"}', "fatal"),
    ('  {"log_event":"FATAL"}\n', "fatal"),
    ('{"log_event":"INFO"}', "other"),
    ('{"log_event":"fatal"}', "other"),
    ('{"log_event":" FATAL"}', "other"),
    ('{"log_event":5}', "other"),
    ('{"log_event":["FATAL"]}', "other"),
    ('{"log_event":{"v":"FATAL"}}', "other"),
    ('{"log_event":true}', "other"),
    ('{"log_event":"INFO","log_event":"FATAL"}', "fatal"),
    ('{"log_event":"FATAL","log_event":"INFO"}', "other"),
    ('{"log_event":"FATAL","msg":"a } brace"}', "fatal"),
    ('{"log_event":"FATAL","ctx":{"a":[1,{"b":"]"}]}}', "fatal"),
    ('{"log_event":"FATAL"} x', "malformed"),
    ('{"log_event":"FATAL"}}', "malformed"),
    ('{"log_event":"FATAL"}{"a":1}', "malformed"),
    ('{"log_event":"FATAL"},', "malformed"),
    ('{"log_event":"FATAL",}', "malformed"),
    ("{'log_event':'FATAL'}", "malformed"),
    ('{"log_event":"FATAL"', "malformed"),
    ('{"log_event":"FATAL","n":NaN}', "malformed"),
    ('{"log_event":"FATAL","n":01}', "malformed"),
    ('[{"log_event":"FATAL"}]', "malformed"),
    ('42', "malformed"),
    ('null', "malformed"),
    ('"FATAL"', "malformed"),
    ('not json', "malformed"),
    ('', "empty"),
    ('   ', "empty"),
    ('\t\n', "empty"),
    (None, "empty"),
    ('{"x":1}', "missing_field"),
    ('{"log_event":null}', "missing_field"),
    ('{"LOG_EVENT":"FATAL"}', "missing_field"),
    ('{"a":{"log_event":"FATAL"}}', "missing_field"),
    ('{"log_event":"FATAL","log_event":null}', "missing_field"),
]


def python_rule(v):
    if v is None or v.strip() == "":
        return "empty"
    try:
        o = json.loads(v, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"
    if o.get("log_event") is None:
        return "missing_field"
    return "fatal" if o["log_event"] == "FATAL" else "other"


@pytest.mark.parametrize("value,expected", CASES)
def test_python_statement_agrees(value, expected):
    assert python_rule(value) == expected


def test_classification(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "v string")
    pv = P.parse_object("v")
    out = df.select("v", P.reject_reason("v", pv).alias("reason"),
                    P.is_level(pv).alias("fatal")).collect()
    for (v, expected), r in zip(CASES, out):
        got = r.reason or ("fatal" if r.fatal else "other")
        assert got == expected, v


def test_member_types(spark):
    v = '{"s":"x","i":12,"f":1.0,"e":1e3,"b":true,"n":null,"o":{},"a":[],"big":123456789012345678901}'
    df = spark.createDataFrame([(v,)], "v string").select("v", P.parse_object("v").alias("pv"))
    r = df.select(*[P.json_type(P.member("pv", k), F.col("v"), F.lit(k)).alias(k)
                    for k in ("s", "i", "f", "e", "b", "n", "o", "a", "big")],
                  P.int64_member("pv", "i").alias("i64"), P.int64_member("pv", "f").alias("f64"),
                  P.number_member("pv", "f").alias("fnum"), P.string_member("pv", "i").alias("istr"),
                  P.string_member("pv", "s").alias("sstr")).first()
    assert [r.s, r.i, r.f, r.e, r.b, r.n, r.o, r.a, r.big] == [
        "string", "integer", "number", "number", "boolean", "null", "object", "array", "integer"]
    assert (r.i64, r.f64, r.fnum, r.istr, r.sstr) == (12, None, 1.0, None, "x")


TOKEN_CASES = [
    ("Hello, hello WORLD", ["hello", "hello", "world"]),
    (" lead", ["", "lead"]),
    ("trail!", ["trail"]),
    ("", [""]),
    ("!!!", []),
    ("Été straße_1 don't", ["été", "straße_1", "don", "t"]),
    ("hello 3.14", ["hello", "3", "14"]),
    ("ΟΔΟΣ", ["οδος"]),
    ("été", ["été"]),
    ("a‍b c", ["a‍b", "c"]),
    ("\tx\t", ["", "x"]),
]


def test_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES] + [(None,)], "t string")
    got = [r.tok for r in df.select(tokens("t").alias("tok")).collect()]
    assert got == [e for _, e in TOKEN_CASES] + [None]


def random_payloads(n=600, seed=7):
    """Random JSON-like payloads with common corruptions (made up for the test)."""
    import random
    rnd = random.Random(seed)
    words = ["FATAL", "INFO", "fatal", " FATAL", "Wärme", "é\\u00e9", "a}b", "x]y", 'q\\"uote', "🙂"]

    def value(depth=0):
        k = rnd.randint(0, 7 if depth < 2 else 4)
        if k == 0:
            return json.dumps(rnd.choice(words), ensure_ascii=rnd.random() < 0.5)
        if k == 1:
            return str(rnd.randint(-10**20, 10**20))
        if k == 2:
            return rnd.choice(["1.0", "-0.5", "1e3", "2E-2", "0", "true", "false", "null"])
        if k == 3:
            return '"' + rnd.choice(words) + '"'
        if k in (4, 5):
            return obj(depth + 1)
        return "[" + ",".join(value(depth + 1) for _ in range(rnd.randint(0, 3))) + "]"

    def obj(depth=0):
        names = ["log_event", "svc", "msg", "bytes", "LOG_EVENT", "a"]
        members = [f'"{rnd.choice(names)}":{value(depth)}' for _ in range(rnd.randint(0, 4))]
        if rnd.random() < 0.5:
            members.insert(rnd.randint(0, len(members)), f'"log_event":{value(depth + 2)}')
        return "{" + rnd.choice([",", ", "]).join(members) + "}"

    out = []
    for _ in range(n):
        s = obj()
        m = rnd.randint(0, 11)
        if m == 1:
            s = s + rnd.choice([" x", "}", "]", ",", "{}", ' "t"', "\\n\\t"])
        elif m == 2 and s.endswith("}") and len(s) > 2:
            s = s[:-1] + ",}"
        elif m == 3:
            s = s.replace('"', "'")
        elif m == 4:
            s = "[" + s + "]"
        elif m == 5:
            s = s[: rnd.randint(0, len(s))]
        elif m == 6:
            s = rnd.choice([" ", "\\t", "\\n"]) + s + rnd.choice([" ", "\\r\\n", ""])
        out.append(s)
    return out


def test_random_payloads_match_python(spark):
    vals = random_payloads()
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    pv = P.parse_object("v")
    out = df.select(P.reject_reason("v", pv).alias("reason"), P.is_level(pv).alias("fatal")).collect()
    mismatches = [(v, python_rule(v), r.reason or ("fatal" if r.fatal else "other"))
                  for v, r in zip(vals, out)
                  if python_rule(v) != (r.reason or ("fatal" if r.fatal else "other"))]
    assert not mismatches, mismatches[:5]


def test_types_of_very_long_numbers(spark):
    from tidewater.plans.logs import payload_field_profile
    text = ('{"long": ' + "7" * 42 + ', "whole": 10000000000000000000.0, "big": 10000000000000000000, "e": 1e5, "e": 12.0,'
            ' "f": 3, "f": 1E4, "a.b": -' + "3" * 50 + "}")
    df = spark.createDataFrame([("t", 0, 1, bytearray(text.encode()))], "topic string, partition int, offset long, value binary")
    assert {(r.field, r.json_type) for r in payload_field_profile(df).collect()} == {
        ("long", "integer"), ("whole", "number"), ("big", "integer"), ("e", "number"), ("f", "number"), ("a.b", "integer")}


def test_fields_are_counted_without_a_row_for_each_record(spark):
    from tidewater.plans.logs import payload_field_profile
    rows = [("t", 0, offset, bytearray(b'{"a": 1}')) for offset in [*range(60, 200), 61, 130]] + [("t", 1, 61, bytearray(b'{"a": 2}'))]
    profile = payload_field_profile(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary"))
    assert [tuple(r) for r in profile.collect()] == [("a", "integer", 141)]
    shuffled = [x for x in profile._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hash" in x]
    assert shuffled and not any("offset" in x for x in shuffled)


def test_rejects_parse_each_payload_once(spark, capsys):
    # Payloads made up for the test; the fourth has a level that is no string, which is not a reject.
    payloads = [b'{"log_event":"FATAL"}', b"", b'{"log_event":', b'{"log_event":7}', b'{"svc":"a"}', b'{"log_event":null}', None]
    rejected = logs.rejected_payloads(spark.createDataFrame(
        [(None, value, "t", 0, number, None, 0) for number, value in enumerate(payloads)], RECORD_SCHEMA))
    rejected.explain()
    assert capsys.readouterr().out.count("parseJson(") == 1
    assert {r.offset: (r.reason, r.value_text) for r in rejected.collect()} == {
        1: ("empty", ""), 2: ("malformed", '{"log_event":'), 4: ("missing_field", '{"svc":"a"}'),
        5: ("missing_field", '{"log_event":null}'), 6: ("empty", None)}
