"""Availability, stack traces and daily traffic against plain-Python statements of the same rules."""

import re
from collections import Counter, defaultdict

import brute as B
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from support import to_py
from test_logs import logs_df, recs

from tidewater.plans import services


def plain_availability(rows, failed):
    keys = defaultdict(list)
    for r in rows:
        if r["key"] is not None and r["timestampType"] != -1 and B.is_str(B.obj(r["value"]), "log_event"):
            keys[B.text(r["key"])].append((B.us(r["timestamp"]), r["partition"], r["offset"], failed(r)))
    for key, records in keys.items():
        records.sort()
        since, outages = None, []
        for time, _, _, bad in records:
            if bad and since is None:
                since = time
            elif not bad and since is not None:
                outages.append(time - since)
                since = None
        if since is not None:
            outages.append(records[-1][0] - since)
        observed = records[-1][0] - records[0][0]
        yield key, (len(records), len(outages), sum(outages) // 1000, max(outages, default=0) // 1000, observed // 1000), \
            1 - sum(outages) / observed if observed else None


@pytest.mark.parametrize("stretch_s,batch_rows", [(3600, 10_000), (10_000_000, 7), (60, 10_000)])
def test_instance_availability(spark, tables, stretch_s, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    tests = [(None, B.is_fatal), (lambda key, value: F.octet_length(value) % 3 > 0, lambda r: len(r["value"]) % 3 > 0)]
    for failed, plain in tests:
        found = {r[0]: (tuple(r)[1:-1], r.availability)
                 for r in services.instance_availability(logs_df(spark, tables), failed, stretch_s).collect()}
        expected = {k: (numbers, share) for k, numbers, share in plain_availability(recs(tables), plain)}
        assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
        assert all(found[k][1] == pytest.approx(v[1]) for k, v in expected.items())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stack_trace_hotspots(spark, tables):
    frames, records, top, places, svcs = Counter(), Counter(), Counter(), defaultdict(set), defaultdict(set)
    for r in recs(tables):
        o = B.obj(r["value"])
        if not B.is_str(o, "msg"):
            continue
        found = [m.groups() for line in o["msg"].split("\n")
                 if (m := re.fullmatch(r"[\t-\r ]*at ([^\s()]+)\(([^()]*)\)[\t-\r ]*", line, re.ASCII))]
        records.update({f for f, _ in found})
        frames.update(f for f, _ in found)
        top.update(f for f, _ in found[:1])
        for f, place in found:
            places[f].add(place)
            svcs[f] |= {o["svc"]} if B.is_str(o, "svc") else set()
    expected = {(f, n, frames[f], top[f], len(places[f]), len(svcs[f])) for f, n in records.items()}
    df = services.stack_trace_hotspots(services.stack_frames(logs_df(spark, tables)))
    assert {tuple(r) for r in df.collect()} == expected and expected


def test_frames_of_another_format(spark, tables):
    """A made-up format: every word with a colon is a frame."""
    def colons(message):
        return [tuple(w.split(":", 1)) for w in message.split() if ":" in w]

    found = services.stack_frames(logs_df(spark, tables), colons).collect()
    expected = [(r["offset"], k, *f) for r in recs(tables) if B.is_str(B.obj(r["value"]), "msg")
                for k, f in enumerate(colons(B.obj(r["value"])["msg"]))]
    assert sorted((r.offset, r.depth, r.function, r.place) for r in found) == sorted(expected)


def test_service_daily_rollup(spark, tables):
    groups = defaultdict(list)
    for r in recs(tables):
        o = B.obj(r["value"])
        if B.is_str(o, "svc") and r["timestampType"] != -1:
            groups[str(B.from_us(B.us(r["timestamp"])).date()), o["svc"]].append((r["key"], B.number(o, "latency_ms")))
    summaries = services.hourly_summaries(logs_df(spark, tables))
    found = {(r["day"], r["svc"]): r for r in to_py(services.service_daily_rollup(summaries))}
    assert set(found) == set(groups)
    for k, members in groups.items():
        r, keys, values = found[k], {m[0] for m in members} - {None}, sorted(m[1] for m in members if m[1] is not None)
        assert (r["records"], r["latencies"]) == (len(members), len(values))
        assert abs(r["instances"] - len(keys)) <= max(1, 0.05 * len(keys))
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            if not values:
                assert r[name] is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(i - q * len(values)) <= 1 + 0.01 * len(values) for i in ranks)


def test_frames_come_a_few_messages_at_a_time():
    # Made-up traces.
    messages = [f"failed\n at shop.Cart.add(Cart.java:{i})\n at shop.Main.run(Main.java:1)" for i in range(1000)]
    batch = pa.record_batch({"topic": ["t"] * 1000, "partition": [0] * 1000, "offset": list(range(1000)), "svc": ["s"] * 1000,
                             "msg": messages})
    tables = list(services.frame_tables(batch, services.java_frames))
    assert max(t.num_rows for t in tables) <= 2 * services.TRACES_AT_ONCE < 2000
    found = pa.concat_tables(tables).to_pylist()
    assert [(r["offset"], r["depth"], r["place"]) for r in found] == [
        x for i in range(1000) for x in ((i, 0, f"Cart.java:{i}"), (i, 1, "Main.java:1"))]
