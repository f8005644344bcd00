"""Message patterns and outages against plain-Python statements of the same rules."""

import bisect
import re
from collections import Counter, defaultdict

import brute as B
import pytest
from support import to_py
from test_logs import logs_df, recs

from tidewater.plans import incidents


def test_log_patterns(spark, tables):
    groups = defaultdict(list)
    for r in recs(tables):
        o = B.obj(r["value"])
        if B.is_str(o, "log_event") and B.is_str(o, "msg"):
            words = [w for w in re.split("[\x09-\x0d ]+", o["msg"].split("\n")[0]) if w]
            pattern = " ".join("<*>" if re.search("[0-9]", w) else w for w in words)
            groups[o["log_event"], pattern].append((o, r))
    expected = {}
    for k, members in groups.items():
        times = [B.us(r["timestamp"]) for _, r in members if r["timestampType"] != -1]
        services = {o["svc"] for o, _ in members if B.is_str(o, "svc")}
        expected[k] = (len(members), len(services), min(times, default=None), max(times, default=None))
    got = {(r["log_event"], r["pattern"]): (r["records"], r["services"], r["first_seen"], r["last_seen"])
           for r in to_py(incidents.log_patterns(logs_df(spark, tables)))}
    assert got == expected


def test_fatal_outages(spark, tables):
    dated = [r for r in recs(tables) if r["key"] is not None and r["timestampType"] != -1]
    times = defaultdict(set)
    for r in dated:
        times[B.text(r["key"])].add(B.us(r["timestamp"]))
    newest, quiet, expected = max(t for ts in times.values() for t in ts), 3600 * B.S, set()
    ordered = {k: sorted(ts) for k, ts in times.items()}
    for r in filter(B.is_fatal, dated):
        key, t = B.text(r["key"]), B.us(r["timestamp"])
        later = ordered[key][bisect.bisect_right(ordered[key], t):]
        if t + quiet < newest and not (later and later[0] <= t + quiet):
            expected.add((key, t, later[0] if later else None, (later[0] - t) // 1000 if later else None))
    found = to_py(incidents.fatal_outages(logs_df(spark, tables), chunk_s=7200))
    assert {tuple(r.values()) for r in found} == expected and len(found) == len(expected)


def pattern_of(o):
    words = [w for w in re.split("[\x09-\x0d ]+", o["msg"].split("\n")[0]) if w]
    return " ".join("<*>" if re.search("[0-9]", w) else w for w in words)


def test_fatal_incidents(spark, tables):
    counts = B.fatal_window_counts(recs(tables))
    usual = sum(counts.values()) / len(counts)
    for factor in (1, 2):
        spans = []
        for start in sorted(s for s, n in counts.items() if n >= factor * usual):
            if spans and start <= spans[-1][1]:
                spans[-1][1:] = [start + 180 * B.S, spans[-1][2] + 1, max(spans[-1][3], counts[start])]
            else:
                spans.append([start, start + 180 * B.S, 1, counts[start]])
        expected = set()
        for span in spans:
            inside = [B.obj(r["value"]) for r in recs(tables) if B.is_fatal(r) and span[0] <= B.us(r["timestamp"]) < span[1]]
            services = Counter(o["svc"] for o in inside if B.is_str(o, "svc"))
            top = min(services, key=lambda s: (-services[s], s), default=None)
            expected.add((*span, len(inside), len(services), top))
        found = to_py(incidents.fatal_incidents(logs_df(spark, tables), factor))
        assert {tuple(r.values()) for r in found} == expected and len(found) == len(expected)
        assert expected or factor > 1


def test_failure_precursors(spark, tables):
    dated = [r for r in recs(tables) if r["key"] is not None and r["timestampType"] != -1]
    failures = defaultdict(list)
    for r in filter(B.is_fatal, dated):
        failures[B.text(r["key"])].append(B.us(r["timestamp"]))
    for lead in (1800, 60_000):
        seen, followed = Counter(), Counter()
        for r in dated:
            o = B.obj(r["value"])
            if not B.is_fatal(r) and B.is_str(o, "log_event") and B.is_str(o, "msg"):
                t = B.us(r["timestamp"])
                seen[pattern_of(o)] += 1
                followed[pattern_of(o)] += any(t < f <= t + lead * B.S for f in failures[B.text(r["key"])])
        usual = sum(followed.values()) / sum(seen.values())
        found = {r.pattern: r for r in incidents.failure_precursors(logs_df(spark, tables), lead).collect()}
        assert {p: (r.records, r.followed) for p, r in found.items()} == {p: (n, followed[p]) for p, n in seen.items()}
        for p, r in found.items():
            assert r.share == followed[p] / seen[p]
            assert r.lift == pytest.approx(r.share / usual) if usual else r.lift is None
