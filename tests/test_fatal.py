"""FATAL window jobs against plain-Python statements of the same rules."""

import os
from collections import Counter

import brute as B
from support import to_py
from tidewater.plans import fatal
from tidewater.sources.topics import read_topic

S = B.S


def logs(spark, tables, name="log_records"):
    return read_topic(spark, os.path.join(tables, f"{name}.parquet"))


def rows(tables, name="log_records"):
    return B.load(os.path.join(tables, f"{name}.parquet"))


def test_fatal_window_counts(spark, tables):
    got = {r["window_start"]: r["count"] for r in to_py(fatal.fatal_window_counts(logs(spark, tables)))}
    assert got == B.fatal_window_counts(rows(tables)) and got


def test_grace_window_counts(spark, tables):
    got = {r["window_start"]: r["count"]
           for r in to_py(fatal.fatal_window_counts(logs(spark, tables), grace_s=600))}
    assert got == B.fatal_window_counts(rows(tables), grace=600)


def test_alerts_are_a_subset(spark, tables):
    df = logs(spark, tables)
    base = {r["window_start"]: r["count"] for r in to_py(fatal.fatal_window_counts(df))}
    for th in (1, 3):
        got = {r["window_start"]: r["count"] for r in to_py(fatal.fatal_alert_windows(df, th))}
        assert got == {k: v for k, v in base.items() if v >= th}


def test_output_records(spark, tables):
    import json
    out = to_py(fatal.fatal_window_output_records(logs(spark, tables)))
    exp = B.fatal_window_counts(rows(tables))
    assert len(out) == len(exp)
    for r in out:
        k, v = json.loads(r["key"]), json.loads(r["value"])
        assert list(k) == ["window_start", "window_end", "window_start_ins", "window_end_ins", "key"]
        assert k["key"] == "value" and " " not in r["key"]
        assert v == {"count": exp[k["window_start"] * 1000]}
        assert k["window_end"] - k["window_start"] == 180_000
        start = B.from_us(k["window_start"] * 1000).strftime("%Y-%m-%dT%H:%M:%SZ")
        assert k["window_start_ins"] == start


def test_updates_and_late_flags(spark, tables):
    df = logs(spark, tables)
    f = [r for r in B.distinct(rows(tables)) if B.is_fatal(r)]
    sts = B.stream_times(f)
    grace = (86400 - 180) * S
    exp_upd, exp_late, running = {}, {}, Counter()
    for r, st in zip(f, sts):
        for s in B.windows(B.us(r["timestamp"]), 180 * S, 60 * S):
            exp_late[(r["partition"], r["offset"], s)] = s + 180 * S <= st
            if s + 180 * S + grace > st:
                running[s] += 1
                exp_upd[(r["partition"], r["offset"], s)] = running[s]
    got = {(r["partition"], r["offset"], r["window_start"]): (r["count"], r["key"])
           for r in to_py(fatal.fatal_window_updates(df))}
    assert {k: v[0] for k, v in got.items()} == exp_upd
    k0 = next(iter(got))
    assert got[k0][1] == f"[value@{k0[2] // 1000}/{k0[2] // 1000 + 180000}]"
    late = {(r["partition"], r["offset"], r["window_start"]): r["late"]
            for r in to_py(fatal.late_record_windows(df))}
    assert late == exp_late


def test_total_and_records(spark, tables):
    df = logs(spark, tables)
    f = [r for r in B.distinct(rows(tables)) if B.is_fatal(r)]
    assert to_py(fatal.fatal_total(df)) == [{"key": "value", "count": len(f)}]
    got = to_py(fatal.fatal_records(df))
    assert sorted((r["partition"], r["offset"], r["value"]) for r in got) == \
        sorted((r["partition"], r["offset"], r["value"]) for r in f)


def test_counts_by_key_window(spark, tables):
    f = [r for r in B.distinct(rows(tables)) if B.is_fatal(r)]
    exp = B.window_counts(f, 180 * S, 60 * S, 0, group=lambda r: B.text(r["key"]))
    exp = {k: v for k, v in exp.items() if k[0] is not None}
    got = {(r["key"], r["window_start"]): r["count"]
           for r in to_py(fatal.fatal_counts_by_key_window(logs(spark, tables)))}
    assert got == exp


def test_merged(spark, tables):
    both = B.distinct(rows(tables) + rows(tables, "mirror_records"))
    f = [r for r in both if B.is_fatal(r)]
    exp = {s: c for (_, s), c in B.window_counts(f, 180 * S, 60 * S, 0).items()}
    got = {r["window_start"]: r["count"] for r in to_py(
        fatal.merged_fatal_window_counts(logs(spark, tables), logs(spark, tables, "mirror_records")))}
    assert got == exp


def test_count_anomalies(spark, tables):
    import math
    from tidewater.plans import logs as L
    counts = B.fatal_window_counts(rows(tables))
    lo, hi = min(counts), max(counts)
    grid = {s: counts.get(s, 0) for s in range(lo, hi + 1, 60 * S)}
    slot = {s: (B.from_us(s).hour * 60 + B.from_us(s).minute) // 60 for s in grid}
    seen = {}
    exp = {}
    for s in sorted(grid):
        # The two windows before this one share records with it.
        prev = [c for t, c in seen.setdefault(slot[s], []) if t <= s - 180 * S]
        if prev:
            mean = sum(prev) / len(prev)
            sd = math.sqrt(sum((x - mean) ** 2 for x in prev) / len(prev))
        else:
            mean = sd = None
        flag = bool(len(prev) >= 60 and sd and abs(grid[s] - mean) >= 3 * sd)
        exp[s] = (grid[s], mean, sd, len(prev), flag)
        seen[slot[s]].append((s, grid[s]))
    got = {r["window_start"]: r for r in to_py(L.fatal_count_anomalies(logs(spark, tables)))}
    assert set(got) == set(exp)
    for s, r in got.items():
        c, mean, sd, n, flag = exp[s]
        assert r["count"] == c and r["history"] == n
        tie = sd and abs(abs(c - mean) - 3 * sd) < 1e-9  # exactly at the threshold
        assert tie or r["anomaly"] == flag
        if mean is None:
            assert r["expected"] is None
        else:
            assert math.isclose(r["expected"], mean) and math.isclose(r["stddev"], sd, abs_tol=1e-9)
