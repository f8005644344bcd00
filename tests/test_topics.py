"""Topic-health and consumer-position jobs against plain-Python statements."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import brute as B
import pytest
from support import to_py
from tidewater.plans import topics
from tidewater.sources.offsets import OFFSETS_SCHEMA, read_offsets
from tidewater.sources.topics import read_topic

NAMES = ("log_records", "mirror_records", "text_lines")


def dfs(spark, tables, names=NAMES):
    return [read_topic(spark, os.path.join(tables, f"{n}.parquet")) for n in names]


def raws(tables, names=NAMES):
    out = []
    for n in names:
        out += B.load(os.path.join(tables, f"{n}.parquet"))
    return out


def commits_df(spark, tables):
    return read_offsets(spark, os.path.join(tables, "consumer_offsets.parquet"))


def test_partition_offset_report(spark, tables):
    rows = raws(tables)
    per = defaultdict(list)
    for r in rows:
        per[(r["topic"], r["partition"])].append(r["offset"])
    exp = {}
    for k, offs in per.items():
        d = set(offs)
        exp[k] = (len(offs), len(d), min(d), max(d), max(d) - min(d) + 1 - len(d), len(offs) - len(d))
    got = {(r["topic"], r["partition"]): (r["rows"], r["records"], r["min_offset"], r["max_offset"],
                                          r["missing"], r["repeated_rows"])
           for r in to_py(topics.partition_offset_report(*dfs(spark, tables)))}
    assert got == exp


def test_out_of_order_report(spark, tables):
    rs = B.distinct(raws(tables))
    exp = {}
    cur = {}
    for r in rs:
        k = (r["topic"], r["partition"])
        t = B.us(r["timestamp"])
        e = exp.setdefault(k, [0, 0, 0, 0])
        e[0] += 1
        if k in cur and t < cur[k]:
            e[1] += 1
            e[2] = max(e[2], (cur[k] - t) // 1000)
        e[3] += r["timestampType"] == -1
        cur[k] = max(cur.get(k, t), t)
    got = {(r["topic"], r["partition"]): [r["records"], r["out_of_order"], r["max_lateness_ms"],
                                          r["no_timestamp"]]
           for r in to_py(topics.out_of_order_report(*dfs(spark, tables)))}
    assert got == exp


def test_key_partition_spread(spark, tables):
    rs = B.distinct(raws(tables, NAMES[:2]))
    parts, n = defaultdict(set), defaultdict(int)
    for r in rs:
        if r["key"] is not None:
            parts[(r["topic"], r["key"])].add(r["partition"])
            n[(r["topic"], r["key"])] += 1
    exp = {(t, B.text(k)): (len(p), n[(t, k)]) for (t, k), p in parts.items() if len(p) >= 2}
    got = {(r["topic"], r["key"]): (r["partitions"], r["records"])
           for r in to_py(topics.key_partition_spread(*dfs(spark, tables, NAMES[:2])))}
    assert got == exp


def test_consumer_positions(spark, tables):
    commits = B.load(os.path.join(tables, "consumer_offsets.parquet"))
    rs = B.distinct(raws(tables))
    last = B.group_last_commit(commits)
    per = defaultdict(list)
    for r in rs:
        per[(r["topic"], r["partition"])].append(r["offset"])
    exp = {}
    for (g, t, p), c in last.items():
        offs = per.get((t, p), [])
        exp[(g, t, p)] = (c["committed_offset"], (max(offs) + 1) if offs else None,
                          sum(o >= c["committed_offset"] for o in offs))
    got = {(r["group_id"], r["topic"], r["partition"]): (r["committed_offset"], r["end_offset"],
                                                         r["lag_records"])
           for r in to_py(topics.consumer_lag(commits_df(spark, tables), *dfs(spark, tables)))}
    assert got == exp
    seen, uniq = set(), []
    for c in commits:
        k = tuple(sorted(c.items()))
        if k not in seen:
            seen.add(k)
            uniq.append(c)
    exp_rw = set()
    for k, cs in B.by_key(uniq, ["group_id", "topic", "partition"]).items():
        cs.sort(key=lambda c: (c["commit_time"], c["committed_offset"]))
        for a, b in zip(cs, cs[1:]):
            if b["committed_offset"] < a["committed_offset"]:
                exp_rw.add((*k, b["committed_offset"], a["committed_offset"]))
    got_rw = {(r["group_id"], r["topic"], r["partition"], r["committed_offset"], r["previous_offset"])
              for r in to_py(topics.commit_rewinds(commits_df(spark, tables)))}
    assert got_rw == exp_rw
    for group in ("fatal-window-app", "merge-app", "word-count-app"):
        mine = {(t, p): c for (g, t, p), c in last.items() if g == group}
        group_topics = {t for t, _ in mine}
        exp_r = {(r["topic"], r["partition"], r["offset"]) for r in rs if r["topic"] in group_topics
                 and r["offset"] >= mine.get((r["topic"], r["partition"]), {"committed_offset": -1})
                 ["committed_offset"]}
        got_r = {(r["topic"], r["partition"], r["offset"]) for r in to_py(
            topics.resume_from_commits(commits_df(spark, tables), dfs(spark, tables), group))}
        assert got_r == exp_r, group


def test_consumer_time_lag(spark, tables):
    commits = B.load(os.path.join(tables, "consumer_offsets.parquet"))
    rs = B.distinct(raws(tables))
    per = defaultdict(list)
    for r in rs:
        per[(r["topic"], r["partition"])].append(r)
    exp = {}
    for (g, t, p), c in B.group_last_commit(commits).items():
        prs = sorted(per.get((t, p), []), key=lambda r: r["offset"])
        read = [r for r in prs if r["offset"] < c["committed_offset"]]
        if not prs or not read:
            lag = None
        elif read[-1]["offset"] >= prs[-1]["offset"]:
            lag = 0
        else:
            lag = (B.us(prs[-1]["timestamp"]) - B.us(read[-1]["timestamp"])) // 1000
        exp[(g, t, p)] = lag
    got = {(r["group_id"], r["topic"], r["partition"]): r["time_lag_ms"]
           for r in to_py(topics.consumer_time_lag(commits_df(spark, tables), *dfs(spark, tables)))}
    assert got == exp


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_delivery_audit(spark, tables, chunk):
    offsets = defaultdict(list)
    for r in B.distinct(raws(tables)):
        offsets[r["topic"], r["partition"]].append(r["offset"])
    logged = B.load(os.path.join(tables, "consumer_offsets.parquet"))
    # Positions made up for the test, back and forth after the last commits.
    later = max(c["commit_time"] for c in logged)
    rng = random.Random(1)
    for c in list(logged):
        read = offsets[c["topic"], c["partition"]]
        logged += [c | {"commit_time": later + dt.timedelta(seconds=k), "committed_offset": rng.choice(read) + rng.randrange(2)}
                   for k in range(1, 4)]
    commits = B.by_key(logged, ["group_id", "topic", "partition"])
    expected = {}
    for k, group in commits.items():
        times, position = Counter(), -1
        for _, offset in sorted({(c["commit_time"], c["committed_offset"]) for c in group}):
            times.update(o for o in offsets[k[1:]] if position <= o < offset)
            position = offset
        expected[k] = (len(times), sum(times.values()), sum(n > 1 for n in times.values()), max(times.values(), default=0))
    found = topics.delivery_audit(spark.createDataFrame(logged, OFFSETS_SCHEMA), *dfs(spark, tables), chunk=chunk).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)
    assert any(v[2] for v in expected.values())
