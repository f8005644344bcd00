"""Log-record jobs against plain-Python statements of the same rules."""

import math
import os
from collections import Counter, defaultdict

import brute as B
from support import to_py
from tidewater.plans import concat, logs
from tidewater.sources.topics import read_topic

S = B.S


def logs_df(spark, tables, name="log_records"):
    return read_topic(spark, os.path.join(tables, f"{name}.parquet"))


def recs(tables, name="log_records"):
    return B.distinct(B.load(os.path.join(tables, f"{name}.parquet")))


def test_level_counts(spark, tables):
    exp = Counter(B.obj(r["value"])["log_event"] for r in recs(tables)
                  if B.is_str(B.obj(r["value"]), "log_event"))
    got = {r["log_event"]: r["count"] for r in to_py(logs.level_counts(logs_df(spark, tables)))}
    assert got == dict(exp)


def test_count_by_key_and_hot_keys(spark, tables):
    rs = recs(tables)
    exp = Counter(B.text(r["key"]) for r in rs if r["key"] is not None)
    df = logs_df(spark, tables)
    assert {r["key"]: r["count"] for r in to_py(logs.count_by_key(df))} == dict(exp)
    hot = {r["key"]: (r["records"], r["share"]) for r in to_py(logs.hot_keys(df, 0.01))}
    exp_hot = {k: v for k, v in exp.items() if v / len(rs) >= 0.01}
    assert {k: v[0] for k, v in hot.items()} == exp_hot
    for k, (n, share) in hot.items():
        assert math.isclose(share, n / len(rs))


def test_level_window_counts(spark, tables):
    rs = [r for r in recs(tables) if B.is_str(B.obj(r["value"]), "log_event")]
    exp = B.window_counts(rs, 180 * S, 60 * S, 0, group=lambda r: B.obj(r["value"])["log_event"])
    got = {(r["log_event"], r["window_start"]): r["count"]
           for r in to_py(logs.level_window_counts(logs_df(spark, tables)))}
    assert got == dict(exp)


def test_fatal_ratio_minute(spark, tables):
    lev, fat = Counter(), Counter()
    for r in recs(tables):
        o = B.obj(r["value"])
        t = B.us(r["timestamp"])
        if B.is_str(o, "log_event") and t >= 0:
            m = t - t % (60 * S)
            lev[m] += 1
            fat[m] += o["log_event"] == "FATAL"
    got = to_py(logs.fatal_ratio_minute(logs_df(spark, tables)))
    assert {r["window_start"]: (r["leveled"], r["fatal"]) for r in got} == \
        {m: (lev[m], fat[m]) for m in lev}
    for r in got:
        assert math.isclose(r["fatal_ratio"], r["fatal"] / r["leveled"])


def test_service_level_daily(spark, tables):
    exp = defaultdict(lambda: [0, 0])
    for r in recs(tables):
        o = B.obj(r["value"])
        if B.is_str(o, "svc") and B.is_str(o, "log_event"):
            k = (B.from_us(B.us(r["timestamp"])).date().isoformat(), o["svc"], o["log_event"])
            exp[k][0] += 1
            exp[k][1] += B.int64(o, "bytes") or 0
    got = {(r["day"], r["svc"], r["log_event"]): [r["records"], r["bytes_total"]]
           for r in to_py(logs.service_level_daily(logs_df(spark, tables)))}
    assert got == dict(exp)


def test_rejects_metrics_and_ingest(spark, tables):
    rs = recs(tables)
    df = logs_df(spark, tables)
    exp = {(r["partition"], r["offset"]): B.reject_reason(r) for r in rs if B.reject_reason(r)}
    got = to_py(logs.payload_rejects(df))
    assert {(r["partition"], r["offset"]): r["reason"] for r in got} == exp
    m = to_py(logs.filter_metrics(df))[0]
    fat = sum(B.is_fatal(r) for r in rs)
    reasons = Counter(exp.values())
    assert m == {"records": len(rs), "fatal": fat, "other": len(rs) - fat - len(exp),
                 "empty": reasons["empty"], "malformed": reasons["malformed"],
                 "missing_field": reasons["missing_field"]}
    valid, quarantine = logs.log_ingest(df)
    got_valid = {(r["partition"], r["offset"]): r for r in to_py(valid)}
    exp_valid = {}
    for r in rs:
        o = B.obj(r["value"])
        if B.is_str(o, "log_event"):
            exp_valid[(r["partition"], r["offset"])] = {
                "key": B.text(r["key"]), "log_event": o["log_event"],
                "svc": o.get("svc") if B.is_str(o, "svc") else None,
                "host": o.get("host") if B.is_str(o, "host") else None,
                "msg": o.get("msg") if B.is_str(o, "msg") else None,
                "bytes": B.int64(o, "bytes"), "latency_ms": B.number(o, "latency_ms"),
                "trace": o.get("trace") if B.is_str(o, "trace") else None}
    assert set(got_valid) == set(exp_valid)
    for k, e in exp_valid.items():
        g = got_valid[k]
        assert {c: g[c] for c in e} == e, k
    q = {(r["partition"], r["offset"]): r["reason"] for r in to_py(quarantine)}
    assert set(q) | set(got_valid) == {(r["partition"], r["offset"]) for r in rs}
    assert all(q[k] == exp.get(k, "bad_type") for k in q)


def test_decode_and_rekey(spark, tables):
    rs = recs(tables)
    df = logs_df(spark, tables)
    got = {(r["partition"], r["offset"]): r for r in to_py(logs.decode_records(df))}
    assert len(got) == len(rs)
    for r in rs:
        g = got[(r["partition"], r["offset"])]
        assert g["key_text"] == B.text(r["key"]) and g["value_text"] == B.text(r["value"])
        for c in ("key", "value"):
            valid = None
            if r[c] is not None:
                try:
                    r[c].decode("utf-8")
                    valid = True
                except UnicodeDecodeError:
                    valid = False
            assert g[f"{c}_valid"] == valid
    rk = {(r["partition"], r["offset"]): r["key"] for r in to_py(logs.rekey_by_service(df))}
    assert rk == {(r["partition"], r["offset"]): (B.obj(r["value"])["svc"]
                  if B.is_str(B.obj(r["value"]), "svc") else None) for r in rs}


def json_type(v):
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if v is None:
        return "null"
    return "object" if isinstance(v, dict) else "array"


def test_payload_field_profile(spark, tables):
    exp = Counter()
    for r in recs(tables):
        o = B.obj(r["value"])
        for k, v in (o or {}).items():
            exp[(k, json_type(v))] += 1
    got = {(r["field"], r["json_type"]): r["records"]
           for r in to_py(logs.payload_field_profile(logs_df(spark, tables)))}
    assert got == dict(exp)


def test_dedup_merge_replay(spark, tables):
    rs = recs(tables)
    df = logs_df(spark, tables)
    assert len(to_py(logs.dedup_replays(df))) == len(rs)
    seen, keep = set(), set()
    for r in rs:
        k = (r["topic"], r["partition"], r["key"], r["value"], r["timestamp"])
        if k not in seen:
            seen.add(k)
            keep.add((r["partition"], r["offset"]))
    got = {(r["partition"], r["offset"]) for r in to_py(logs.dedup_producer_retries(df))}
    assert got == keep
    mirror = recs(tables, "mirror_records")
    merged = to_py(logs.merge_topics(df, logs_df(spark, tables, "mirror_records")))
    assert len(merged) == len(rs) + len(mirror)
    start = B.us(__import__("datetime").datetime(2026, 2, 5, tzinfo=B.dt.timezone.utc))
    exp = set()
    for p, prs in B.by_key(rs, ["partition"]).items():
        first = min((r["offset"] for r in prs if B.us(r["timestamp"]) >= start), default=None)
        if first is not None:
            exp |= {(r["partition"], r["offset"]) for r in prs if r["offset"] >= first}
    got = {(r["partition"], r["offset"]) for r in to_py(logs.replay_from_time(df))}
    assert got == exp


def test_latest_value_per_key(spark, tables):
    best = {}
    for r in recs(tables):
        if r["key"] is None or r["value"] is None:
            continue
        k = (B.text(r["key"]), r["partition"])
        if k not in best or r["offset"] > best[k]["offset"]:
            best[k] = r
    win = {}
    for (k, p), r in best.items():
        if k not in win or (B.us(r["timestamp"]), p) > (B.us(win[k]["timestamp"]), win[k]["partition"]):
            win[k] = r
    got = {r["key"]: (r["partition"], r["offset"], r["value"])
           for r in to_py(logs.latest_value_per_key(logs_df(spark, tables)))}
    assert got == {k: (r["partition"], r["offset"], r["value"]) for k, r in win.items()}


def test_bytes_sum_window(spark, tables):
    f = [r for r in recs(tables) if B.is_fatal(r)]
    sts = B.stream_times(f)
    tot, n = Counter(), Counter()
    for r, st in zip(f, sts):
        for s in B.windows(B.us(r["timestamp"]), 180 * S, 180 * S):
            if s + 180 * S + (86400 - 180) * S > st:
                tot[s] += B.int64(B.obj(r["value"]), "bytes") or 0
                n[s] += 1
    got = {r["window_start"]: (r["total"], r["records"])
           for r in to_py(logs.bytes_sum_window(logs_df(spark, tables)))}
    assert got == {s: (tot[s], n[s]) for s in n}


def test_max_latency_by_key_window(spark, tables):
    mx, n = {}, Counter()
    for r in recs(tables):
        lat = B.number(B.obj(r["value"]), "latency_ms")
        if r["key"] is None or lat is None:
            continue
        for s in B.windows(B.us(r["timestamp"]), 120 * S, 120 * S):
            k = (B.text(r["key"]), s)
            mx[k] = max(mx.get(k, -math.inf), lat)
            n[k] += 1
    got = {(r["key"], r["window_start"]): (r["max_latency_ms"], r["records"])
           for r in to_py(logs.max_latency_by_key_window(logs_df(spark, tables)))}
    assert got == {k: (mx[k], n[k]) for k in n}


def test_approx_jobs(spark, tables):
    rs = recs(tables)
    keys = defaultdict(set)
    lat = defaultdict(list)
    for r in rs:
        t = B.us(r["timestamp"])
        if t < 0:
            continue
        h = t - t % (3600 * S)
        if r["key"] is not None:
            keys[h].add(r["key"])
        o = B.obj(r["value"])
        v = B.number(o, "latency_ms")
        if B.is_str(o, "svc") and v is not None:
            lat[(o["svc"], h)].append(v)
    df = logs_df(spark, tables)
    got = {r["window_start"]: r["distinct_keys"] for r in to_py(logs.approx_distinct_keys_hourly(df))}
    assert set(got) == set(keys)
    for h, est in got.items():
        assert abs(est - len(keys[h])) <= 0.05 * len(keys[h])
    q = to_py(logs.approx_latency_quantiles(df))
    assert {(r["svc"], r["window_start"]) for r in q} == set(lat)
    for r in q:
        vals = lat[(r["svc"], r["window_start"])]
        assert r["n"] == len(vals)
        for qq, c in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert B.quantile_ok(vals, qq, r[c])


def test_top_fatal_messages(spark, tables):
    cnt = Counter()
    for r in recs(tables):
        o = B.obj(r["value"])
        if B.is_fatal(r) and B.is_str(o, "svc") and B.is_str(o, "msg"):
            cnt[(o["svc"], o["msg"])] += 1
    per = defaultdict(list)
    for (svc, msg), c in cnt.items():
        per[svc].append((-c, msg))
    exp = {}
    for svc, items in per.items():
        for i, (c, msg) in enumerate(sorted(items)[:5]):
            exp[(svc, i + 1)] = (msg, -c)
    got = {(r["svc"], r["rank"]): (r["msg"], r["count"])
           for r in to_py(logs.top_fatal_messages(logs_df(spark, tables)))}
    assert got == exp


def test_fatal_bursts(spark, tables):
    per = defaultdict(list)
    for r in recs(tables):
        if B.is_fatal(r) and r["key"] is not None:
            per[B.text(r["key"])].append(B.us(r["timestamp"]))
    exp = set()
    for k, ts in per.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > 300 * S:
                exp.add((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        exp.add((k, start, prev, n))
    got = {(r["key"], r["burst_start"], r["burst_end"], r["records"])
           for r in to_py(logs.fatal_bursts(logs_df(spark, tables)))}
    assert got == exp


def test_concatenations(spark, tables):
    rs = recs(tables)
    df = logs_df(spark, tables)
    allv = "".join(B.text(r["value"]) for r in sorted(rs, key=lambda r: (r["partition"], r["offset"]))
                   if r["value"] is not None)
    assert to_py(concat.value_concat(df)) == [{"key": "value", "value": allv}]
    per = defaultdict(str)
    for r in sorted(rs, key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None and r["value"] is not None:
            per[B.text(r["key"])] += B.text(r["value"])
    assert {r["key"]: r["value"] for r in to_py(concat.concat_by_key(df))} == dict(per)
    kept = [r for r in rs if r["key"] is not None and r["value"] is not None]
    sts = B.stream_times(kept)
    win = defaultdict(list)
    for r, st in zip(kept, sts):
        for s in B.windows(B.us(r["timestamp"]), 120 * S, 120 * S):
            if s + 120 * S + (86400 - 120) * S > st:
                win[(B.text(r["key"]), s)].append((r["partition"], r["offset"], B.text(r["value"])))
    exp = {k: "".join(v for _, _, v in sorted(items)) for k, items in win.items()}
    got = {(r["key"], r["window_start"]): r["value"] for r in to_py(concat.concat_by_key_window(df))}
    assert got == exp


def test_joined_pieces_give_each_whole_text(spark, tables):
    df = logs_df(spark, tables)
    for size, whole_topic, whole in ((100, False, concat.concat_by_key(df)), (5000, True, concat.value_concat(df))):
        pieces = defaultdict(dict)
        for r in concat.concat_pieces(df, size, whole_topic).collect():
            assert r.piece not in pieces[r.key]
            pieces[r.key][r.piece] = r.value
        for own in pieces.values():
            assert sorted(own) == list(range(len(own)))
            assert all(len(own[k]) == size for k in range(len(own) - 1)) and (own[len(own) - 1] or len(own) == 1)
        assert {k: "".join(own[i] for i in sorted(own)) for k, own in pieces.items()} == {
            r.key: r.value for r in whole.collect()}


def test_quarantine_rate_hourly(spark, tables):
    rej, tot = Counter(), Counter()
    for r in recs(tables):
        t = B.us(r["timestamp"])
        if t < 0:
            continue
        h = t - t % (3600 * S)
        tot[h] += 1
        o = B.obj(r["value"])
        reason = B.reject_reason(r) or (None if B.is_str(o, "log_event") else "bad_type")
        if reason:
            rej[(h, reason)] += 1
    got = {(r["window_start"], r["reason"]): (r["rejected"], r["records"])
           for r in to_py(logs.quarantine_rate_hourly(logs_df(spark, tables)))}
    assert got == {k: (v, tot[k[0]]) for k, v in rej.items()}
