"""Text-topic jobs against plain-Python tokenizing and counting."""

import os
import struct
from collections import Counter, defaultdict

import brute as B
from support import to_py
from tidewater.operators import ordered
from tidewater.plans import words
from tidewater.sources.topics import read_topic

S = B.S


def lines_df(spark, tables):
    return read_topic(spark, os.path.join(tables, "text_lines.parquet"))


def raw(tables):
    return B.load(os.path.join(tables, "text_lines.parquet"))


def test_tokenize_and_counts(spark, tables):
    toks = B.token_rows(raw(tables))
    df = lines_df(spark, tables)
    got = {(r["partition"], r["offset"], r["position"]): r["word"] for r in to_py(words.tokenize(df))}
    assert got == {(r["partition"], r["offset"], i): w for r, i, w in toks}
    cnt = Counter(w for _, _, w in toks)
    assert {r["word"]: r["count"] for r in to_py(words.word_count(df))} == dict(cnt)
    enc = {bytes(r["key"]): bytes(r["value"]) for r in to_py(words.encode_word_counts(df))}
    assert enc == {w.encode(): struct.pack(">q", c) for w, c in cnt.items()}
    run, exp = Counter(), {}
    for r, i, w in toks:
        run[w] += 1
        exp[(r["partition"], r["offset"], i)] = run[w]
    got = {(r["partition"], r["offset"], r["position"]): r["count"]
           for r in to_py(words.word_count_updates(df))}
    assert got == exp
    bykey = Counter((B.text(r["key"]), w) for r, _, w in toks if r["key"] is not None)
    assert {(r["key"], r["word"]): r["count"] for r in to_py(words.word_count_by_key(df))} == dict(bykey)


def test_tumbling(spark, tables):
    toks = B.token_rows(raw(tables))
    grace = (86400 - 65) * S
    st, cur = {}, {}
    for r, i, w in toks:
        if i == 0:
            cur[r["partition"]] = max(cur.get(r["partition"], -2**62), B.us(r["timestamp"]))
        st[(r["partition"], r["offset"])] = cur[r["partition"]]
    cnt, run, upd = Counter(), Counter(), {}
    for r, i, w in toks:
        for s in B.windows(B.us(r["timestamp"]), 65 * S, 65 * S):
            if s + 65 * S + grace > st[(r["partition"], r["offset"])]:
                cnt[(w, s)] += 1
                upd[(r["partition"], r["offset"], i)] = cnt[(w, s)]
    df = lines_df(spark, tables)
    got = {(r["word"], r["window_start"]): r["count"] for r in to_py(words.word_count_tumbling(df))}
    assert got == dict(cnt)
    got = {(r["partition"], r["offset"], r["position"]): r["count"]
           for r in to_py(words.word_count_tumbling_updates(df))}
    assert got == upd


def test_top_words(spark, tables):
    toks = [(r, i, w) for r, i, w in B.token_rows(raw(tables)) if w != ""]
    cnt = Counter(w for _, _, w in toks)
    top = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    df = lines_df(spark, tables)
    got = [(r["rank"], r["word"], r["count"]) for r in to_py(words.top_words(df))]
    assert sorted(got) == [(i + 1, w, c) for i, (w, c) in enumerate(top)]
    per = defaultdict(Counter)
    for r, _, w in toks:
        for s in B.windows(B.us(r["timestamp"]), 65 * S, 65 * S):
            per[s][w] += 1
    exp = {}
    for s, c in per.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            exp[(s, i + 1)] = (w, n)
    got = {(r["window_start"], r["rank"]): (r["word"], r["count"])
           for r in to_py(words.top_words_per_window(df))}
    assert got == exp


def test_approx_words(spark, tables):
    toks = B.token_rows(raw(tables))
    df = lines_df(spark, tables)
    r = to_py(words.approx_distinct_words(df))[0]
    distinct = len({w for _, _, w in toks})
    assert r["tokens"] == len(toks)
    assert abs(r["distinct_words"] - distinct) <= 0.02 * distinct
    cnt = Counter(w for _, _, w in toks if w != "")
    n = sum(cnt.values())
    got = {r["word"]: r["est_count"] for r in to_py(words.approx_heavy_words(df, 0.001))}
    for w, c in cnt.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - cnt[w]) <= 0.0001 * n


def test_running_count_sorts_rows_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = [("t", p, offset * 9000, k, "ab"[k % 2]) for p in (0, 1) for offset in range(5) for k in range(3)]
        tokens = spark.createDataFrame(rows, "topic string, partition int, offset long, position int, word string")
        counts = ordered.running_count(tokens, ["word"], ["topic", "partition", "offset", "position"])
        seen = Counter()
        for r in sorted(counts.collect(), key=lambda r: (r.partition, r.offset, r.position)):
            seen[r.word] += 1
            assert r["count"] == seen[r.word]
        above_join = counts._jdf.queryExecution().sparkPlan().toString().split("Join")[0]
        assert "Window" not in above_join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
