"""Plain-Python statements of what the jobs compute, for small tables.

Written independently of the Spark code: records are lists of dicts read
with pyarrow, JSON is parsed with the standard library (strict: no NaN, no
trailing data, last duplicate wins), tokens with the ``regex`` module.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
WORD = "[\\p{Alphabetic}\\p{Mn}\\p{Mc}\\p{Me}\\p{Nd}\\p{Pc}\\u200c\\u200d]"
NONWORD_RUN = regex.compile("[^" + WORD[1:-1] + "]+")
HAS_WORD = regex.compile(WORD)


def us(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def from_us(t: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=t)


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    out.sort(key=lambda r: (r["topic"], r["partition"], r["offset"]))
    return out


def text(b):
    return None if b is None else b.decode("utf-8", "replace")


def _no_constants(x):
    raise ValueError(x)


def obj(value: bytes | None):
    """The strict single JSON object, or None."""
    if value is None:
        return None
    try:
        o = json.loads(text(value), parse_constant=_no_constants)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def is_str(o, name):
    return o is not None and isinstance(o.get(name), str)


def is_fatal(r) -> bool:
    o = obj(r["value"])
    return o is not None and o.get("log_event") == "FATAL" and isinstance(o.get("log_event"), str)


def int64(o, name):
    v = None if o is None else o.get(name)
    if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63:
        return v
    return None


def number(o, name):
    v = None if o is None else o.get(name)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def windows(t: int, size: int, adv: int):
    s0 = t - (t % adv)
    out = []
    s = s0
    while s + size > t:
        if s >= 0:
            out.append(s)
        s -= adv
    return out


def stream_times(recs: list[dict], pkey=("topic", "partition")) -> list[int]:
    """Per record (in list order, which must be offset order per partition): stream time."""
    cur, out = {}, []
    for r in recs:
        k = tuple(r[c] for c in pkey)
        cur[k] = max(cur.get(k, -2**62), us(r["timestamp"]))
        out.append(cur[k])
    return out


def window_counts(recs, size, adv, grace, closed=True, group=lambda r: None):
    """{(group, start): count} for records in per-partition offset order."""
    sts = stream_times(recs)
    cnt = Counter()
    for r, st in zip(recs, sts):
        t = us(r["timestamp"])
        for s in windows(t, size, adv):
            if s + size + grace > st:
                cnt[(group(r), s)] += 1
    if closed and recs:
        m = max(us(r["timestamp"]) for r in recs)
        cnt = Counter({k: v for k, v in cnt.items() if k[1] + size + grace <= m})
    return cnt


S = 1_000_000


def fatal_window_counts(rows, grace=0):
    f = [r for r in distinct(rows) if is_fatal(r)]
    return {s: c for (_, s), c in window_counts(f, 180 * S, 60 * S, grace * S).items()}


def tokens(line: str | None):
    if line is None:
        return None
    low = line.lower()
    if low == "":
        return [""]
    pieces = NONWORD_RUN.split(low)
    has = HAS_WORD.search(low) is not None
    return [p for i, p in enumerate(pieces) if p != "" or (i == 0 and has)]


def token_rows(rows):
    out = []
    for r in distinct(rows):
        toks = tokens(text(r["value"]))
        for i, w in enumerate(toks or []):
            out.append((r, i, w))
    return out


def reject_reason(r):
    v = text(r["value"])
    if v is None or regex.fullmatch(r"\s*", v):
        return "empty"
    o = obj(r["value"])
    if o is None:
        return "malformed"
    if o.get("log_event") is None:
        return "missing_field"
    return None


def ceil_div(a, b):
    return -(-a // b)


def quantile_ok(values, q, got, tol=0.01):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - tol * n)), min(n, math.ceil(target + tol * n))
    return got in s[lo - 1:hi]


def group_last_commit(commits):
    last = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        key = (c["commit_time"], c["committed_offset"])
        if k not in last or key > last[k][0]:
            last[k] = (key, c)
    return {k: v[1] for k, v in last.items()}


def by_key(rows, cols):
    d = defaultdict(list)
    for r in rows:
        d[tuple(r[c] for c in cols)].append(r)
    return d
