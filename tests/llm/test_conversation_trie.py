"""The prefix tree of conversations against a plain statement; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import hot_keys
from tidewater.llm.conversation_trie import conversation_trie, ends_digest

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_nodes(rows, branches):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own.keys() | branches.keys()):
        base, head = branches.get(c, (None, 0))
        whole = tuple(own.get(base, [])[:head] + own.get(c, [])[head:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    nodes = {}
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        nodes[m[0], len(p)] = (
            members[p[:-1]][0] if p else None, len(m), sum(len(q) == len(p) + 1 for q in below),
            sum(not any(r[:-1] == q for r in members if r) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q))
    return nodes, {(members[p][0], len(p)): e for p, e in ends.items()}


@pytest.mark.parametrize("hot_share", [1e-3, 0.1])
def test_nodes_and_ends(spark, monkeypatch, hot_share):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", hot_share)
    rng = random.Random(3)
    rows = [(c, t if t or rng.random() < 0.5 else None, rng.choice(["user", None]), rng.choice(["hé", "no", "", None]))
            for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(None, 1, "user", "lost"), (900, 1, "user", "hé"), (900, 1, "user", "hé")]
    branches = {c: (rng.randrange(45), rng.randrange(5)) for c in range(0, 50, 2)}
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    forks = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head int")
    for known, given in (({}, None), (branches, forks)):
        nodes, ends = conversation_trie(table, given)
        expected, expected_ends = plain_nodes(rows, known)
        found = [tuple(r) for r in nodes.collect()]
        assert len(found) == len(expected) and {r[:2]: r[2:] for r in found} == expected
        assert sorted(tuple(r) for r in ends.collect()) == sorted((*n, m) for n, e in expected_ends.items() for m in e)
        assert {tuple(r) for r in ends_digest(ends).collect()} == {
            (*n, hashlib.sha256(",".join(map(str, e)).encode()).hexdigest()) for n, e in expected_ends.items()}


def test_empty_tables(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == ends_digest(ends).count() == 0
