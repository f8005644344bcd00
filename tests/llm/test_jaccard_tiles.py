"""The blocked product behind the join of similar documents, against brute force."""

from fractions import Fraction
from random import Random

import numpy as np

from tidewater.llm import jaccard_join


def test_overlaps_against_brute_force(monkeypatch):
    monkeypatch.setattr(jaccard_join, "DENSE_COLUMNS", 16)
    random = np.random.default_rng(5)
    sets = [np.unique(random.zipf(1.3, size) % 900).astype(np.uint64) for size in random.integers(1, 200, 60)]
    total = jaccard_join.overlaps(sets)
    for a, x in enumerate(sets):
        assert [total[a, b] for b in range(60) if b != a] == [
            len(np.intersect1d(x, y)) for b, y in enumerate(sets) if b != a]
    assert jaccard_join.overlaps([sets[0]]).shape == (1, 1)


def test_spanning_links_connect_the_same():
    linked = np.zeros((7, 7), bool)
    for group in ((0, 2, 4), (1, 6)):
        for a in group:
            linked[a, [b for b in group if b != a]] = True
    a, b = jaccard_join.spanning_links(linked)
    assert sorted(map(sorted, zip(a.tolist(), b.tolist(), strict=True))) == [[0, 2], [0, 4], [1, 6]]
    assert [len(x) for x in jaccard_join.spanning_links(np.zeros((3, 3), bool))] == [0, 0]


def test_a_large_group_around_the_threshold(spark, monkeypatch):
    """Most pairs of these made-up texts are just below or just above the threshold."""
    for name, value in (("CENTRES", 1), ("JOINED_ROWS", 4), ("TILE_ROWS", 15)):
        monkeypatch.setattr(jaccard_join, name, value)
    random = Random(2)
    texts = []
    for number in range(120):
        words = [f"w{k}" for k in range(120)]
        for k in random.sample(range(12), random.randint(0, 3)):
            words[k * 10] = f"x{number}"
        texts.append(words)
    sets = [{tuple(w[k:k + 5]) for k in range(116)} for w in texts]
    group = list(range(len(sets)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if len(x & y) >= Fraction(9, 10) * len(x | y)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 5 < len(set(group)) < 115
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.similar_documents(docs, threshold=0.9).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
