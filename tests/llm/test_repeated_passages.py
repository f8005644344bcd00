"""Removal of repeated passages against a plain count of all strings; the texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tidewater.llm import hot_keys, repeated_passages
from tidewater.llm.repeated_passages import remove_repeated_passages, remove_repeated_passages_job


def plain(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        yield i, kept, len(d), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))


@pytest.mark.parametrize("hot_share,shard_sections", [(1e-3, 20_000), (0.05, 3)])
def test_made_up_texts(spark, monkeypatch, hot_share, shard_sections):
    monkeypatch.setattr(hot_keys, "HOT_SHARE", hot_share)
    monkeypatch.setattr(repeated_passages, "SHARD_SECTIONS", shard_sections)
    rng = random.Random(5)
    common = "".join(rng.choices("abcdé 😀", k=70))
    texts = {0: None, 1: "", 2: "x" * 300, 3: "ab" * 100 + "c", 4: common, 5: common}
    for i in range(6, 150):
        own = "".join(rng.choices("abcdé 😀", k=rng.randrange(120)))
        a, b = sorted(rng.choices(range(71), k=2))
        texts[i] = own[:40] + common[a:b] + own[rng.randrange(40, 60):]
    rows = [(i, t, 1, "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, kept string").repartition(3)
    for length in (20, 33):
        found = {tuple(bytes(x) if isinstance(x, bytearray) else x for x in r)
                 for r in remove_repeated_passages(docs, length).collect()}
        assert found == set(plain(texts, length))


def test_odd_rows(spark):
    line = "a line that stands here and nowhere else"
    docs = spark.createDataFrame([(1, line), (1, line), (None, "ü" * 10), (None, line[:-1])], "doc_id long, text string")
    found = sorted(((r.doc_id, bytes(r.kept).decode(), r.n_spans) for r in remove_repeated_passages(docs, 40).collect()), key=str)
    assert found == [(1, "", 1), (1, "", 1), (None, line[:-1], 0), (None, "ü" * 10, 0)]
    assert remove_repeated_passages(docs.where("false")).count() == 0


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = {tuple(r) for r in remove_repeated_passages_job(spark, folder).collect()}
    assert found == {(i, n, gone, spans, hashlib.sha256(kept).hexdigest()) for i, kept, n, gone, spans in plain(texts, 200)}
    assert sum(r[2] > 0 for r in found) > 10
