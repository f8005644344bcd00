"""Periodic runs against a plain search for every period, on words made up for the test."""

import random

from tidewater.llm.periodic_runs import periodic_runs


def plain_runs(words, min_length):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(min_length, 2 * period):
                runs.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, period, length) for (start, length), period in runs.items())


def made_up_words(rng):
    n = rng.choice([0, 1, 11, 12, 13, 40, 90, 400])
    words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(n)]
    if n and rng.random() < 0.6:
        start = rng.randrange(n)
        period = 1 + rng.randrange((n - start) // 2 + 1)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
    return words


def test_runs_and_the_text_without_repeats(spark):
    rng = random.Random(7)
    texts = [made_up_words(rng) for _ in range(250)] + [["é", "😀"] * 8, ["word"] * 50000]
    rows = [(i, " \t".join(t), "clash", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(texts[:-1]):
        runs = plain_runs(words, 12)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(0, 50000, 1)] and found[len(texts) - 1].text == "word"


def test_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (None, "a " * 12), (2, " \n"), (2, " \n")], "doc_id long, text string")
    found = sorted(((r.doc_id, len(r.runs), r.text) for r in periodic_runs(odd).collect()), key=str)
    assert found == [(1, 0, ""), (2, 0, ""), (2, 0, ""), (None, 1, "a")]
    assert periodic_runs(odd.where("false")).count() == 0
    short = spark.createDataFrame([(1, "x a b a b")], "doc_id long, text string")
    assert [tuple(r) for r in periodic_runs(short, min_length=4).first().runs] == [(1, 4, 2)]
