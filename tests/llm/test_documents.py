"""Operators on documents against plain Python statements of what they return."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, jaccard_join, language, mixing, packing, personal_data, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, key string, bucket int"
BASE = ("the quick brown fox jumps over the lazy dog while seven small birds sing about rain and sun "
        "over green hills near a quiet river that runs to the sea ") * 3
# Made-up texts: copies, near copies, odd white space, letters that only A-Z lower-casing leaves apart.
TEXTS = [
    BASE, BASE.upper(), BASE.replace("fox", "cat", 1), BASE + "end", "Émile", "émile", "", None, "  \t\n", "one two",
    "one  two", "ONE two three", "a b c d e", "12 34", "€ ¡ !", BASE.replace("sea", "lake") + "x y z", "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], ["b", "a", None][i % 3], "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates(docs):
    found = exact_dedup.exact_duplicates(docs, bucket_capacity=2, directory_bits=4).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        same = [i for i, t in enumerate(TEXTS) if lowered(t) == lowered(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(lowered(TEXTS[r.doc_id]).encode()).hexdigest()
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.keep_id for r in found}


def test_a_full_bucket_is_split(spark):
    cells = spark.createDataFrame([(c,) for c in [0, 0, 1, 2, 3, 8, 8, 8]], "cell int")
    buckets = dict(exact_dedup.bucket_directory(cells, capacity=3, directory_bits=4).collect())
    assert buckets == {0: 0, 1: 0, 2: 2, 3: 2, 8: 8}


def test_similar_documents(docs):
    def shingles(text):
        w = words(lowered(text))
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_mix_reaches_its_targets(docs):
    found = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in found) == [(i, len(words(t))) for i, t in enumerate(TEXTS)]
    for r in found:
        group = [x for x in found if x.doc_id % 3 == r.doc_id % 3]
        assert r.source_size == sum(x.size for x in group)
        assert r.taken == r.size * r.copies <= 3 * r.size
        assert abs(sum(x.taken for x in group) - r.target) <= max(x.size for x in group) / 2 + 1
    assert sum({r.source_size: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(found)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), sequence_tokens=256).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        length = sum(p.length for p in own)
        assert length <= 256 and length & (length - 1) == 0


def test_neighbours_on_the_hilbert_curve_touch():
    side = 8
    cells = np.stack(np.meshgrid(*[np.arange(side)] * 3), -1).reshape(-1, 3)
    order = cells[np.argsort(packing.hilbert_keys(cells))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c%d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "+1 (803) 555-5351 é😀 4111 1111 1111 1111", None, "x" * 9999]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: "email:0:5,email:5:11", 1: "ip:0:7,ip:8:15", 2: "phone:0:17,card:21:40", 3: "", 4: ""}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[0] == "[EMAIL][EMAIL] x@y" and clean[2] == "[PHONE] é😀 [CARD]" and clean[3] is None


def test_a_word_that_only_stands_beside_one_address_is_disclosed(spark):
    rows = [(i, f"write to Zanthor a{i % 2}@b.cd now" if i < 8 else "write to us now") for i in range(40)]
    docs = spark.createDataFrame([(i, t.replace("Zanthor", "Zanthor" if i % 2 else "Quell")) for i, t in rows],
                                 "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert spans[1] == "term:9:16,email:17:24" and spans[0] == "term:9:14,email:15:22" and spans[9] == ""


def test_a_name_some_words_away_from_its_address_is_disclosed(spark):
    # Made-up names and addresses.
    texts = [f"contact Zanthor {x} at a@b.cd" for x in ("today", "soon", "now", "later")] + ["contact us at c@d.ef"] * 36
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == "term:8:15,email:25:31" and spans[9] == "email:14:20"


def test_a_disclosing_name_is_marked_wherever_it_occurs(spark):
    # Made-up names and addresses.
    texts = [f"Zanthor a@b.cd {x} and ZANTHOR" for x in ("one", "two", "six")] * 8 + ["ask zanthor, not zanthors"]
    docs = spark.createDataFrame(list(enumerate(texts + ["one, two and six"] * 400)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == "term:0:7,email:8:14,term:23:30" and spans[24] == "term:4:11" and spans[25] == ""
    assert {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}[24] == "ask [TERM], not zanthors"


def test_short_passwords_with_any_characters_are_found(spark):
    # Made-up credentials.
    texts = ['password = "Tr0ub4dor&3" is old', "pwd: x7#Kq!.", "the author: Smith", "extraordinarilylongword"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, texts[r.doc_id][r.start:r.end]) for r in secrets.find_secrets(docs).collect()}
    assert found == {(0, "Tr0ub4dor&3"), (1, "x7#Kq!")}


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, jaccard_join.similar_documents, mixing.mix_sources, language.identify_held_out,
    personal_data.find_personal_data, secrets.find_secrets, quality.classify_quality,
    lambda d: packing.pack_documents(d, packing.default_tokenizer())])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0


def test_learned_operators_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.identify_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = quality.classify_quality(docs).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert judged.agg(F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
    tokens = {(d.doc_id, m.start(1), m.end(1)) for d in docs.collect()
              for m in re.finditer(r'token = "([0-9a-f]{40})"', d.text or "", re.I)}
    assert {tuple(r)[:3] for r in secrets.find_secrets(docs).collect()} == tokens


def test_texts_stay_where_they_are_when_few_have_disclosing_terms(spark):
    # Made-up addresses; the name stands next to its address each time.
    rows = [(i, f"text {i} " + hashlib.sha256(str(i).encode()).hexdigest() * 20 + (" Zorblax z@shop.example" if i < 5 else ""))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 20_000)
    try:
        found = personal_data.find_personal_data(table)
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("term:" in r.spans for r in found.collect()) == 5
    assert "BroadcastHashJoin" in plan
