"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, at most two bytes deep, learned from
labelled texts and then frozen.  A byte seen in its context costs the logarithm
of its share there; an unseen one pays an escape and is looked up in the next
shorter context, among the bytes the longer one did not have.  A text belongs to
the language that codes all of it in the fewest bits.

Since the statistics are frozen, the cost of a byte is a function of itself and
the two before it, so each tree is evaluated once into a table of all such
triples and scoring a text is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text_arrays import lower_ascii, text_blocks

UNDETERMINED = "und"
SYMBOLS = 64
TRIPLES = SYMBOLS ** 3


def _symbol_table() -> np.ndarray:
    """0 for bytes that are no part of a letter, 1-26 for a-z, and the other 37 shared by non-ASCII bytes."""
    table = np.zeros(256, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128, 256) % 37
    return table


SYMBOL = _symbol_table()


def triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the two before it as one number, and the row offsets among them.

    Case is folded for A-Z and the capitals of Latin-1, and a run of bytes that
    are no part of a letter counts as one.  Every row starts in an empty context.
    """
    data = lower_ascii(data)
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    symbols = SYMBOL[data + (capital.astype(np.uint8) << 5)]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.zeros(len(symbols), np.uint8)
    before[1:] = symbols[:-1]
    before[starts] = 0
    kept = (symbols != 0) | (before != 0)
    places = np.concatenate(([0], np.cumsum(kept)))
    offsets, symbols, before = places[offsets], symbols[kept].astype(np.int32), before[kept].astype(np.int32)
    two_before = np.zeros(len(symbols), np.int32)
    two_before[1:] = before[:-1]
    two_before[offsets[:-1][offsets[:-1] < offsets[1:]]] = 0
    return (two_before * SYMBOLS + before) * SYMBOLS + symbols, offsets


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each triple under the tree with these triple counts (escape method C with exclusion)."""
    level = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
    shorter = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (level.sum((0, 1)), level.sum(0), level):
        total = seen.sum(-1, keepdims=True)
        kinds = (seen > 0).sum(-1, keepdims=True)
        left = 1 - (shorter * (seen > 0)).sum(-1, keepdims=True)
        whole = (kinds == SYMBOLS) | (left < 1e-12)
        escape = np.where(kinds == 0, 1.0, kinds / np.maximum(total + kinds, 1))
        known = seen / np.maximum(np.where(whole, total, total + kinds), 1)
        shorter = np.where(seen > 0, known, escape * shorter / np.where(whole, 1, left))
    return -np.log2(shorter).ravel()


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for name in dict.fromkeys(names):
            texts = batch.column(1).filter(pa.array(names == name))
            held = counts.setdefault(name, np.zeros(TRIPLES, np.int64))
            for _, data, offsets in text_blocks(texts):
                held += np.bincount(triples(data, offsets)[0], minlength=TRIPLES)
    for name, held in counts.items():
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                               pa.array(held[at])], names=["lang", "triple", "times"])


def learn_languages(labelled: DataFrame, texts_per_language: int = 5000,
                    seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The languages, sorted, and a table of code lengths for each.

    ``labelled`` has (doc_id, text, lang).  About ``texts_per_language`` texts
    of each language are drawn by a hash of the id; the tables take 1 MB a language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {name: count for name, count in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], np.empty((0, TRIPLES), np.float32)
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, texts_per_language / sizes[n]))])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(2 ** 53)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")
    rows = (sample.mapInArrow(_count_triples, "lang string, triple int, times long")
            .groupBy("lang", "triple").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros((len(names), TRIPLES), np.int64)
    place = {name: k for k, name in enumerate(names)}
    if len(rows):
        counts[[place[x] for x in rows.column(0).to_pylist()], rows.column(1).to_numpy()] = rows.column(2).to_numpy()
    return names, np.stack([code_lengths(x) for x in counts]).astype(np.float32)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _identify(model):
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = model.value
        for batch in batches:
            best, scores = [], []
            for first, data, offsets in text_blocks(batch.column(1)):
                keys, places = triples(data, offsets)
                filled = np.flatnonzero(places[:-1] < places[1:])
                bits = np.zeros((len(names), len(places) - 1))
                for k, table in enumerate(tables):
                    if len(filled):
                        bits[k, filled] = np.add.reduceat(table[keys], places[filled], dtype=np.float64)
                letters = np.zeros(len(places) - 1, bool)
                plain = keys % SYMBOLS
                plain = (plain > 0) & (plain < 27)
                if len(filled):
                    letters[filled] = np.logical_or.reduceat(plain, places[filled])
                for row in np.flatnonzero(~letters):
                    letters[row] = _has_letter(batch.column(1)[first + int(row)].as_py() or "")
                if names:
                    chosen = bits.argmin(0)
                    likely = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
                else:
                    letters[:] = False
                best += [names[chosen[k]] if letters[k] else UNDETERMINED for k in range(len(letters))]
                scores += [float(likely[k]) if letters[k] else 0.0 for k in range(len(letters))]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(best, pa.string()),
                                   pa.array(scores, pa.float64())], schema=schema)
    return run


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text",
                       id_col: str = "doc_id") -> DataFrame:
    """The language of every text, from a model of ``learn_languages``.

    Returns (doc_id, lang_pred, score); ``score`` is the probability of the
    language if all were as likely before reading.  A null text, one without
    any letter, or a model without languages gives ``und`` and score 0.  Ties go to the first
    language in code point order.  Repeated rows are returned as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that models are never fitted on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and label all of them.

    Returns (doc_id, held_out, lang_pred, score).
    """
    model = learn_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents written in some language, with a missing ``lang`` filled in.

    Documents without text or without any letter are rejected.
    """
    found = identify_held_out(docs).select(F.col("doc_id").alias("__id"), "lang_pred").dropDuplicates(["__id"])
    known = docs.join(found.where(F.col("lang_pred") != UNDETERMINED), docs["doc_id"] == found["__id"])
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the documents table."""
    return identify_held_out(spark.read.parquet(f"{tables_dir}/documents.parquet"))
