"""A quality classifier learned without labels.

Several rough rules vote on every document: good, bad or no opinion.  How often
each rule is right is not known, but rules that are right agree more than chance;
expectation-maximisation estimates their accuracies from the votes alone.  The
resulting probability of each pattern of votes labels a sample of documents, on
which a linear scorer over hashed letter sequences is trained.  The scorer also
judges texts on which the rules have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import PLAIN_WORD, word_count
from tidewater.llm.text_arrays import mixed, text_blocks
from tidewater.session import scratch_path

HASHED = 2048
RULES = 6


def votes(text: Column) -> list[Column]:
    """1 for good, -1 for bad and 0 for no opinion, from each rule."""
    text = F.coalesce(text, F.lit(""))
    words = F.greatest(word_count(text), F.lit(1))
    every = F.split(text, r"\s+")

    def vote(value: Column, bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    plain = F.regexp_count(text, F.lit(PLAIN_WORD)) / words
    capitals = F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}+\b")) / words
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:!?'\"()-]")) / words
    variety = F.size(F.array_distinct(every)) / F.size(every)
    repeats = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s+(?=\1(?!\S))")) / words
    return [vote(plain, plain < 0.7, plain > 0.95), vote(capitals, capitals > 0.3, capitals < 0.05),
            vote(symbols, symbols > 0.3, symbols < 0.02), vote(variety, variety < 0.3, variety > 0.5),
            vote(repeats, repeats > 0.2, repeats < 0.05), vote(words, words < 5, words >= 20)]


def vote_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each pattern of votes, by expectation-maximisation.

    Starts from the majority of votes; each rule then has its own chances of
    voting good, bad or nothing on good and on bad documents.
    """
    good = np.clip(0.5 + patterns.mean(1) * 0.45, 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        totals = []
        for share in (good * counts, (1 - good) * counts):
            total = share.sum() + 2
            totals.append(total)
            sign = 1 if len(totals) == 1 else -1
            log_odds += sign * np.log(total)
            for rule in patterns.T:
                chance = np.array([(share[rule == v].sum() + 1) / (total + 1) for v in (-1, 0, 1)])
                log_odds += sign * np.log(chance[rule + 1])
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


BUCKET = (mixed(np.arange(1, 65537, dtype=np.uint64)) % np.uint64(HASHED)).astype(np.int32)


def _hashed(data: np.ndarray) -> np.ndarray:
    """The bucket of every pair of bytes; capitals count as such."""
    pairs = data.astype(np.uint16)
    pairs[:-1] |= data[1:].astype(np.uint16) << 8
    return BUCKET[pairs]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, offsets in text_blocks(batch.column(0)):
            buckets = _hashed(data)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                rows.append((np.bincount(buckets[a:b], minlength=HASHED) / max(b - a, 1)).astype(np.float32).tobytes())
        yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], names=["features", "good"])


def train_scorer(texts: DataFrame, steps: int = 300) -> np.ndarray:
    """Weights for every bucket, then the constant, by logistic regression on (text, good)."""
    sample = texts.mapInArrow(_features, "features binary, good double").toArrow()
    if not len(sample):
        return np.zeros(HASHED + 1)
    x = np.frombuffer(b"".join(sample.column(0).to_pylist()), np.float32).reshape(-1, HASHED)
    centre, spread = x.mean(0), x.std(0) + 1e-4
    x, good = (x - centre) / spread, sample.column(1).to_numpy()
    order = np.lexsort((x[:, 0], good))  # the same weights whatever order the rows arrive in
    x, good = x[order], good[order]
    weight, constant = np.zeros(HASHED), 0.0
    balance = np.where(good > 0.5, 0.5 / max((good > 0.5).mean(), 1e-3), 0.5 / max((good <= 0.5).mean(), 1e-3))
    for _ in range(steps):  # products in x's own precision, or every one would copy x
        wrong = (1 / (1 + np.exp(-np.clip(x @ weight.astype(x.dtype) + constant, -30, 30))) - good) * balance
        weight -= 0.05 * (wrong.astype(x.dtype) @ x / len(x) + 1e-3 * weight)
        constant -= 0.05 * wrong.mean()
    weight /= spread
    return np.append(weight, constant - centre @ weight)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, constant = model.value[:-1], model.value[-1]
        for batch in batches:
            scores = np.full(len(batch), -np.inf)
            for first, data, offsets in text_blocks(batch.column(1)):
                filled = np.flatnonzero(offsets[:-1] < offsets[1:])
                if len(filled):
                    sums = np.add.reduceat(weight[_hashed(data)], offsets[filled])
                    visible = np.maximum.reduceat(data, offsets[filled]) > 32
                    scores[first + filled] = np.where(
                        visible, np.clip(sums / np.diff(offsets)[filled] + constant, -30, 30), -np.inf)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-scores)))], names=["doc_id", "score"])
    return run


def classify_quality(docs: DataFrame, sample_rows: int = 6000, least_score: float = 0.05, seed: int = 7,
                     text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Quality of every document: (doc_id, score, keep).

    ``score`` is the scorer's probability of good; it is trained on about
    ``sample_rows`` documents.  ``keep`` is whether the score reaches
    ``least_score``.  A text without words, or null, scores 0
    and is not kept.  Repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = scratch_path(spark, "quality")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(2 ** 53)
    texts.select("doc_id", F.array(*votes(F.col("text"))).alias("votes")).write.parquet(path)
    counted = spark.read.parquet(path).groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** RULES rows
    good = vote_posteriors(np.array([r.votes for r in counted], int).reshape(len(counted), RULES),
                           np.array([r["count"] for r in counted], float))
    posteriors = F.broadcast(spark.createDataFrame(
        [(r.votes, float(g)) for r, g in zip(counted, good, strict=True)], "votes array<int>, good double"))
    share = sample_rows / max(sum(r["count"] for r in counted), 1)
    sample = (texts.where(draw < share).withColumn("votes", F.array(*votes(F.col("text"))))
              .join(posteriors, "votes").select("text", "good"))
    model = spark.sparkContext.broadcast(train_scorer(sample))
    return (texts.mapInArrow(_score(model), "doc_id long, score double")
            .select("doc_id", "score", (F.col("score") >= least_score).alias("keep")))


def classify_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the documents table."""
    return classify_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
