"""Approximate nearest neighbours by collision-counting hashing.

Every hash function is one random projection, and its table is the sorted array
of projected vectors.  A query opens a window around its own projection in each
array and widens all windows together (virtual rehashing: one index serves every
radius).  A vector inside enough windows at once is a candidate, and candidates
are verified with the exact inner product.

The largest inner product is turned into a smallest distance by one more
coordinate that gives all vectors the same length.  Vectors are indexed in
blocks, and every query visits every block, so the work is spread over
blocks times parts of the query set, and no task holds more than one of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, sorted by id."""
    ids = table.column("vec_id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, projections: int, seed: int) -> None:
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        random = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
        self.directions = random[:-1]
        projected = vectors @ self.directions + rest[:, None] * random[-1]
        order = np.argsort(projected, axis=0)
        self.sorted = np.take_along_axis(projected, order, 0).T.copy()
        self.ranks = np.empty((projections, len(vectors)), np.uint32)
        for table, places in zip(self.ranks, order.T, strict=True):
            table[places] = np.arange(len(places))

    def candidates(self, queries: np.ndarray, longest: float, enough: int, collisions: int) -> np.ndarray:
        """For each query, the vectors that share ``collisions`` windows, at least ``enough`` of them."""
        count = self.ranks.shape[1]
        found = np.ones((len(queries), count), bool)
        centres = (queries / np.linalg.norm(queries, axis=1)[:, None] * longest) @ self.directions
        half_width = longest * 1.1
        left = np.arange(len(queries)) if enough < count else np.arange(0)
        while len(left):
            shared = np.zeros((len(left), count), np.uint8)
            widest = True
            for values, ranks, centre in zip(self.sorted, self.ranks, centres[left].T, strict=True):
                low = np.searchsorted(values, centre - half_width).astype(np.uint32)
                size = np.searchsorted(values, centre + half_width, "right").astype(np.uint32) - low
                widest &= bool((size == count).all())
                shared += (ranks[None, :] - low[:, None]) < size[:, None]
            found[left] = shared >= collisions
            if widest:
                break
            left = left[found[left].sum(1) < enough]
            half_width *= 1.25
        return found


def _search(longest: float, k: int, projections: int, threshold: float, share: float, seed: int):
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(block) or not len(queries):
            return FOUND.empty_table()
        ids, vectors = _matrix(block)
        query_ids, wanted = _matrix(queries)
        index = CollisionIndex(vectors, longest, projections, seed)
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        enough = max(int(len(ids) * share), min(k + 1, len(ids)))
        for first in range(0, len(wanted), 256):
            part, part_ids = wanted[first:first + 256], query_ids[first:first + 256]
            found = index.candidates(part, longest, enough, int(projections * threshold))
            found &= part_ids[:, None] != ids
            # Equal vectors must tie, whatever the order of additions in the product.
            near = np.where(found, np.round(part @ vectors.T / longest ** 2, 12), -np.inf)
            for query_id, query, scores in zip(part_ids, part, near, strict=True):
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                above = np.flatnonzero(scores > least)
                ties = np.flatnonzero((scores == least) & (scores > -np.inf))[:k - len(above)]
                chosen = np.concatenate((above, ties))
                rows.append((np.full(len(chosen), query_id), ids[chosen], (vectors[chosen] * query).sum(1)))
        return pa.table([np.concatenate(c) for c in zip(*rows, strict=True)], schema=FOUND)
    return run


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = 48,
                       threshold: float = 0.5, verified_share: float = 0.6, block_rows: int = 5000,
                       query_rows: int = 5000, seed: int = 11, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have the same id and vector columns; a query never finds
    vectors with its own id.  Windows widen until ``verified_share`` of a block
    lies in ``threshold`` of them; more makes the search more exact and slower.
    Vectors that are null, zero or hold null or non-finite components take no
    part.  All vectors have the same length.  Ties go to the smaller id; with
    fewer than ``k`` candidates all are returned.  Returns (query_id, rank,
    vec_id, score), score in double precision.
    """
    def prepared(table: DataFrame) -> DataFrame:
        return table.where(usable(F.col(vector_col))).select(
            F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))

    stored, asked = prepared(vectors), prepared(queries)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = stored.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    blocks, parts = max(1, -(-count // block_rows)), max(1, -(-asked.count() // query_rows))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = stored.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                           every_part.alias("part"))
    asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                         every_block.alias("block"))
    search = _search(longest or 1.0, k, projections, threshold, verified_share, seed)
    found = (stored.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
