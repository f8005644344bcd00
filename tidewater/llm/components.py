"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    linked = both.where("b > a").join(least, "a")
    return linked.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; all edges point down."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    below = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.union(least.select("a", "least")).distinct()


#: Edges that one task may hold; a larger graph is worked on by all tasks.
ONE_TASK_EDGES = 500_000


def _components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of the edges of one task, by union and find."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pa.record_batch([pa.array(list(parent), pa.int64()), pa.array([root(x) for x in parent], pa.int64())],
                          names=["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node reachable.

    ``edges`` has two columns of longs without nulls.  Alternates two local
    steps (large-star and small-star) until the edges no longer change; each
    step moves rows in proportion to the edges.  A graph of at most
    ``ONE_TASK_EDGES`` edges needs no steps, as one task can hold it.  Every round is written to the
    shared checkpoint folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    path = scratch_path(spark, "components")
    a, b = edges.columns
    state = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    round_number = 0
    while True:
        state.write.parquet(f"{path}/{round_number}")
        state = spark.read.parquet(f"{path}/{round_number}")
        digest = state.agg(F.count(F.lit(1)), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if digest[0] <= ONE_TASK_EDGES:
            state.coalesce(1).mapInArrow(_components, "node long, component long").write.parquet(f"{path}/found")
            return spark.read.parquet(f"{path}/found")
        if digest == before:
            return state.toDF("node", "component").union(
                state.select("b", "b").distinct())
        before = digest
        state = _small_star(_large_star(state))
        round_number += 1
