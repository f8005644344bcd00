"""A prefix tree of conversations, many of which branch off from others.

A branch repeats the first turns of its base and goes on with turns of its own.
Its text is never put together: every turn is known by the SHA-256 of its role
and text, and a sequence of turns by a product of those.  Products compose, so
the product of a branch's first d turns is that of its base's head times that
of its own turns since.  Conversations with equal products of equal length
share a node, after a check that they arrived by the same parent and turn.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.hot_keys import join_counted
from tidewater.session import scratch_path

#: Products are four polynomials in a turn's hash words, one for each base, modulo this prime.
PRIME = (1 << 31) - 1
BASES = (48271, 69621, 1226874159, 630360016)
#: Ids of one node that are joined to one text before hashing: a range of so many numbers.
IDS_IN_A_PIECE = 100_000

PRODUCTS = ("conv_id long, number long, turn_key binary, bytes long, product array<long>,"
            " own_product array<long>, own_factor array<long>")


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each turn, the product of its conversation up to it, and that of the turns after the head alone."""
    current, number, product, own, factor = object(), 0, (), (), ()
    for batch in batches:
        out = []
        for conv, head, key in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if conv != current:
                current, number, product, own, factor = conv, 0, (0,) * 4, (0,) * 4, (1,) * 4
            turn = struct.unpack_from(">4I", key)
            product = tuple((v * b + t + 1) % PRIME for v, b, t in zip(product, BASES, turn, strict=True))
            if number >= head:
                own = tuple((v * b + t + 1) % PRIME for v, b, t in zip(own, BASES, turn, strict=True))
                factor = tuple(f * b % PRIME for f, b in zip(factor, BASES, strict=True))
            out.append((number, product, own, factor))
            number += 1
        numbers, *lists = zip(*out, strict=True) if out else ((),) * 4
        yield pa.record_batch(
            [batch.column(0), pa.array(numbers, pa.int64()), batch.column(2), batch.column(3),
             *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
            names=["conv_id", "number", "turn_key", "bytes", "product", "own_product", "own_factor"])


def times(left: Column, factor: Column, right: Column) -> Column:
    """The product of two sequences; ``factor`` stands for the length of the right one."""
    shifted = F.zip_with(left, factor, lambda v, f: v * f % PRIME)
    return F.zip_with(shifted, right, lambda v, w: (v + w) % PRIME)


def rebuilt_turns(turns: DataFrame, branches: DataFrame | None, path: str) -> DataFrame:
    """A row for each conversation and depth: node (the product), parent, turn_key and bytes of the last turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn_key"))
    every = own.select("conv_id").distinct()
    if branches is None:
        branches = every.select("conv_id", F.lit(None).cast("long").alias("base_id"), F.lit(0).alias("head"))
    else:
        every = every.union(branches.select(F.col("conv_id").cast("long"))).distinct()
    branches = branches.select("conv_id", "base_id", F.col("head").cast("long").alias("head"))
    ordered = (own.join(branches.select("conv_id", "head"), "conv_id", "left")
               .select("conv_id", F.coalesce("head", F.lit(0)).alias("head"), "turn_key", "bytes", "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "turn_key"))
    ordered.drop("turn").mapInArrow(_products, PRODUCTS).write.parquet(f"{path}/products")
    products = turns.sparkSession.read.parquet(f"{path}/products")

    bases = products.select(F.col("conv_id").alias("base_id"), "number", "turn_key", "bytes", "product")
    heads = branches.join(bases, "base_id").where("number < head").select(
        "conv_id", (F.col("number") + 1).alias("depth"), F.col("product").alias("node"), "turn_key", "bytes")
    joints = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("joint"))
    since = F.col("number") + 1 - F.coalesce("head", F.lit(0))
    start = F.coalesce("joint.node", F.array(*[F.lit(0).cast("long")] * 4))
    tails = (products.join(branches.select("conv_id", "head"), "conv_id", "left").where(since > 0)
             .join(joints, "conv_id", "left")
             .select("conv_id", (F.coalesce("joint.depth", F.lit(0)) + since).alias("depth"),
                     times(start, F.col("own_factor"), F.col("own_product")).alias("node"), "turn_key", "bytes"))
    roots = every.select("conv_id", F.lit(0).cast("long").alias("depth"), F.array(*[F.lit(0).cast("long")] * 4)
                         .alias("node"), F.lit(b"").alias("turn_key"), F.lit(0).cast("long").alias("bytes"))
    rows = roots.unionByName(heads).unionByName(tails)
    line = Window.partitionBy("conv_id").orderBy("depth")
    return rows.withColumn("parent", F.lag("node").over(line)).withColumn("ends", F.lead("depth").over(line).isNull())


def conversation_trie(turns: DataFrame, branches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of all conversations, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``
    (null first, ties by content); a null role or text is empty, and repeated
    rows are repeated turns.  ``branches`` (conv_id once each, base_id, head)
    names conversations that begin with the first ``head`` turns of another
    one, or all it has, in place of as many of their own.  Rows without conv_id
    are left out, other columns are ignored, and empty tables give no nodes.

    A node is a sequence of first turns that some conversation has; its members
    are all that begin so, and it is named by depth and smallest member.
    Nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves
    (childless nodes below it or itself) and saved_bytes (text that storing
    shared turns once saves, below it and itself).  Ends: conv_id, depth, member.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "conversation-trie")
    rebuilt_turns(turns, branches, path).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    arrival = F.struct("parent", "turn_key")
    (rows.groupBy("depth", "node")
     .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs"),
          F.min(arrival).alias("low"), F.max(arrival).alias("high"))
     .select("depth", "node", "n_convs", F.when(F.col("low").eqNullSafe(F.col("high")), F.col("first")).otherwise(
         F.raise_error(F.lit("different turns with equal products"))).alias("first"),
             F.col("n_convs").alias("members")).write.parquet(f"{path}/groups"))
    rows = join_counted(rows, spark.read.parquet(f"{path}/groups"), ["depth", "node"], "members")
    line = Window.partitionBy("conv_id").orderBy("depth")
    (rows.select("conv_id", "depth", "first", "n_convs", "bytes", "ends", F.lag("first").over(line).alias("parent_conv_id"))
     .write.parquet(f"{path}/members"))
    members = spark.read.parquet(f"{path}/members")

    # A conversation owns the nodes that it is the first member of: all from some depth on.
    node = ["conv_id", "depth"]
    owned = members.where("conv_id = first").drop("first", "ends")
    children = owned.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned = owned.join(children, node, "left").select(
        *node, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.sum(F.col("n_children").isNull().cast("long")).over(below).alias("leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("bytes")).over(below).alias("saved"))
    # Every other member of a node adds all that it owns, as that lies below the node.
    owns = owned.groupBy("conv_id").agg(F.max("leaves").alias("leaves"), F.max("saved").alias("saved"))
    others = (members.where("conv_id != first").join(owns, "conv_id")
              .groupBy(F.col("first").alias("conv_id"), "depth")
              .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    nodes = owned.join(others, node, "left").select(
        *node, "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_bytes"))
    ends = members.where("ends").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return nodes, ends


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows of the same node, over their pieces joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for *node, piece in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if node != current:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield _digests(done)
    yield _digests([(*current, digest.hexdigest())] if current else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((),) * 3
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                           names=["conv_id", "depth", "ends_sha256"])


def ends_digest(ends: DataFrame) -> DataFrame:
    """For each node (conv_id, depth) the SHA-256 of the ids that end there, ascending and comma-joined."""
    piece = F.floor(F.col("member") / IDS_IN_A_PIECE).alias("piece")
    texts = (ends.groupBy("conv_id", "depth", piece).agg(F.array_sort(F.collect_list("member")).alias("ids"))
             .select("conv_id", "depth", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    return (texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "piece")
            .select("conv_id", "depth", "ids")
            .mapInArrow(_hash_pieces, "conv_id long, depth long, ends_sha256 string"))
