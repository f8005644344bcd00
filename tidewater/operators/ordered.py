"""Order-sensitive aggregates that stay distributed under skew.

Every operator here splits a group's ordered sequence into bounded pieces
(offset buckets, salt buckets or time chunks), works on the pieces in
parallel, and combines per-piece summaries, which are small, in order.  A key,
partition or word holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import DEFAULT_BUCKET, offset_bucket

#: Offsets in a piece of a running count: a task holds all rows of one key and piece at once.
COUNT_BUCKET = 1 << 14


def _bucket(offset: str, bucket_size: int) -> Column:
    return offset_bucket(offset, bucket_size)


def running_count(df: DataFrame, key_cols: list[str], order_cols: list[str],
                  offset: str = "offset", out: str = "count",
                  bucket_size: int = COUNT_BUCKET) -> DataFrame:
    """Per key, the number of rows up to and including this one in ``order_cols`` order.

    ``order_cols`` must start with the columns that order pieces (such as
    topic and partition), contain ``offset`` and end with any tie-breakers
    (such as a token position).  Rows are cut into (key, prefix-of-order,
    offset bucket) pieces; a piece's total is a partial aggregate, earlier
    pieces' totals are summed by a window over the small piece table, and the
    running count inside a piece finishes the job.  It comes before the join,
    which then finds the rows sorted and needs no second sort of them.
    """
    i = order_cols.index(offset)
    outer = order_cols[:i]            # e.g. topic, partition
    inner = order_cols[i:]            # offset and tie-breakers
    # Saying that pieces have no null keeps both sides of the join below on one scan.
    for name in outer:
        df = df.filter(F.col(name).isNotNull())
    b = df.withColumn("_bucket", _bucket(offset, bucket_size))
    piece = [*key_cols, *outer, "_bucket"]
    sizes = b.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key_cols).orderBy(*outer, "_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = sizes.select(*piece, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"))
    within = Window.partitionBy(*piece).orderBy(*inner) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (b.withColumn("_within", F.count(F.lit(1)).over(within)).join(prior, on=piece, how="inner")
             .withColumn(out, F.col("_prior") + F.col("_within"))
             .drop("_bucket", "_prior", "_within"))


def ordered_reduce(df: DataFrame, group_cols: list[str], value: str,
                   combine: Callable[[Column, Column], Column],
                   order_cols: list[str], offset: str = "offset",
                   out: str = "value", bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Fold ``combine`` over each group's values in ``order_cols`` order.

    ``combine`` is an associative binary function of Columns (a reducer such
    as string concatenation or ``greatest``).  Level one folds each bounded
    piece (group, leading order columns, offset bucket); level two folds the
    pieces' results in order.  Only the final per-group value is whole, which
    is the result itself.  Nulls are skipped.
    """
    i = order_cols.index(offset)
    outer = order_cols[:i]
    b = df.filter(F.col(value).isNotNull()).withColumn("_bucket", _bucket(offset, bucket_size))

    def fold(items: Column, field: str) -> Column:
        s = F.array_sort(items)
        return F.aggregate(F.slice(s, 2, F.size(s)), F.element_at(s, 1)[field],
                           lambda acc, x: combine(acc, x[field]))

    piece_cols = [*group_cols, *outer, "_bucket"]
    level1 = b.groupBy(*piece_cols).agg(
        fold(F.collect_list(F.struct(*order_cols[i:], F.col(value).alias("_v"))), "_v").alias("_part"))
    level2 = level1.groupBy(*group_cols).agg(
        fold(F.collect_list(F.struct(*outer, "_bucket", F.col("_part").alias("_v"))), "_v").alias(out))
    return level2


def concat_in_order(df: DataFrame, group_cols: list[str], value: str,
                    order_cols: list[str], offset: str = "offset", out: str = "value",
                    bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Concatenate each group's non-null strings in order, without separator.

    Same two levels as :func:`ordered_reduce`, but each level sorts its
    pieces and joins them in one pass (``array_join``), which is linear in
    the text, where folding ``concat`` pairwise would copy it repeatedly.
    """
    i = order_cols.index(offset)
    outer = order_cols[:i]
    b = df.filter(F.col(value).isNotNull()).withColumn("_bucket", _bucket(offset, bucket_size))

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(items), lambda x: x["_v"]), "")

    piece_cols = [*group_cols, *outer, "_bucket"]
    level1 = b.groupBy(*piece_cols).agg(
        joined(F.collect_list(F.struct(*order_cols[i:], F.col(value).alias("_v")))).alias("_part"))
    return level1.groupBy(*group_cols).agg(
        joined(F.collect_list(F.struct(*outer, "_bucket", F.col("_part").alias("_v")))).alias(out))


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          tiebreak_cols: list[str], rank: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (a total order), ranks as ints.

    First a rank within (group, salt) where the salt hashes the row's
    tie-break columns, so a group with millions of candidates is split into
    ``salt_buckets`` parts; the global top k is among the parts' top k.  Then
    a rank over at most ``salt_buckets * k`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*tiebreak_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return (local.withColumn(rank, F.row_number().over(w2).cast("int"))
                 .filter(F.col(rank) <= k).drop("_salt", "_r"))


def prefix_scan_max(df: DataFrame, key_cols: list[str], chunk: str, order_cols: list[str],
                    value: str, out: str) -> DataFrame:
    """Per key, the max of ``value`` over rows strictly before this one in order.

    Rows are cut by ``chunk`` (a column that grows with the order); each
    chunk's max is combined across earlier chunks on the small chunk table.
    """
    per_chunk = df.groupBy(*key_cols, chunk).agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*key_cols).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(*key_cols, chunk, F.max("_cmax").over(before).alias("_cprior"))
    within = Window.partitionBy(*key_cols, chunk).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(prior, on=[*key_cols, chunk], how="inner")
              .withColumn(out, F.greatest(F.col("_cprior"), F.max(value).over(within)))
              .drop("_cprior"))


def prefix_scan_sum(df: DataFrame, key_cols: list[str], chunk: str, order_cols: list[str],
                    value: str, out: str) -> DataFrame:
    """Per key, the running sum of ``value`` up to and including this row in order."""
    per_chunk = df.groupBy(*key_cols, chunk).agg(F.sum(value).alias("_csum"))
    before = Window.partitionBy(*key_cols).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(*key_cols, chunk,
                             F.coalesce(F.sum("_csum").over(before), F.lit(0)).alias("_cprior"))
    within = Window.partitionBy(*key_cols, chunk).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.join(prior, on=[*key_cols, chunk], how="inner")
              .withColumn(out, F.col("_cprior") + F.sum(value).over(within))
              .drop("_cprior"))
