"""Record-level operators that take user code: filter, map, flat-map, fold, tap.

User code comes in as Columns (built-in expressions, or any Spark UDF such as
a ``pandas_udf``, which runs Arrow-batched), never as per-row Python in the
plan itself.  The jobs in :mod:`tidewater.plans` are built from the same
operators with fixed arguments.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.operators.ordered import ordered_reduce


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which ``predicate`` is true (null counts as false)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Replace the value column, keeping key and record metadata."""
    return df.withColumn(name, value)


def map_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace both key and value."""
    return df.withColumns({"key": key, "value": value})


def rekey(df: DataFrame, key: Column, drop: tuple[str, ...] = ()) -> DataFrame:
    """Replace the key (for example, strip a window from it); nothing is re-aggregated."""
    return df.withColumn("key", key).drop(*drop)


def flat_map_values(df: DataFrame, values: Column, name: str = "value",
                    position: str | None = None) -> DataFrame:
    """Zero or more records per input from an array Column; key and time are kept."""
    others = [c for c in df.columns if c != name]
    if position:
        return df.select(*others, F.posexplode(values).alias(position, name))
    return df.select(*others, F.explode(values).alias(name))


def group_by_key(df: DataFrame, key: Column | str = "key"):
    """Group by a (derived) key; records whose key is null are dropped."""
    k = F.col(key) if isinstance(key, str) else key
    return df.filter(k.isNotNull()).groupBy(k.alias("key"))


def fold(df: DataFrame, group_cols: list[str], value: str, init: Column,
         adder: Callable[[Column, Column], Column], order_cols: list[str],
         out: str = "value") -> DataFrame:
    """Fold each group's values in order from ``init`` with ``adder(acc, v)``.

    ``adder`` must be associative with ``init`` as its identity (a sum, a
    max, a concatenation) so the fold runs in bounded pieces; the seed is
    applied once per group.
    """
    red = ordered_reduce(df, group_cols, value, adder, order_cols, out="_folded")
    return red.select(*group_cols, adder(init, F.col("_folded")).alias(out))


def tap(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Side output of counts over records as they pass, without changing them.

    Returns the same rows and an ``Observation`` whose ``.get`` holds the
    metrics once an action (or a streaming batch) has run.
    """
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs
