"""Joins whose large side may hold a third of its rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows is hot, so there are fewer hot keys than its inverse.
HOT_SHARE = 1e-3


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` for each key.

    ``facts[count]`` says how many of ``rows`` have the key.  The facts of hot
    keys, a thousand at most, are sent to the rows where they lie; only the
    other rows are shuffled.  Both inputs are read twice and should be stored
    tables; ``count`` is not in the result, and keys are never null.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) > total * HOT_SHARE
    hot = F.broadcast(facts.where(is_hot).drop(count))
    rare = facts.where(~is_hot).drop(count)
    joined = rows.join(hot, keys).unionByName(rows.join(hot.select(keys), keys, "left_anti").join(rare, keys))
    return joined
