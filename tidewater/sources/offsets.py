"""Consumer-group commit logs: one row per committed position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in OFFSETS_SCHEMA.fields:
        if have.get(f.name) != f.dataType:
            raise ValueError(f"{path}: column {f.name} missing or not {f.dataType.simpleString()}")
    return df.select(*[f.name for f in OFFSETS_SCHEMA.fields])


def last_commits(commits: DataFrame, keys=("group_id", "topic", "partition")) -> DataFrame:
    """The last commit per key: latest ``commit_time``, ties to the higher offset.

    ``max_by`` over a struct is a partial aggregate, so a busy group is
    combined map-side before the shuffle.
    """
    order = F.struct("commit_time", "committed_offset")
    return (commits.groupBy(*keys)
            .agg(F.max(order).alias("_last"))
            .select(*keys, F.col("_last.committed_offset").alias("committed_offset"),
                    F.col("_last.commit_time").alias("commit_time")))
