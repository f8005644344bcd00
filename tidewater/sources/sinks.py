"""Output sinks: records to a topic folder or a Kafka topic, batch or stream.

An output record is ``key`` and ``value`` bytes.  Text columns are encoded
as UTF-8 and counts as 8-byte big-endian integers (see
:mod:`tidewater.functions.encoding`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.encoding import long_be_bytes, utf8_bytes


def _as_bytes(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return c
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return long_be_bytes(c)
    return utf8_bytes(c.cast("string"))


def as_output_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Project ``key`` and ``value`` to bytes, as a topic receives them."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(_as_bytes(F.col(key), types[key]).alias("key"),
                     _as_bytes(F.col(value), types[value]).alias("value"))


def write_records(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write output records to a topic folder (Parquet files of key/value bytes)."""
    as_output_records(df).write.mode(mode).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write output records to a Kafka topic (needs the Spark Kafka connector)."""
    (as_output_records(df).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
