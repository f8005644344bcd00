"""Topic records: the fixed record schema, reading, decoding and de-duplication.

A topic dump holds one row per record as a consumer receives it, with the
columns of Spark's Kafka source.  Dumps repeat stretches of rows; rows that
share ``(topic, partition, offset)`` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import SchemaMismatch, footer_problems

#: File systems whose footers tasks can read on their own; elsewhere only the schema that Spark infers is checked.
FOOTER_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]


def check_record_schema(schema: T.StructType, where: str = "") -> None:
    """Raise ``SchemaMismatch`` unless every record column is present with its type."""
    have = {f.name: f.dataType for f in schema.fields}
    problems = []
    for f in RECORD_SCHEMA.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (Parquet) and check it against the record schema.

    The schema is compared with every file's footer before any data is read,
    so a wrong file fails the job instead of silently giving nulls.  Spark
    itself looks into one file only; the footers of a folder are read by tasks.
    """
    df = spark.read.parquet(path)
    check_record_schema(df.schema, path)
    files = df.inputFiles()
    if len(files) > 1 and files[0].split(":", 1)[0] in FOOTER_SCHEMES:
        rows = spark.createDataFrame([(f,) for f in files], "path string").repartition(min(len(files), 1000))
        wrong = rows.mapInArrow(footer_problems, "problem string").take(1)
        if wrong:
            raise SchemaMismatch(wrong[0].problem)
    return df.select(*RECORD_COLUMNS)


def utf8_text(c: Column | str) -> Column:
    """Bytes read as UTF-8, each maximal invalid subpart becoming one U+FFFD."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def utf8_valid(c: Column | str) -> Column:
    """Whether bytes are valid UTF-8; null for null bytes."""
    col = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(col.cast("string"))


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies are identical, so any row stands for the record.  Call this after
    the job's own filters and projections: copies stay copies through them,
    and the shuffle then carries only the narrow, filtered rows.
    """
    return df.dropDuplicates(id_cols or RECORD_ID)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per record when every column is the record's own (raw) value.

    Copies are identical rows, so a plain ``distinct`` keeps the same rows as
    :func:`distinct_records`, but runs as a hash aggregate with no buffers
    (``dropDuplicates`` keeps ``first`` buffers, which turns binary and
    string columns into a sort-based aggregate) and folds copies map-side.
    Use :func:`distinct_records` when columns are derived by expensive
    expressions, so filters on them stay above the aggregate.
    """
    return df.distinct()
