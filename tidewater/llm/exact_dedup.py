"""Exact de-duplication of documents through an extendible-hash index on shared files.

Every distinct text becomes one index entry under its 64-bit key.  A directory
over the leading key bits doubles where a bucket holds more entries than its
capacity, and each bucket is a key range owned by one task, which chains the
entries whose keys collide.  Texts are told apart by comparing their bytes, not
their keys: copies meet in a hash aggregate on the text itself, which first
combines copies where they were read, so a text with millions of copies reaches
its owner as one row per scan task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bucket_directory(entries: DataFrame, capacity: int, directory_bits: int) -> DataFrame:
    """Cells of the key space with the bucket that each belongs to.

    A bucket starts at depth 0 (the whole key space) and is split by one more
    key bit while it holds more than ``capacity`` entries, down to
    ``directory_bits``.  A bucket that is overfull at that depth stays whole.
    Returns (cell, bucket), at most ``2 ** directory_bits`` rows; ``bucket`` is
    the first cell of the bucket's range, so buckets sort like keys.
    """
    cells = entries.groupBy("cell").agg(F.count(F.lit(1)).alias("entries"))
    depths = cells.select(
        "cell", "entries", F.explode(F.sequence(F.lit(0), F.lit(directory_bits))).alias("depth"))
    width = F.expr(f"shiftleft(1, {directory_bits} - depth)")
    depths = depths.withColumn("start", (F.col("cell") - F.col("cell") % width))
    held = F.sum("entries").over(Window.partitionBy("depth", "start"))
    fits = (held <= capacity) | (F.col("depth") == directory_bits)
    return (depths.select("cell", "depth", "start", fits.alias("fits")).where("fits")
            .groupBy("cell").agg(F.min_by("start", "depth").alias("bucket")))


def build_index(docs: DataFrame, path: str, text_col: str = "text", id_col: str = "doc_id",
                bucket_capacity: int = 1_000_000, directory_bits: int = 12) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` under ``path`` and return it.

    Columns: bucket, key, chain (1, 2, ... for texts that share a key),
    text_sha256, keep_id (the largest id among the copies) and group_size.
    ``path`` must be a new folder on storage that all executors share.
    """
    spark = docs.sparkSession
    text = ascii_lower(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    distinct = texts.groupBy("key", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    cell = F.shiftrightunsigned("key", 64 - directory_bits).cast("int")
    distinct.select("key", cell.alias("cell"), F.sha2("text", 256).alias("text_sha256"),
                    "keep_id", "group_size").write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    directory = bucket_directory(entries, bucket_capacity, directory_bits)
    owned = entries.join(directory, "cell").repartitionByRange("bucket", "key")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    (owned.select("bucket", "key", chain.alias("chain"), "text_sha256", "keep_id", "group_size")
     .write.parquet(f"{path}/buckets"))
    return spark.read.parquet(f"{path}/buckets")


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     **index_options) -> DataFrame:
    """For every document, the copy that stays and the number of copies.

    Texts are equal when they are identical after lower-casing A-Z only; a null
    text equals an empty one.  The copy with the largest id stays.  Rows that
    repeat both id and text are returned once each, with the same values.  An
    empty input gives an empty result, and columns besides id and text are
    ignored.  Returns (doc_id, keep_id, group_size, kept, text_sha256).
    """
    index = build_index(docs, scratch_path(docs.sparkSession, "text-index"), text_col, id_col,
                        **index_options)
    text = ascii_lower(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
                        F.sha2(text, 256).alias("text_sha256"))
    found = keyed.join(index.drop("bucket", "chain"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  **index_options) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged, one row for each id."""
    index = build_index(docs, scratch_path(docs.sparkSession, "text-index"), text_col, id_col,
                        **index_options)
    kept = index.select(F.col("keep_id").alias("__keep_id"))
    stay = docs.join(kept, docs[id_col].eqNullSafe(kept["__keep_id"]), "left_semi")
    return stay.dropDuplicates([id_col])


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
