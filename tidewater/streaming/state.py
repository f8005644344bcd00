"""Exactly-once micro-batch plumbing for ``foreachBatch`` jobs.

Spark's file and Kafka sources replay a failed micro-batch with the same
batch id and the same input.  The jobs here make every write a function of
(batch id, input, state of the previous batch):

- small state tables are versioned by batch id: batch ``n`` reads version
  ``n - 1`` and writes version ``n``;
- outputs are written under ``batch_id=n`` with overwrite.

A replayed batch therefore rewrites the same files, so a restart neither loses
nor repeats output.  All paths live in shared storage (the checkpoint folder),
never on a machine-local disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


class VersionedTable:
    """A small state table with one Parquet version per micro-batch."""

    def __init__(self, root: str, schema: T.StructType, keep_versions: int = 2):
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep_versions = keep_versions
        self._written: list[int] = []  # versions this object wrote in this run

    def path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:012d}"

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state as of the end of ``batch_id - 1`` (empty before the first batch).

        Every batch writes every state table, so a missing previous version
        means lost state; that stops the job instead of silently starting over.
        """
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        if not _exists(spark, self.path(batch_id - 1)):
            raise RuntimeError(f"state version {batch_id - 1} missing under {self.root}")
        return spark.read.schema(self.schema).parquet(self.path(batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``, then prune this run's older versions.

        A replayed batch reads only the version before it, so the newest
        ``keep_versions`` are kept.  Only versions written by this object in
        this run are ever removed; the root folder and versions from other
        runs are left alone.
        """
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite") \
            .parquet(self.path(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        spark = df.sparkSession
        while len(self._written) > self.keep_versions:
            old = self._written.pop(0)
            if old < batch_id - 1:
                _delete(spark, self.path(old))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest complete version (for reading the table outside a stream)."""
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return spark.createDataFrame([], self.schema)
        versions = sorted(s.getPath().getName() for s in fs.listStatus(root)
                          if s.getPath().getName().startswith("v="))
        for v in reversed(versions):
            if _exists(spark, f"{self.root}/{v}"):
                return spark.read.schema(self.schema).parquet(f"{self.root}/{v}")
        return spark.createDataFrame([], self.schema)


def batch_written(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    """Whether a micro-batch's output is complete."""
    return _exists(spark, os.path.join(out_dir, f"batch_id={batch_id:012d}"))


def write_batch_output(df: DataFrame, out_dir: str, batch_id: int,
                       partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output under ``batch_id=n``, replacing a partial earlier try."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(out_dir, f"batch_id={batch_id:012d}"))


def read_output(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of a job, with ``batch_id`` as a column."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).option("basePath", out_dir).parquet(out_dir)
