"""An output folder that shows each batch of records whole and once.

``df.writeStream.format("record_folder").start(path)`` writes key and value bytes.
Tasks write under a name that readers skip.  When all tasks of a batch are done, its files
become visible together, by one rename to ``batch=N``; a task that fails halfway
leaves nothing to see, and a batch that is run again after a stop finds its
number taken.  The file system must rename folders in one step, as HDFS and
shared POSIX file systems do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidewater.sources.files import file_system

STAGED = "_staged"


@dataclass
class WrittenFile(WriterCommitMessage):
    """A finished file that is not visible yet; no name if the task had no records."""
    name: str | None


class RecordWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, folder = file_system(self.path)
        name, writer = None, None
        try:
            for batch in iterator:
                if batch.num_rows and writer is None:
                    name = f"{uuid.uuid4().hex}.parquet"
                    system.create_dir(f"{folder}/{STAGED}")
                    writer = pq.ParquetWriter(f"{folder}/{STAGED}/{name}", batch.schema, filesystem=system)
                if batch.num_rows:
                    writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        system, folder = file_system(self.path)
        names = [m.name for m in messages if m is not None and m.name]
        target = f"{folder}/batch={batchId}"
        if not names:
            return
        if system.get_file_info(target).type != fs.FileType.NotFound:  # shown before a stop
            self.abort(messages, batchId)
            return
        whole = f"{folder}/{STAGED}/{batchId}-{uuid.uuid4().hex}"
        system.create_dir(whole)
        for name in names:
            system.move(f"{folder}/{STAGED}/{name}", f"{whole}/{name}")
        system.move(whole, target)

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Remove the files that this batch's finished tasks have just written."""
        system, folder = file_system(self.path)
        for message in messages:
            if message is not None and message.name:
                system.delete_file(f"{folder}/{STAGED}/{message.name}")


class RecordFolder(DataSource):
    """The ``record_folder`` format."""

    @classmethod
    def name(cls) -> str:
        return "record_folder"

    def streamWriter(self, schema: StructType, overwrite: bool) -> RecordWriter:
        return RecordWriter(self.options["path"])
