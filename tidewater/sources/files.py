"""Parquet files of topic records, as tasks and stream readers open them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


class SchemaMismatch(ValueError):
    """The files at a path do not hold the record schema."""


ARROW_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def check_file_schema(schema: pa.Schema, where: str) -> None:
    """Raise ``SchemaMismatch`` unless a file has every record column with a fitting type."""
    problems = []
    for field in ARROW_SCHEMA:
        at = schema.get_field_index(field.name)
        found = schema.field(at).type if at >= 0 else None
        same = found == field.type or (pa.types.is_timestamp(field.type) and found and pa.types.is_timestamp(found))
        if not same:
            problems.append(f"{field.name} is {found or 'missing'}, expected {field.type}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def footer_problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The problem of each file, by its path, whose footer lacks the record schema."""
    for batch in batches:
        problems = []
        for path in batch.column(0).to_pylist():
            system, file = file_system(path)
            with system.open_input_file(file) as opened:
                try:
                    check_file_schema(pq.read_schema(opened), path)
                except SchemaMismatch as mismatch:
                    problems.append(str(mismatch))
        yield pa.record_batch({"problem": pa.array(problems, pa.string())})
