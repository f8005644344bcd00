"""Growing topic folders as a stream whose progress is an offset for each partition.

``spark.readStream.format("topic_folder").load(path)`` reads the Parquet files
that a topic dump appends to a folder.  Saved progress names the next offset of
every topic partition, as a broker's consumer keeps it, not the files read: rows
that a dump repeats are dropped by their offset alone, in the same batch or
months later, with no state for each record.  So a partition's files must appear
in the order of their offsets, as a consumer writes them: what appears below an
offset that was read already counts as a copy.

Options: ``path`` (folders, separated by commas), ``offsets_per_task`` and
``ended``.  With ``ended`` true no more records will come, and one last row with
partition -1 says so; a service can then close what it kept open.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tidewater.sources.files import ARROW_SCHEMA, check_file_schema, file_system
from tidewater.sources.topics import RECORD_SCHEMA

END_OF_TOPIC = -1  # partition of the row that ends the stream
OFFSETS_PER_TASK = 100_000
#: A task takes up to so many times its offsets to end where a row group begins.
LONGEST_TASK = 10
#: Rows in one Arrow batch handed to Spark.
BATCH_ROWS = 10_000


class Stretch(NamedTuple):
    """Offsets of one topic partition in one row group."""
    topic: str
    partition: int
    low: int
    high: int
    file: str
    row_group: int


class OffsetRange(InputPartition):
    """Offsets of one topic partition for one task, and the row groups that may hold them."""

    def __init__(self, topic: str, partition: int, low: int, high: int, groups: list[tuple[str, int]]) -> None:
        self.topic, self.partition, self.low, self.high, self.groups = topic, partition, low, high, groups


class EndOfTopic(InputPartition):
    """The row that says that no more records will come."""

    def __init__(self) -> None:
        pass


def stretches(system: fs.FileSystem, file: str) -> list[Stretch]:
    """What a file holds, from its footer; only row groups of several partitions are looked into."""
    with pq.ParquetFile(system.open_input_file(file)) as parquet:
        check_file_schema(parquet.schema_arrow, file)
        found = []
        for number in range(parquet.num_row_groups):
            group = parquet.metadata.row_group(number)
            known = {c.path_in_schema: c.statistics for c in map(group.column, range(group.num_columns))}
            topic, partition, offset = (known[name] for name in ("topic", "partition", "offset"))
            if all(s is not None and s.has_min_max for s in (topic, partition, offset)) \
                    and topic.min == topic.max and partition.min == partition.max:
                found.append(Stretch(topic.min, partition.min, offset.min, offset.max, file, number))
            elif group.num_rows:
                ranges = parquet.read_row_group(number, ["topic", "partition", "offset"]) \
                    .group_by(["topic", "partition"]).aggregate([("offset", "min"), ("offset", "max")])
                found += [Stretch(r["topic"], r["partition"], r["offset_min"], r["offset_max"], file, number)
                          for r in ranges.to_pylist()]
        return found


def offset_ranges(found: list[Stretch], begin: int, stop: int, size: int) -> Iterator[tuple[int, int, list[Stretch]]]:
    """Ranges of about ``size`` offsets of one topic partition, each with the row groups that may hold them.

    They end where a row group begins, so that a large one is read by one task and not by
    each of many; offsets that no row group holds are passed over.
    """
    waiting = sorted((s for s in found if s.low < stop and s.high >= begin), key=lambda s: s.low)
    starts = [s.low for s in waiting]
    low, taken, held = begin, 0, []
    while low < stop and (held or taken < len(waiting)):
        if not held:
            low = max(low, starts[taken])
        following = bisect_left(starts, low + size)
        high = min(starts[following] if following < len(starts) else stop, low + LONGEST_TASK * size, stop)
        reached = bisect_left(starts, high)
        held, taken = held + waiting[taken:reached], reached
        yield low, high, held
        held, low = [s for s in held if s.high >= high], high


class TopicReader(DataSourceStreamReader):
    """Plans offset ranges from the files' footers; tasks read, sort and de-duplicate them."""

    def __init__(self, options: dict[str, str]) -> None:
        self.paths = [p.strip() for p in options["path"].split(",")]
        self.offsets_per_task = int(options.get("offsets_per_task", OFFSETS_PER_TASK))
        self.ended = options.get("ended", "false").lower() == "true"
        self.files: dict[str, list[Stretch]] = {}

    def refresh(self) -> None:
        """Look into the files that are new since the last call."""
        for path in self.paths:
            system, folder = file_system(path)
            new = [f.path for f in system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=True))
                   if f.path not in self.files and f.path.endswith(".parquet") and f.type == fs.FileType.File
                   and not any(part[:1] in ("_", ".") for part in f.path[len(folder):].split("/"))]
            with ThreadPoolExecutor(16) as pool:
                self.files |= zip(new, pool.map(lambda file, system=system: stretches(system, file), new), strict=True)

    def initialOffset(self) -> dict:
        return {"next": {}, "ended": False}

    def latestOffset(self) -> dict:
        self.refresh()
        nexts: dict[str, dict[str, int]] = {}
        for stretch in (s for found in self.files.values() for s in found):
            partitions = nexts.setdefault(stretch.topic, {})
            number = str(stretch.partition)
            partitions[number] = max(partitions.get(number, 0), stretch.high + 1)
        return {"next": nexts, "ended": self.ended}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if not self.files:
            self.refresh()
        held: dict[tuple[str, int], list[Stretch]] = {}
        for stretch in (s for found in self.files.values() for s in found):
            held.setdefault((stretch.topic, stretch.partition), []).append(stretch)
        tasks: list[InputPartition] = []
        for (topic, partition), found in sorted(held.items()):
            begin = start["next"].get(topic, {}).get(str(partition), min(s.low for s in found))
            stop = end["next"].get(topic, {}).get(str(partition), begin)
            for low, high, groups in offset_ranges(found, begin, stop, self.offsets_per_task):
                tasks.append(OffsetRange(topic, partition, low, high, [(s.file, s.row_group) for s in groups]))
        if end["ended"] and not start["ended"]:
            tasks.append(EndOfTopic())
        return tasks

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, EndOfTopic):
            yield from pa.table([[None], [None], [""], [END_OF_TOPIC], [-1], [0], [-1]], schema=ARROW_SCHEMA).to_batches()
            return
        system, _ = file_system(self.paths[0])
        records = (pc.field("topic") == partition.topic) & (pc.field("partition") == partition.partition) & (
            pc.field("offset") >= partition.low) & (pc.field("offset") < partition.high)
        tables = []
        for file, row_group in partition.groups:
            with pq.ParquetFile(system.open_input_file(file)) as parquet:
                for batch in parquet.iter_batches(row_groups=[row_group], columns=ARROW_SCHEMA.names):
                    rows = pa.Table.from_batches([batch]).select(ARROW_SCHEMA.names)
                    tables.append(rows.cast(ARROW_SCHEMA, safe=False).filter(records))
        rows = pa.concat_tables(tables) if tables else ARROW_SCHEMA.empty_table()
        steps = np.diff(rows["offset"].to_numpy())
        if (steps < 0).any():
            rows = rows.sort_by("offset")
            steps = np.diff(rows["offset"].to_numpy())
        if (steps == 0).any():
            rows = rows.filter(pa.array(np.append(True, steps > 0)))
        yield from rows.to_batches(max_chunksize=BATCH_ROWS)

    def commit(self, end: dict) -> None:
        """Progress is kept in the query's checkpoint; the topic's files stay."""


class TopicFolder(DataSource):
    """The ``topic_folder`` format."""

    @classmethod
    def name(cls) -> str:
        return "topic_folder"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options)
