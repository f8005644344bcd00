"""User aggregates over ordered records, for states that no built-in aggregate has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Parts of a key whose states one task merges first.
FAN_IN = 1000
#: States in one Arrow batch handed to Spark.
BATCH_STATES = 5000


def aggregate_stretches(rows: DataFrame, key: str, stretch: str, order: list[str], fold: Callable[[pa.RecordBatch], dict],
                        merge: Callable[[dict, dict], dict], state: str) -> DataFrame:
    """One state per key from its rows in ``order``.

    ``stretch`` numbers consecutive parts of a key's rows (hours, say), which go
    to different tasks.  ``fold`` makes a state from some sorted rows, and
    ``merge`` one from the states of two runs of rows that follow each other.
    Rows stream through a task in sorted batches, so no part has to fit in
    memory; the states of a key's parts are merged as a tree, ``FAN_IN`` at a time.
    ``state`` is the schema of the states; ``key`` is text.
    """
    schema = f"key string, part long, {state}"
    parts = rows.select(F.col(key).alias("key"), F.col(stretch).cast("long").alias("part"),
                        *[c for c in rows.columns if c not in (key, stretch)])
    states = (parts.repartition("key", "part").sortWithinPartitions("key", "part", *order)
              .mapInArrow(_states(fold, merge, schema), schema))
    for group in ([F.floor(F.col("part") / FAN_IN)], []):
        states = (states.repartition("key", *group).sortWithinPartitions("key", "part")
                  .withColumn("part", group[0] if group else F.lit(0).cast("long"))
                  .mapInArrow(_states(None, merge, schema), schema))
    return states.drop("part")


def _states(fold: Callable[[pa.RecordBatch], dict] | None, merge: Callable[[dict, dict], dict], schema: str):
    """One state for each run of rows with the same key and part; without ``fold`` the rows are states."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def states_of(batch: pa.RecordBatch) -> Iterator[dict]:
        if fold is None:
            yield from batch.to_pylist()
        elif batch.num_rows:
            key, part = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
                yield fold(batch.slice(begin, end - begin)) | {
                    "key": batch.column(0)[begin].as_py(), "part": int(part[begin])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for batch in batches:
            for state in states_of(batch):
                if done and (done[-1]["key"], done[-1]["part"]) == (state["key"], state["part"]):
                    done[-1] = merge(done[-1], state) | {"key": state["key"], "part": state["part"]}
                else:
                    done.append(state)
            if len(done) > BATCH_STATES:
                yield pa.RecordBatch.from_pylist(done[:-1], schema=arrow)
                done = done[-1:]
        yield pa.RecordBatch.from_pylist(done, schema=arrow)
    return run
