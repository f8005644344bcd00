"""Removal of every passage that occurs twice, byte for byte, anywhere in a corpus.

Passages are strings of a fixed number of bytes.  Each belongs to the mark in
it, the shorter string with the smallest hash, so equal passages have equal
marks.  Neighbouring passages with the same mark form a section.  Sections whose
mark occurs twice in the corpus are gathered by mark into shards, where a suffix
array with its common prefixes shows which passages repeat.  A mark with very
many sections is spread over several shards; the passages of those are merged
by binary search.  So no text is compared with more than its own shard, and
nothing is decided by hashes alone but for the merging, which takes 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.hot_keys import join_counted
from tidewater.llm.suffix_arrays import END, agreement_with_previous, first_words, suffix_order
from tidewater.llm.text_arrays import BYTE_VALUES, Powers, mixed, range_hashes, text_blocks
from tidewater.session import scratch_path

#: Text in one suffix array, and sections of one mark in one shard.
SHARD_BYTES = 400_000
SHARD_SECTIONS = 20_000

SECTIONS = "row long, tag int, mark long, section long, start int, windows int"
WANTED = "shard long, part int, mark long, section long, copies long, windows int, bytes binary"
FOUND = ("mark long, section long, copies long, repeats array<struct<begin:int,end:int>>,"
         " others array<struct<at:int,signature:long>>")
SPLIT = "mark long, section long, copies long, at int"


def runs_of(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true flags; no run crosses a place in ``breaks``."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[breaks] = True
    before = np.concatenate(([False], flags))
    after = np.append(flags, False)
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def sections_of(data: np.ndarray, offsets: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Row, mark, hash, start and number of passages of each section of the texts in a block."""
    mark_length = max(length // 4, 1)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not counts.sum():
        return (np.empty(0, np.int64),) * 5
    powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers.up[:len(data)], out=sums[1:])
    hashes = mixed((sums[mark_length:] - sums[:-mark_length]) * powers.down[:len(data) - mark_length + 1])
    place_bits = np.uint64((1 << len(data).bit_length()) - 1)
    least = hashes & ~place_bits | np.arange(len(hashes), dtype=np.uint64)
    width, held = length - mark_length + 1, 1
    while held < width:
        step = min(held, width - held)
        least = np.minimum(least[:-step], least[step:])
        held += step
    row = np.repeat(np.arange(len(counts)), counts)
    passage = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    mark = (least[passage] & place_bits).astype(np.int64)
    new = np.concatenate(([True], (mark[1:] != mark[:-1]) | (row[1:] != row[:-1])))
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(row)))
    start, row = passage[first], row[first]
    end = start + windows - 1 + length
    section = mixed((sums[end] - sums[start]) * powers.down[start])
    return row, hashes[mark[first]].astype(np.int64), section.astype(np.int64), start - offsets[row], windows


def _mark(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch.column(2)):
                row, mark, section, start, windows = sections_of(data, offsets, length, powers)
                row = pa.array(row + first_row)
                yield pa.record_batch(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(mark), pa.array(section),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    names=["row", "tag", "mark", "section", "start", "windows"])
    return run


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte ranges one after another."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _cut(length: int):
    """Cut the wanted sections out of their texts."""
    names = ["shard", "part", "mark", "section", "copies", "windows", "bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch.column(0)):
                wanted = batch.column(1).slice(first_row, len(offsets) - 1)
                row = pc.list_parent_indices(wanted).to_numpy()
                wanted = wanted.flatten()
                starts = wanted.field("start").to_numpy() + offsets[row]
                sizes = wanted.field("windows").to_numpy().astype(np.int64) + length - 1
                ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                texts = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(gathered(data, starts, sizes))])
                yield pa.record_batch([*(wanted.field(n) for n in names[:-1]), texts], names=names)
    return run


def _compare(length: int):
    """Which passages of a shard's sections occur twice in the corpus, as far as the shard shows."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        columns = {n: table[n].to_numpy() for n in ("part", "mark", "section", "copies", "windows")}
        texts = table["bytes"].combine_chunks().cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        sizes = np.diff(offsets)
        text = np.full(sizes.sum() + len(sizes), END, np.uint8)
        begin = np.cumsum(sizes + 1) - sizes - 1
        text[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = np.frombuffer(
            data, np.uint8)[offsets[0]:offsets[-1]]
        left = np.repeat(begin + sizes, sizes + 1) - np.arange(len(text))
        words = first_words(text, left)
        before, shared = agreement_with_previous(suffix_order(words, left), words, left, length)
        known = shared >= length
        repeated = known.copy()
        repeated[before[known]] = True

        windows = columns["windows"].astype(np.int64)
        owner = np.repeat(np.arange(len(windows)), windows)
        first = np.cumsum(windows) - windows
        at = np.arange(len(owner)) - first[owner]
        place = begin[owner] + at
        starts, ends = runs_of(repeated[place] | (columns["copies"][owner] > 1), first)
        run_offsets = np.searchsorted(starts, np.append(first, len(owner))).astype(np.int32)
        repeats = pa.StructArray.from_arrays(
            [pa.array(at[starts].astype(np.int32)), pa.array((at[ends - 1] + 1).astype(np.int32))], ["begin", "end"])

        # Of a mark that other shards have too, each different passage is told once.
        told = np.flatnonzero((columns["part"][owner] >= 0) & ~known[place])
        signature = range_hashes(text, place[told], place[told] + length, Powers()) if len(told) else told
        other_offsets = np.searchsorted(told, np.append(first, len(owner))).astype(np.int32)
        others = pa.StructArray.from_arrays(
            [pa.array(at[told].astype(np.int32)), pa.array(signature.astype(np.int64))], ["at", "signature"])
        return pa.table([table["mark"], table["section"], table["copies"],
                         pa.ListArray.from_arrays(run_offsets, repeats),
                         pa.ListArray.from_arrays(other_offsets, others)],
                        names=["mark", "section", "copies", "repeats", "others"])
    return run


def _merge(table: pa.Table) -> pa.Table:
    """The passages that more than one shard has: look each one up among all, in order of signature."""
    mark, signature = table["mark"].to_numpy(), table["signature"].to_numpy()
    order = np.lexsort((mark, signature))
    mark, signature = mark[order], signature[order]
    first = np.searchsorted(signature, signature, "left")
    last = np.searchsorted(signature, signature, "right") - 1
    place = np.arange(len(order))
    near = np.where(place > first, place - 1, np.minimum(place + 1, last))
    far = np.where(place < last, place + 1, np.maximum(place - 1, first))
    twice = ((near != place) & (mark[near] == mark)) | ((far != place) & (mark[far] == mark))
    return table.select(["mark", "section", "copies", "at"]).take(pa.array(order[twice]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts."""
    for batch in batches:
        for first_row, data, offsets in text_blocks(batch.column(1)):
            spans = batch.column(2).slice(first_row, len(offsets) - 1)
            row = pc.list_parent_indices(spans).to_numpy()
            spans = spans.flatten()
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, spans.field("begin").to_numpy() + offsets[row], 1)
            np.add.at(edges, spans.field("end").to_numpy() + offsets[row], -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[offsets])
            starts, _ = runs_of(gone, offsets)
            kept = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed)))
            text = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(removed), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            yield pa.record_batch(
                [batch.column(0).slice(first_row, len(removed)), text.cast(pa.binary()), pa.array(np.diff(offsets)),
                 pa.array(removed), pa.array(np.diff(np.searchsorted(starts, offsets)))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def repeated_spans(texts: DataFrame, length: int, path: str) -> DataFrame:
    """The bytes of each text (row, tag, text) that a repeated passage covers: row, tag and spans (begin, end)."""
    spark = texts.sparkSession
    texts.mapInArrow(_mark(length), SECTIONS).write.parquet(f"{path}/sections")
    sections = spark.read.parquet(f"{path}/sections")
    (sections.groupBy("mark").agg(F.count(F.lit(1)).alias("marked")).where("marked > 1")
     .write.parquet(f"{path}/marks"))
    marks = spark.read.parquet(f"{path}/marks")
    join_counted(sections, marks.withColumn("n", F.col("marked")), ["mark"], "n").write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")

    # One copy of each different section is compared, and stands for all.
    kinds = candidates.groupBy("mark", "section").agg(
        F.count(F.lit(1)).alias("copies"), F.max("marked").alias("marked"),
        F.min(F.struct("row", "tag", "start", "windows")).alias("copy"))
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    size = kinds.agg(F.sum(F.col("copy.windows") + length)).first()[0] or 0
    parts = F.ceil(F.col("marked") / SHARD_SECTIONS)
    part = F.when(parts > 1, F.pmod("section", parts)).otherwise(-1).cast("int")
    shard = F.pmod(F.xxhash64("mark", part), F.lit(size // SHARD_BYTES + 1))
    wanted = kinds.groupBy("copy.row", "copy.tag").agg(F.collect_list(F.struct(
        shard.alias("shard"), part.alias("part"), "mark", "section", "copies", "copy.windows", "copy.start")).alias("wanted"))
    pieces = texts.join(wanted, ["row", "tag"]).select("text", "wanted").mapInArrow(_cut(length), WANTED)
    pieces.groupBy("shard").applyInArrow(_compare(length), FOUND).write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")

    others = compared.where(F.size("others") > 0).select("mark", "section", "copies", F.explode("others").alias("o"))
    others = others.select("mark", "section", "copies", "o.at", "o.signature")
    buckets = others.count() // SHARD_BYTES + 1
    merged = (others.groupBy(F.pmod("signature", F.lit(buckets)).alias("bucket")).applyInArrow(_merge, SPLIT)
              .select("mark", "section", "copies", F.array(F.struct(F.col("at").alias("begin"), (F.col("at") + 1).alias("end")))
                      .alias("repeats")))
    (compared.where(F.size("repeats") > 0).select("mark", "section", "copies", "repeats").unionByName(merged)
     .groupBy("mark", "section").agg(F.max("copies").alias("copies"), F.flatten(F.collect_list("repeats")).alias("repeats"))
     .write.parquet(f"{path}/repeats"))
    found = join_counted(candidates, spark.read.parquet(f"{path}/repeats"), ["mark", "section"], "copies")
    span = F.transform("repeats", lambda r: F.struct(
        (F.col("start") + r.begin).alias("begin"), (F.col("start") + r.end + length - 1).alias("end")))
    return (found.select("row", "tag", span.alias("spans")).groupBy("row", "tag")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeated_passages(docs: DataFrame, length: int = 200, text_col: str = "text",
                             id_col: str = "doc_id") -> DataFrame:
    """Every document without the bytes that repeated passages cover.

    A passage is a string of ``length`` bytes of UTF-8 text inside one
    document.  If it starts at two places or more, in the same document or in
    others, each byte of it goes, at every place; passages may overlap, and are
    judged on the input alone.  Repeated rows are copies of each other.

    Returns doc_id, kept (the bytes that stay, which may cut a character),
    n_bytes, n_removed and n_spans (removed stretches).  A null text is empty,
    a text shorter than a passage stays, an empty table gives an empty result,
    other columns are ignored, and a text of any length is taken whole.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("row"), F.hash("text").alias("tag"), "text")
    spans = repeated_spans(rows.select("row", "tag", "text"), length, scratch_path(docs.sparkSession, "passages"))
    none = F.array().cast("array<struct<begin:int,end:int>>")
    return (rows.join(spans, ["row", "tag"], "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
            .mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of the whole documents table, as a digest of each document."""
    found = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
