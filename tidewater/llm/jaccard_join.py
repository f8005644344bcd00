"""Exact Jaccard join of documents on word shingles.

The join is a product of the sparse document by shingle matrix with its own
transpose, computed in blocks of shingles:

1. Each document's set of shingles gets a 64-bit signature.  Documents with
   equal sets are one row of the matrix, so copies never multiply.
2. Shingles are ordered from rare to frequent.  Two sets of Jaccard similarity
   of at least t share one of the first ``n - ceil(t * n) + 1`` shingles of
   each, so only those entries of the matrix enter the product.
3. A block holds a share of the shingles.  Rows that meet in a column are first
   paired with a few of them only, those that have the fewest rarer shingles.  In a group
   of near copies these are the least changed, so one component is found without forming its pairs.
4. Only columns that still span several components are multiplied out, across
   components.  Rows of a column that many rows share are cut into tiles, and
   each pair of tiles is multiplied out inside one task, which returns only
   links.  So a large group makes no row for each of its pairs.
5. A pair's overlap is accumulated over its columns.  Pairs that cannot reach
   the overlap their sizes call for, even if all that did not enter the product
   were shared, are discarded; the others are settled on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.hot_keys import join_counted
from tidewater.llm.text_arrays import Powers, mixed, shingle_sets
from tidewater.session import scratch_path

POSTING = np.dtype([("shingle", "u8"), ("row", "i8"), ("size", "i4"), ("at", "i4")])
#: Shingles looked at together when a task counts repeated ones.
COUNTED = 4_000_000
#: Entries of the filter that names documents with candidates: 2**23 bits, 1 MB at any input size.
FILTER_BITS = 1 << 23


def signature(hashes: np.ndarray) -> int:
    """One signed 64-bit value for a set of hashes."""
    return int(mixed(mixed(hashes).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _profile(size: int):
    """Map texts to (doc_id, row, n) and to (shingle, times) for shingles a task sees repeatedly."""
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n", pa.int64()),
                        ("shingle", pa.int64()), ("times", pa.int64())])

    def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(parts), return_counts=True)
        values, times = values[times > 1].view(np.int64), times[times > 1]
        empty = pa.nulls(len(values), pa.int64())
        return pa.record_batch([empty, empty, empty, pa.array(values), pa.array(times)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, parts, held = Powers(), [], 0
        for batch in batches:
            rows, sizes = [], []
            for _, hashes in shingle_sets(batch.column(1), size, powers):
                rows.append(signature(hashes))
                sizes.append(len(hashes))
                parts.append(hashes)
                held += len(hashes)
                if held > COUNTED:
                    yield repeated(parts)
                    parts, held = [], 0
            empty = pa.nulls(len(rows), pa.int64())
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.int64()), pa.array(sizes, pa.int64()),
                                   empty, empty], schema=schema)
        if parts:
            yield repeated(parts)
    return run


def frequency_classes(counted: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most repeated shingles, at most ``most``, with the base-2 logarithm of their count.

    They only set the order of shingles, which decides how much work the
    product takes, never which pairs it finds.
    """
    totals = (counted.groupBy("shingle").agg(F.sum("times").alias("times"))
              .withColumn("level", F.floor(F.log2("times"))).where("level >= 2"))
    levels = sorted(totals.groupBy("level").count().collect(), reverse=True)
    least, held = None, 0
    for level, count in levels:
        if held + count > most:
            break
        least, held = level, held + count
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.uint8)
    table = totals.where(F.col("level") >= least).select("shingle", F.col("level").cast("int")).toArrow()
    shingles = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table.column(1).to_numpy().astype(np.uint8)[order]


def _postings(size: int, threshold: Fraction, blocks: int, frequent):
    """Map texts to packed matrix entries, dealt out to blocks of shingles."""
    schema = pa.schema([("block", pa.int32()), ("entries", pa.binary())])

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(parts)
        block = (entries["shingle"] % np.uint64(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        entries, block = entries[order], block[order]
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        return pa.record_batch([pa.array(block[cuts]), pa.array(
            [x.tobytes() for x in np.split(entries, cuts[1:])], pa.binary())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, levels = frequent.value
        powers, parts, held, seen = Powers(), [], 0, set()
        for batch in batches:
            for _, hashes in shingle_sets(batch.column(0), size, powers):
                n = len(hashes)
                row = signature(hashes)
                if not n or row in seen:
                    continue
                if len(seen) < 1_000_000:  # copies that get past this merge in their block
                    seen.add(row)
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)
                    level = np.where(shingles[at] == hashes, levels[at], 0)
                    if level.any():
                        hashes = hashes[np.argsort(level, kind="stable")]
                needed = -(-n * threshold.numerator // threshold.denominator)
                entries = np.empty(n - needed + 1, POSTING)
                entries["shingle"], entries["row"] = hashes[:len(entries)], row
                entries["size"], entries["at"] = n, np.arange(len(entries))
                parts.append(entries)
                held += len(entries)
                if held > 1_000_000:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)
    return run


#: Rows of a column that all its rows are paired with at first.
CENTRES = 24
MEETINGS = pa.schema([("shingle", pa.int64()), ("a", pa.int64()), ("size_a", pa.int32()), ("at_a", pa.int32()),
                      ("b", pa.int64()), ("size_b", pa.int32()), ("at_b", pa.int32())])


def _can_link(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Whether the sizes of two sets, and the places of a shared shingle in them, allow the overlap."""
    most = np.minimum(x["at"], y["at"]) + np.minimum(x["size"] - x["at"], y["size"] - y["at"]).astype(np.int64)
    t, whole = threshold.numerator, threshold.denominator
    return most * (t + whole) >= (x["size"].astype(np.int64) + y["size"]) * t


def _shared_columns(block: pa.Table, threshold: Fraction) -> pa.Table:
    """The entries of shingles that several rows hold, and the pairs of each with the column's centres.

    An entry has no b; a pair has no shingle.
    """
    entries = np.concatenate([np.frombuffer(x.as_buffer(), POSTING) for x in block.column("entries")])
    # Rows with the fewest rarer shingles come first: they are closest to what the column's rows have in common.
    entries = entries[np.lexsort((entries["row"], entries["at"], entries["shingle"]))]
    shingle, row = entries["shingle"], entries["row"]
    fresh = np.ones(len(entries), bool)  # the same row may come from several tasks
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    entries = entries[fresh]
    begins = np.flatnonzero(np.concatenate(([True], entries["shingle"][1:] != entries["shingle"][:-1])))
    lengths = np.diff(begins, append=len(entries))
    entries, lengths = entries[np.repeat(lengths > 1, lengths)], lengths[lengths > 1]
    begin = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(entries)) - begin

    def table(shingles: pa.Array, x: np.ndarray, others: list[pa.Array]) -> pa.Table:
        own = [pa.array(np.ascontiguousarray(x[name])) for name in ("row", "size", "at")]
        return pa.table([shingles, *own, *others], schema=MEETINGS)

    found = [table(pa.array(entries["shingle"].view(np.int64)), entries,
                   [pa.nulls(len(entries), f.type) for f in list(MEETINGS)[4:]])]
    for k in range(CENTRES):
        later = np.flatnonzero(place > k)
        x, centre = entries[later], entries[begin[later] + k]
        able = _can_link(x, centre, threshold)
        x, centre = x[able], centre[able]
        found.append(table(pa.nulls(len(x), pa.int64()), x,
                           [pa.array(np.ascontiguousarray(centre[name])) for name in ("row", "size", "at")]))
    return pa.concat_tables(found)


def _filter_bits(docs: DataFrame) -> np.ndarray:
    """A bit for each of ``FILTER_BITS`` classes of doc_id, set if any given one is in it; null counts as 0."""
    slot = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(FILTER_BITS)) + 1
    parts = docs.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in parts:
        at = (bucket - 1) * len(part)
        bits[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _whole_sets(size: int, wanted):
    """Map (doc_id, text) to (row, all shingles) for the documents that the filter lets through."""
    schema = pa.schema([("row", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), set()
        for batch in batches:
            rows, sets = [], []
            slot = batch.column(0).fill_null(0).to_numpy() % FILTER_BITS
            texts = batch.column(1).filter(pa.array((wanted.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for _, hashes in shingle_sets(texts, size, powers):
                row = signature(hashes)
                if len(hashes) and row not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(row)
                    rows.append(row)
                    sets.append(hashes.tobytes())
                if len(rows) >= 1000:
                    yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(sets, pa.binary())], schema=schema)
                    rows, sets = [], []
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(sets, pa.binary())], schema=schema)
    return run


def _overlapping(threshold: Fraction):
    """Keep the pairs whose accumulated overlap reaches the threshold."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                overlap = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[k] = overlap * threshold.denominator >= threshold.numerator * (len(both) - overlap)
            kept = pa.array(linked)
            yield pa.record_batch([batch.column(0).filter(kept), batch.column(1).filter(kept)], schema=schema)
    return run


def promising(met: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs that can still reach the threshold, from one row for each column they share.

    ``met`` has (a, b, size_a, size_b, at_a, at_b), where ``at`` is the place of
    the shared shingle in the order of either set.  After the last one, at most
    the rest of either set can be shared as well.
    """
    t, whole = threshold.numerator, threshold.denominator
    counted = met.groupBy("a", "b", "size_a", "size_b").agg(
        F.count(F.lit(1)).alias("shared"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
    outside = F.ceil(F.greatest("size_a", "size_b") * t / whole) - 1
    after = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) - 1
    most = F.col("shared") + F.least(outside, after)
    return counted.where(most * (t + whole) >= (F.col("size_a") + F.col("size_b")) * t).select("a", "b")


def sets_of(docs: DataFrame, members: DataFrame, rows: DataFrame, shingle_words: int, path: str) -> DataFrame:
    """(row, shingles) with the whole sets of at least the given rows; intermediate tables go under ``path``.

    ``members`` has the row of each document.  Sets are made again from one
    document of each row, so most texts are not cut into shingles a second time.
    """
    spark = docs.sparkSession
    holders = members.groupBy("row").agg(F.min("doc_id").alias("doc_id"))
    wanted = spark.sparkContext.broadcast(_filter_bits(holders.join(rows.distinct(), "row", "left_semi")))
    docs.mapInArrow(_whole_sets(shingle_words, wanted), "row long, shingles binary").write.parquet(f"{path}/sets")
    return spark.read.parquet(f"{path}/sets").dropDuplicates(["row"])


def linked_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (a, b) of rows whose whole sets are similar enough."""
    with_sets = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                 .select("a", "b", "set_a", "set_b"))
    return with_sets.mapInArrow(_overlapping(threshold), "a long, b long")


#: Columns with more rows than this are multiplied out in tiles.
JOINED_ROWS = 32
#: A tile has about so many rows, or fewer if their sets have more shingles than this together.
TILE_ROWS, TILE_SHINGLES = 500, 500_000
#: Columns of a tile held densely at a time; those with fewer rows than the second number are added up as pairs.
DENSE_COLUMNS, DENSE_ROWS = 4096, 8


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share: the incidence matrix times its transpose."""
    count = len(sets)
    shingle = np.concatenate(sets)
    row = np.repeat(np.arange(count), [len(x) for x in sets])
    order = np.argsort(shingle, kind="stable")
    shingle, row = shingle[order], row[order]
    begins = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
    held = np.diff(begins, append=len(shingle))
    column, rows = np.repeat(np.arange(len(held)), held), np.repeat(held, held)

    few = (rows > 1) & (rows < DENSE_ROWS)
    x, c = row[few], column[few]
    total = np.zeros(count * count, np.int64)
    for k in range(1, DENSE_ROWS - 1):
        same = c[k:] == c[:-k]
        total += np.bincount(x[:-k][same] * count + x[k:][same], minlength=count * count)
    total = total.reshape(count, count)
    total += total.T

    many = rows >= DENSE_ROWS
    x, c = row[many], np.cumsum(np.diff(column[many], prepend=-1) > 0) - 1
    for start in range(0, int(c[-1]) + 1 if len(c) else 0, DENSE_COLUMNS):
        low, high = np.searchsorted(c, (start, start + DENSE_COLUMNS))
        block = np.zeros((count, int(c[high - 1]) - start + 1), np.float32)
        block[x[low:high], c[low:high] - start] = 1
        total += (block @ block.T).astype(np.int64)
    return total


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links of a symmetric matrix as still connect what all of them connect."""
    left = linked.any(axis=1)
    ends: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        left[start] = False
        border = np.array([start])
        while len(border):
            near = linked[border] & left
            reached = np.flatnonzero(near.any(axis=0))
            ends.append((border[near[:, reached].argmax(axis=0)], reached))
            left[reached] = False
            border = reached
    return np.concatenate([a for a, _ in ends]), np.concatenate([b for _, b in ends])


def _tile_links(threshold: Fraction):
    """Map the sets of two tiles to links that connect all similar sets of different components."""
    def run(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]
        row, component = tile.column("row").to_numpy(), tile.column("component").to_numpy()
        size = np.array([len(x) for x in sets])
        t, whole = threshold.numerator, threshold.denominator
        linked = overlaps(sets) * (t + whole) >= (size[:, None] + size) * t
        a, b = spanning_links(linked & (component[:, None] != component))
        return pa.table({"a": row[a], "b": row[b]})
    return run


def linked_in_tiles(rows: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Links (a, b) between components among the rows of each group, enough to connect what is similar.

    ``rows`` is a stored table of distinct (group, row, size, component).  Every
    two rows of a group meet in a task that holds their two tiles.
    """
    counted = rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"), F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_ROWS), F.ceil(F.sum("size") / TILE_SHINGLES)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("row"), "tiles").cast("int")
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("own")))
    dealt = (join_counted(rows, counted, ["group"], "rows").withColumn("own", own)
             .withColumn("other", F.explode(others))
             .select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "row", "component"))
    return (dealt.join(sets, "row").groupBy("group", "x", "y")
            .applyInArrow(_tile_links(threshold), "a long, b long"))


def similar_documents(docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5,
                      text_col: str = "text", id_col: str = "doc_id",
                      frequent_shingles: int = 1_000_000, block_entries: int = 500_000) -> DataFrame:
    """Group the documents that are linked, directly or through others.

    Two documents link when the Jaccard similarity of their sets of shingles
    is at least ``threshold``.  Words are runs of characters other than space
    and 0x09-0x0D, compared after lower-casing A-Z.  A text with fewer words
    than a shingle has its whole word sequence as one shingle; a text without
    words, or null, has none and links with nothing.  Repeated rows are
    returned as often as they occur, and columns besides id and text are
    ignored.  Returns (doc_id, n_shingles, component_id, copies_id):
    ``component_id`` is the smallest id reachable, ``copies_id`` the smallest
    id with exactly the same set.
    """
    spark = docs.sparkSession
    limit = Fraction(threshold).limit_denominator(1000)
    path = scratch_path(spark, "jaccard-join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (texts.mapInArrow(_profile(shingle_words), "doc_id long, row long, n long, shingle long, times long")
     .write.parquet(f"{path}/profile"))
    profile = spark.read.parquet(f"{path}/profile")
    members = profile.where("shingle is null").select("doc_id", "row", "n")
    frequent = spark.sparkContext.broadcast(
        frequency_classes(profile.where("shingle is not null").select("shingle", "times"), frequent_shingles))
    entries = (members.agg(F.sum("n")).first()[0] or 0) * (1 - threshold)
    blocks = max(64, int(entries / block_entries))

    (texts.select("text").mapInArrow(_postings(shingle_words, limit, blocks, frequent), "block int, entries binary")
     .groupBy("block").applyInArrow(
         lambda block: _shared_columns(block, limit), "shingle long, a long, size_a int, at_a int, b long, size_b int, at_b int")
     .write.parquet(f"{path}/meetings"))
    meetings = spark.read.parquet(f"{path}/meetings")
    promising(meetings.where("b is not null").drop("shingle"), limit).write.parquet(f"{path}/starred/pairs")
    pairs = spark.read.parquet(f"{path}/starred/pairs")
    sets = sets_of(texts, members, pairs.select(F.explode(F.array("a", "b")).alias("row")), shingle_words,
                   f"{path}/starred")
    linked_pairs(pairs, sets, limit).write.parquet(f"{path}/links/step=1")
    first = connected_components(spark.read.parquet(f"{path}/links/step=1").select("a", "b"))

    # Columns that still span components: multiply them out across components.
    columns = meetings.where("b is null").select(
        "shingle", F.col("a").alias("row"), F.col("size_a").alias("size"), F.col("at_a").alias("at"))
    # What a set has before a shared shingle can only be shared as well if other rows have it in their columns.
    columns = columns.withColumn("before", F.row_number().over(Window.partitionBy("row").orderBy("at")) - 1)
    grouped = (columns.join(first, columns["row"] == first["node"], "left")
               .withColumn("component", F.coalesce("component", "row")).drop("node"))
    open_columns = (grouped.groupBy("shingle").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("rows"),
        F.min("row").alias("group")).where("x < y").drop("x", "y"))
    grouped.join(open_columns, "shingle").write.parquet(f"{path}/open")
    spread = spark.read.parquet(f"{path}/open")
    # Columns of near copies mostly have the same smallest row, so their rows meet once and not in every column.
    (spread.where(F.col("rows") > JOINED_ROWS).select("group", "row", "size", "component").distinct()
     .write.parquet(f"{path}/shared"))
    shared = spark.read.parquet(f"{path}/shared")
    x, y = (spread.where(F.col("rows") <= JOINED_ROWS).alias(side) for side in "xy")
    able = F.expr("least(x.before, y.before) + least(x.size - x.at, y.size - y.at)") * (
        limit.numerator + limit.denominator) >= (F.col("x.size") + F.col("y.size")) * limit.numerator
    across = (x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                     & (F.col("x.component") < F.col("y.component")) & able)
              .select(F.col("x.row").alias("a"), F.col("y.row").alias("b"),
                      F.col("x.size").alias("size_a"), F.col("y.size").alias("size_b"),
                      F.col("x.at").alias("at_a"), F.col("y.at").alias("at_b")))
    promising(across, limit).write.parquet(f"{path}/across/pairs")
    pairs = spark.read.parquet(f"{path}/across/pairs")
    sets = sets_of(texts, members, pairs.select(F.explode(F.array("a", "b")).alias("row")).union(shared.select("row")),
                   shingle_words, f"{path}/across")
    (linked_pairs(pairs, sets, limit).union(linked_in_tiles(shared, sets, limit))
     .write.parquet(f"{path}/links/step=2"))

    links = spark.read.parquet(f"{path}/links").select("a", "b")
    groups = connected_components(links)
    placed = members.join(groups, members["row"] == groups["node"], "left").select(
        "doc_id", "n", "row", F.coalesce("component", "row").alias("component"))
    # The smallest id of each set, then of each component.
    least = placed.where("n > 0").groupBy("row", "component").agg(F.min("doc_id").alias("copies_id"))
    smallest = least.groupBy("component").agg(F.min("copies_id").alias("component_id"))
    names = least.join(smallest, "component").select("row", "copies_id", "component_id")
    return members.join(names, "row", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("copies_id", "doc_id").alias("copies_id"))


def keep_one_of_similar(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that have the smallest id of their group, all columns unchanged."""
    groups = similar_documents(docs, text_col=text_col, id_col=id_col, **options)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents over the whole documents table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
