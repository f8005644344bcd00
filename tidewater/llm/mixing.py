"""Mixing sources to target weights by weighted sampling with exponential keys.

Each document draws an exponential key whose rate is its quality weight, which
orders a source's documents as weighted sampling without replacement would
(Efraimidis and Spirakis).  A source's token budget is met by as many complete
epochs as fit, then by the documents at the front of that order until their
running size reaches the rest of the budget.

The running size within a source is summed in two levels, first over bins of
the key and then within each bin, so that no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: A word of letters only, with at most one closing punctuation mark.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Number of words in the text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_word_weight(text: Column, words: Column) -> Column:
    """Quality weight between 0.25 and 1 that rises with the share of plain words."""
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    return 0.25 + 0.75 * plain / F.greatest(words, F.lit(1))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has (source, source_size).  Sources in code point order, null
    last, take the weights in turn and share the total of all sizes.  A source
    stops at ``max_repeats`` times its size, and what it leaves is shared by
    weight among the others, until none is above.  That fixed point is found
    directly: with the sources sorted by limit per weight, the capped ones come
    first.  One row per source passes through one task.
    """
    everything = Window.partitionBy()
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (position % len(weights) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight"))
    limit = F.col("source_size") * float(max_repeats)
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("limit", limit)
    rows = rows.withColumns({
        "limits_before": F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
        "weights_before": F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        "total": F.sum("source_size").over(everything),
        "weights": F.sum("weight").over(everything)})
    level = (F.col("total") - F.col("limits_before")) / (F.col("weights") - F.col("weights_before"))
    rows = rows.withColumn("level", level)
    free = F.col("limit") >= F.col("level") * F.col("weight")
    # The first free source has the level that holds for all; it falls from there on.
    shared = F.max(F.when(free, F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(shared * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                quality: Column | None = None, seed: int = 17, bins: int = 1024,
                text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    ``quality`` is a positive weight that moves a document forward in its
    source's order; by default the share of plain words.  A document is taken
    whole or not at all, so a source's taken words differ from its target by
    half a document at most.  The same rows and seed give the same mix.  A null
    text has size 0, null sources form one source, repeated rows are separate
    documents, and an empty input gives an empty result.  Returns (doc_id, size, source_size,
    target, taken, copies); ``taken`` is ``size`` times ``copies``.
    """
    text = F.col(text_col)
    size = word_count(text)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
        (plain_word_weight(text, size) if quality is None else quality).alias("quality"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2 ** 53)
    key = -F.log(draw) / F.col("quality")
    path = scratch_path(docs.sparkSession, "mix-sizes")
    (sized.withColumn("order_key", key)
     .withColumn("bin", F.floor(F.col("order_key") / (1 + F.col("order_key")) * bins))
     .drop("quality").write.parquet(path))
    return take_from_front(docs.sparkSession.read.parquet(path), weights, max_repeats)


def take_from_front(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Meet each source's target from (doc_id, source, size, order_key, bin)."""
    # A null source joins and groups like any other under this pair of columns.
    sized = sized.withColumns({"named": F.col("source").isNotNull(),
                               "name": F.coalesce("source", F.lit(""))})
    bins = sized.groupBy("named", "name", "source", "bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).select(
        F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("name"),
        "source_size", "target")
    earlier = (Window.partitionBy("named", "name").orderBy("bin")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (bins.withColumn("bin_start", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
               .join(targets, ["named", "name"])
               .select("named", "name", "bin", "bin_start", "source_size", "target"))
    in_bin = (Window.partitionBy("named", "name", "bin").orderBy("order_key", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    placed = (sized.join(offsets, ["named", "name", "bin"])
              .withColumn("middle", F.col("bin_start") + F.sum("size").over(in_bin) - F.col("size") / 2)
              .withColumn("epochs", epochs))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    extra = ((F.col("middle") <= rest) & (rest > 0)).cast("long")
    copies = F.col("epochs") + extra
    return placed.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all columns unchanged.

    Ids must be unique.  Options are those of ``mix_sources``.
    """
    mix = mix_sources(docs, text_col=text_col, id_col=id_col, source_col=source_col, **options)
    times = mix.where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.sequence(F.lit(1), F.col("copies")).alias("__copies"))
    taken = docs.join(times, docs[id_col] == times["__id"])
    return taken.withColumn("__copy", F.explode("__copies")).select(*[docs[c] for c in docs.columns])


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over the whole documents table."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
