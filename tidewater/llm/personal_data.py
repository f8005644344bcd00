"""Finding and removing personal data by what terms disclose about it.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by
their form.  They are the protected entities.  A word in the same documents may
give one away as well, such as a name that only ever occurs with one address.
How much a term reveals is measured over the whole corpus: the mutual information
of term and entity as a share of the entity's own information content.  A term
above the disclosure threshold is generalised wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import joined, located
from tidewater.session import scratch_path

# Runs are taken whole and only from their first character, which changes no
# match but keeps the time in proportion to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: x.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(kind: str, order: int, text: Column) -> Column:
    """Valid matches with the words next to them, for sorting by start and then kind."""
    def described(s: Column) -> Column:
        before = F.regexp_extract(F.substring(text, F.greatest(s["start"] - 79, F.lit(1)), F.least(s["start"], F.lit(80))),
                                  rf"({WORD})[^\p{{L}}\p{{N}}]*$", 1)
        after = F.regexp_extract(F.substring(text, s["end"] + 1, F.lit(80)), rf"^[^\p{{L}}\p{{N}}]*({WORD})", 1)
        return F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                        F.lit(kind).alias("kind"), s["value"].alias("value"), before.alias("before"),
                        after.alias("after"))
    return F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])), described)


def _replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """The text with a mark in place of every span; overlapping spans become one."""
    def step(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(apart, F.concat(done["out"], kept, mark(s))).otherwise(done["out"]).alias("out"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _words_outside(text: Column, spans: Column) -> Column:
    """The distinct words of a text that are in no span, as they are written."""
    rest = F.when(F.size(spans) == 0, text).otherwise(_replaced(text, spans, lambda s: F.lit(" ")))
    return F.array_remove(F.array_distinct(F.split(rest, r"[^\p{L}\p{N}]+")), "")


def revealing_terms(base: DataFrame, disclosure: float, support: int) -> DataFrame:
    """(entity, term) where the term discloses at least the given share of the entity's information.

    ``base`` has doc_id, copy (the same for equal texts), found and words.
    """
    def beside(s: Column) -> Column:
        return F.array(F.lower(s["before"]), F.lower(s["after"]))

    entity = F.explode(F.array_distinct(F.transform("found", lambda s: F.lower(s["value"]))))
    entities = base.select("doc_id", "found", entity.alias("entity")).select("doc_id", "entity", F.flatten(F.transform(
        F.filter("found", lambda s: F.lower(s["value"]) == F.col("entity")), beside)).alias("beside"))
    recurring = (entities.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_docs"))
                 .where(F.col("entity_docs") >= support))
    held = entities.join(recurring, "entity").dropDuplicates(["doc_id", "entity"])

    term = F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term")
    terms = (base.select(term).groupBy("term").agg(F.count(F.lit(1)).alias("term_docs"))
             .where(F.col("term_docs") >= support))
    near = (base.where(F.size("found") > 0).join(held.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", "copy", term))
    # A term in more documents than this misses the threshold even if all of the entity's have it.
    total = base.agg(F.count(F.lit(1)).cast("double")).scalar()
    most = F.pow("entity_docs", F.lit(disclosure)) * F.pow(total, F.lit(1 - disclosure)) * (1 + 1e-9)
    pairs = near.join(terms, "term").join(held, "doc_id").where(F.col("term_docs") <= most)
    both = ["entity", "term", "entity_docs", "term_docs"]
    counted = (pairs.groupBy(*both, "copy").agg(
                   F.count(F.lit(1)).alias("docs"), F.count_if(F.array_contains("beside", F.col("term"))).alias("beside"))
               .groupBy(*both).agg(F.count(F.lit(1)).alias("texts"), F.sum("docs").alias("together"),
                                   F.sum("beside").alias("beside"))
               .where((F.col("texts") >= support) | (F.col("beside") >= support)))
    content = -F.log2(F.col("entity_docs") / total)
    mutual = F.log2(F.col("together") * total / (F.col("term_docs") * F.col("entity_docs")))
    return counted.where((content > 0) & (mutual >= disclosure * content)).select("entity", "term")


def _occurrences(texts: DataFrame, base: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """(doc_id, terms): the spans of every occurrence of the terms, in whichever text.

    Which documents have terms is stored under ``path``, so that Spark knows how few they are before it
    joins them, and leaves the texts where they are.
    """
    forms = (base.select("doc_id", F.explode("words").alias("form")).withColumn("term", F.lower("form"))
             .join(terms, "term", "left_semi").groupBy("doc_id").agg(F.collect_set("form").alias("forms")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("forms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    spans = F.transform(located(F.col("text"), F.col("pattern")), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(PATTERNS)).alias("order"), s["end"].alias("end"),
        F.lit("term").alias("kind")))
    forms.select("doc_id", pattern.alias("pattern")).write.parquet(path)
    return (texts.join(texts.sparkSession.read.parquet(path), "doc_id")
            .select("doc_id", spans.alias("terms")).groupBy("doc_id").agg(F.first("terms").alias("terms")))


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, support: int = 3,
                       text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data in every text, with the terms that disclose it.

    A term needs ``support`` different texts that have it and the entity, or as
    many documents in which it stands next to the entity, and must disclose the
    share ``disclosure`` of its information.  Copies of one text count once for
    words further away, or all its rare words would seem to disclose the entity.
    Every occurrence of such a term is marked, also in texts without the entity.
    A null text is empty.  Ids are unique; of repeated rows each is returned.
    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    entities' spans), spans (all, as ``kind:start:end`` by start) and found (the
    same as an array of structs).  Terms have the kind ``term``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = scratch_path(spark, "personal-data")
    by_kind = texts.select("doc_id", "text", *[
        _spans(kind, k, F.col("text")).alias(kind) for k, kind in enumerate(PATTERNS)])
    (by_kind.select("doc_id", "text", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                    F.array_sort(F.concat(*PATTERNS)).alias("found"))
     .withColumn("words", _words_outside(F.col("text"), F.col("found")))
     .withColumn("copy", F.xxhash64("text")).drop("text")
     .write.parquet(f"{path}/base"))
    base = spark.read.parquet(f"{path}/base")
    revealing_terms(base, disclosure, support).select("term").distinct().write.parquet(f"{path}/terms")
    added = (_occurrences(texts, base, spark.read.parquet(f"{path}/terms"), f"{path}/forms")
             .withColumnRenamed("doc_id", "__id"))
    plain = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"),
                                                    s["end"].alias("end"), s["kind"].alias("kind")))
    outside = F.filter("terms", lambda t: ~F.exists(
        "found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    every = F.when(F.col("terms").isNull(), plain).otherwise(F.array_sort(F.concat(plain, outside)))
    return (base.join(added, F.col("doc_id") == F.col("__id"), "left")
            .select("doc_id", *[f"n_{kind}" for kind in PATTERNS],
                    F.sha2(joined(F.col("found")), 256).alias("base_sha256"), every.alias("all"))
            .select("doc_id", *[f"n_{kind}" for kind in PATTERNS], "base_sha256",
                    joined(F.col("all")).alias("spans"), F.col("all").alias("found")))


def generalised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    return _replaced(text, spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The documents with personal data generalised in ``text``; all columns stay.  Ids must be unique."""
    found = find_personal_data(docs, **options).where(F.size("found") > 0).select(
        F.col("doc_id").alias("__id"), F.col("found").alias("__found"))
    joined_docs = docs.join(found, docs["doc_id"] == found["__id"], "left")
    text = F.when(F.col("__found").isNull(), F.col("text")).otherwise(generalised(F.col("text"), F.col("__found")))
    return joined_docs.withColumn("text", text).select(docs.columns)


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of the documents table."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("found")
