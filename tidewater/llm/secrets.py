"""Finding credentials in texts with few false alarms.

Any long run of characters that a key or token could consist of is a candidate,
and so is any value assigned to a credential's name, such as a short password;
most are plain words or numbers.  A random forest tells them apart by length,
changes between letters and digits, how much of the candidate is dictionary
words, whether it stands in a path or address, and the words before it.  It is
trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import document_frequency, located
from tidewater.session import scratch_path

CANDIDATE = r"[A-Za-z0-9_+/=.-]{16,}"
#: Words that name a credential when they stand before one.
NAMED = r"(?i)(token|secret|passwd|password|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer|auth)"
#: A value assigned to such a name, at the end of the match; in quotes it may have spaces.
ASSIGNMENT = NAMED + (r"""(?!or)[A-Za-z0-9_-]*+["']?\s*+[:=]\s*+"""
                      r"""(?:"[^"\r\n]{4,200}(?=")|'[^'\r\n]{4,200}(?=')|[^\s"']\S{2,198}[^\s"'.,;)])""")
BEFORE_VALUE = r"""^[^:=]*[:=]\s*["']?"""
#: Openings of well-known key formats.
KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}$|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-|sk_live_|AIza[0-9A-Za-z_-]{35}$|eyJ[A-Za-z0-9_-]+\.)"
FEATURES = ["length", "changes", "digits", "capitals", "known_words", "in_path", "named", "assigned"]


def find_candidates(docs: DataFrame, path: str, common: int = 5, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Every candidate with its features; intermediate tables go under ``path``.

    A dictionary word is one of four letters or more that at least ``common``
    documents have.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    assigned = F.transform(located(F.col("text"), ASSIGNMENT), lambda s: F.struct(
        (s["start"] + F.length(F.regexp_extract(s["value"], BEFORE_VALUE, 0))).alias("start"), s["end"].alias("end"),
        F.regexp_replace(s["value"], BEFORE_VALUE, "").alias("value")))
    runs = F.filter(located(F.col("text"), CANDIDATE), lambda s: ~F.exists(
        "assigned", lambda a: (a["start"] < s["end"]) & (s["start"] < a["end"])))
    texts = texts.withColumn("assigned", assigned)
    with_context = F.transform(F.concat("assigned", runs), lambda s: F.struct(
        s["start"], s["end"], s["value"],
        F.substring(F.col("text"), F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40))).alias("before")))
    found = texts.select("doc_id", F.explode(with_context).alias("s")).select("doc_id", "s.*")
    found.write.parquet(f"{path}/candidates")
    found = spark.read.parquet(f"{path}/candidates")

    letters = found.select(F.explode(F.regexp_extract_all("value", F.lit("[A-Za-z]{4,}"), F.lit(0))).alias("word"))
    words = (texts.select(F.explode(document_frequency(F.col("text"))).alias("word"))
             .where("length(word) >= 4").groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
             .where(F.col("docs") >= common))
    dictionary = letters.select(F.lower("word").alias("word")).distinct().join(words, "word", "left_semi")
    parts = found.select("value").distinct().select("value", F.explode(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))

    length, value = F.length("value"), F.col("value")
    change = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    return found.join(covered, "value", "left").select(
        "doc_id", "start", "end", "value",
        length.cast("double").alias("length"), share(change).alias("changes"), share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"), (F.coalesce("covered", F.lit(0)) / length).alias("known_words"),
        (F.col("before").rlike(r"(://|[/\\@])\S*$") | value.rlike(r"/.*/")).cast("double").alias("in_path"),
        F.col("before").rlike(NAMED).cast("double").alias("named"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"))


def labelled_by_form(candidates: DataFrame) -> DataFrame:
    """Findings whose form leaves no doubt: (features, label).

    Known key formats, and mixed values assigned to a credential's name, are
    secrets.  Plain words and plain numbers that nothing assigns are not, nor
    are assigned values that only consist of dictionary words.
    """
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    secret = F.col("value").rlike(KNOWN_FORMAT) | (mixed & (F.col("named") == 1) & (F.col("assigned") == 1))
    harmless = ~mixed & ((F.col("assigned") == 0) | (F.col("known_words") == 1))
    return candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def train_filter(findings: DataFrame, most_per_label: int = 5000, trees: int = 12, depth: int = 5,
                 seed: int = 3) -> RandomForestClassificationModel | None:
    """A forest from labelled findings, at most about ``most_per_label`` of either label.

    None when there are no findings of both labels.
    """
    sizes = {label: count for label, count in findings.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1.0, most_per_label / sizes[1.0]).otherwise(most_per_label / sizes[0.0])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "start", F.lit(seed)), 11) / float(2 ** 53)
    sample = findings.where(draw < share).orderBy("doc_id", "start").coalesce(1)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        assembled.select("features", "label"))


def find_secrets(docs: DataFrame, least_probability: float = 0.5, findings: DataFrame | None = None,
                 **candidate_options) -> DataFrame:
    """The credentials in every text: (doc_id, start, end, probability).

    Places count code points from 0, end exclusive.  ``findings`` are labelled
    findings with the features of ``find_candidates``, doc_id, start and a label of 0 or 1; by
    default those that their form settles.  With findings of one label only,
    candidates follow the same rules as those.  A null text has none, repeated
    rows give their findings repeatedly, and an empty input gives an empty result.
    """
    path = scratch_path(docs.sparkSession, "secrets")
    find_candidates(docs, f"{path}/words", **candidate_options).write.parquet(f"{path}/features")
    candidates = docs.sparkSession.read.parquet(f"{path}/features")
    model = train_filter(labelled_by_form(candidates) if findings is None else findings)
    if model is None:
        settled = labelled_by_form(candidates).where("label = 1")
        return settled.select("doc_id", "start", "end", F.col("label").alias("probability"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
    probability = F.element_at(vector_to_array("probability"), 2)
    return (scored.select("doc_id", "start", "end", probability.alias("probability"))
            .where(F.col("probability") >= least_probability))


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in the documents table."""
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
