"""Finding credentials in texts, with a random forest that removes false positives.

Candidates are long runs of letters, digits and a few signs with at least one
digit, and every value that a credential word is given or announces, whatever
its length and signs.  What tells a credential from an order number or a file name is
learned from labelled findings: its length, how often its kinds of characters
change, how much of it is made of words, whether it is part of a path, and the words
next to it.  Only DataFrame expressions and Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize

CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{12,}={0,2}"
BLANKS = r"[\x20\x09-\x0D]+"
# Words and abbreviations that announce a credential, and those that announce a harmless number or digest.
ANNOUNCING = "passw|pwd|secret|token|api_?key|apikey|access|auth|credential|private|bearer"
# The value that the last word holds for a credential word: after a sign of assignment, or after "Bearer".  Quoted values
# end at their quote or at a blank.
ASSIGNED = (
    r"(?i)(?:(?:" + ANNOUNCING + r")[\w.\-]*[\"'\]]*\x20?(?:=>|:=|=+|:)\x20?|\bbearer\x20)[\"']?"
    r"(?!(?:bearer|basic)\b)((?<=\")[^\"\s]+|(?<=')[^'\s]+|[^\s\"',;=:>][^\s\"',;]*)(?=\S*$)"
)
HARMLESS = "sha|md5|commit|checksum|digest|uuid|isbn|order|invoice|version|http|www"
# A dictionary word holds at least this share of all words: a million at most.
WORD_SHARE = 1e-6
# Labelled findings that the forest is fitted on.
MAX_LABELLED = 200_000
FEATURES = ["length", "changes", "digits", "capitals", "coverage", "path", "announced", "harmless", "assigned"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate: ``doc_id``, ``word`` (its place), ``value``, and what stands ``before`` and ``after`` it."""
    words = docs.select("doc_id", F.split("text", BLANKS).alias("words"))
    words = words.select("doc_id", "words", F.posexplode("words").alias("word", "own"))
    near = lambda k: F.coalesce(F.get("words", F.col("word") + k), F.lit(""))
    long = (F.length("own") >= 12) & F.col("own").rlike(CANDIDATE)
    given = F.col("own").contains("=") | F.col("own").contains(":") | near(-1).rlike("(?i)(?:[=:>]|bearer)$")
    found = words.where((F.col("own") != "") & (long | given))
    found = found.select("doc_id", "word", "own", near(-2).alias("b2"), near(-1).alias("b1"), near(1).alias("after"))
    found = found.withColumn("given", F.regexp_extract_all(F.concat_ws(" ", "b2", "b1", "own"), F.lit(ASSIGNED), F.lit(1)))
    found = found.withColumn("runs", F.regexp_extract_all("own", F.lit(CANDIDATE), F.lit(0)))
    # A run that is only a part of a given value isn't a candidate of its own.
    whole = F.filter("runs", lambda x: ~F.exists("given", lambda y: F.contains(y, x)))
    found = found.withColumn("value", F.explode(F.array_union("given", whole)))
    before = F.concat_ws(" ", "b2", "b1", F.split_part("own", F.col("value"), F.lit(1)))
    return found.select("doc_id", "word", "value", F.lower(before).alias("before"), F.lower("after").alias("after"))


def dictionary(docs: DataFrame, share: float = WORD_SHARE) -> DataFrame:
    """The words of three letters or more that make up at least ``share`` of all: ``piece``."""
    words = docs.select(F.explode(F.split("text", BLANKS)).alias("piece"))
    words = words.groupBy("piece").agg(F.count("*").alias("n"))
    words = materialize(words.select(F.regexp_extract(F.lower("piece"), r"^(\p{L}{3,})\p{P}*$", 1).alias("piece"), "n").where("piece <> ''"))
    total = words.agg(F.sum("n")).first()[0] or 0
    return words.groupBy("piece").agg(F.sum("n").alias("n")).where((F.col("n") > 1) & (F.col("n") >= share * total)).select("piece")


def with_features(found: DataFrame, known: DataFrame) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    value = F.col("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    pieces = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("piece"))
    covered = pieces.join(broadcast_if_small(known, 1_000_000), "piece").groupBy("value").agg(F.sum(F.length("piece")).alias("covered"))
    changes = count("[0-9](?=[A-Za-z])") + count("[A-Za-z](?=[0-9])") + count("[a-z](?=[A-Z])") + count("[A-Z](?=[a-z])")
    size = F.length(value)
    return found.join(covered, "value", "left").withColumns({
        "length": size.cast("double"),
        "changes": changes / size,
        "digits": count("[0-9]") / size,
        "capitals": count("[A-Z]") / size,
        "coverage": F.coalesce("covered", F.lit(0)) / size,
        "path": (count("/") + F.col("before").rlike(r"[/\\.]$").cast("int")).cast("double"),
        "announced": F.col("before").rlike(ANNOUNCING).cast("double"),
        "harmless": F.concat("before", F.lit(" "), "after").rlike(HARMLESS).cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
    }).drop("covered")


def learn_forest(labelled: DataFrame, known: DataFrame, trees: int = 30, depth: int = 6, limit: int = MAX_LABELLED) -> RandomForestClassificationModel | None:
    """A forest fitted on labelled findings (columns of ``candidates`` and ``label`` 0 or 1), ``limit`` of them at most.

    None when they don't hold both labels.
    """
    rows = labelled.where("label is not null").orderBy(F.xxhash64("doc_id", "word", "value")).limit(limit)
    rows = materialize(with_features(rows, known).select(F.col("label").cast("double").alias("label"), *FEATURES))
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=1)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def scan_secrets(docs: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """Credentials in ``docs``: ``doc_id``, ``word`` (from 0), ``length``, ``value_sha256`` and ``chance``.

    A finding's own text isn't returned.  Candidates with a chance under ``least`` are taken for false positives and left
    out; without findings of both labels nothing can be removed, and all
    have a chance of 1.  Null texts hold nothing; repeated rows count once.
    """
    known = materialize(dictionary(docs))
    forest = learn_forest(labelled, known)
    found = with_features(candidates(docs).distinct(), known)
    if forest is None:
        found = found.withColumn("chance", F.lit(1.0))
    else:
        found = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
        found = found.withColumn("chance", vector_to_array("probability")[1])
    return found.where(F.col("chance") >= least).select(
        "doc_id", "word", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256"), "chance"
    )
