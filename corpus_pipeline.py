"""From raw documents to a training mixture, one stored table after the other.

``run`` applies the stages to the ``documents`` table.  Each stage's result is
written to the shared folder and read again before the next one starts, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.decontaminate import drop_contaminated
from wardhouse.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from wardhouse.llm.line_dedup import drop_repeated_lines
from wardhouse.llm.minhash import near_duplicates
from wardhouse.llm.mixing import mix_sources
from wardhouse.operators.materialize import materialize
from wardhouse.sources.tables import table_path

# Texts in a known language score 0.4 or more, also when they are short, in capitals or mixed with another language.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no known language: null texts, texts without letters, and texts that share next to nothing
    with any language's profile, as in a script that no profile knows."""
    found = identify_language(docs, learn_profiles(docs))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    found = found.select(F.col("doc_id").alias("_known")).distinct()
    return docs.where("text is not null").join(found, docs["doc_id"].eqNullSafe(found["_known"]), "left_semi")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that repeat across documents out of every text but one, and brings ``n_chars`` up to date."""
    changed = drop_repeated_lines(docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    new = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.char_length(text)).otherwise(F.col("doc.n_chars"))}
    return changed.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, linked at a similarity of 0.8 or more."""
    extra = near_duplicates(docs, percent=80).where(~F.col("kept")).select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a ``benchmark`` item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The cleaned texts in training order: all sources, mixed as evenly as two rounds over any of them allow."""
    return mix_sources(docs, text=True)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("mixture", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture of the ``documents`` table in ``folder``, texts included; sort it by ``place`` to train."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
