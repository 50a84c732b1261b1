"""The corpus operators as jobs of ``(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.materialize import materialize, shared_dir
from ..sources.tables import table_path
from .bpe import decode, encode
from .collocations import collocations
from .decontaminate import benchmark_overlaps
from .interpolated_lm import score_texts
from .language_id import identify_language, learn_profiles
from .line_dedup import drop_repeated_lines
from .minhash import near_duplicates
from .mixing import mix_sources
from .passages import repeated_passages as find_repeated_passages
from .token_alignment import add_link_counts, align_tokens
from .vector_graph import near_duplicate_vectors
from .warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, learn_profiles(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and where it lies."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of the text that stays."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates at a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """All sources mixed as evenly as two rounds over any of them allow, within the corpus's own tokens."""
    return mix_sources(_table(spark, folder, "documents"))


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 100) -> None:
    """Writes one record for each page; of equal payloads of ``min_bytes`` or more, only the smallest id keeps it.

    Others revisit that record.  A null ``html`` is an empty payload; a null ``page_id`` is always a response.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    # Only ids and digests are compared; a page's text moves once, to its record.
    keys = materialize(rows.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest").distinct())
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = materialize(keys.join(first, "digest").where("page_id <> first").select("page_id", "digest", "first"))
    rows = rows.join(again, ["page_id", "digest"], "left")
    name = lambda c: F.format_string("<urn:page:%d>", c)
    write_archives(
        rows.select(
            F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
            F.when(F.col("page_id").isNotNull(), name("page_id")).alias("record_id"),
            F.col("url").alias("target_uri"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
            F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
            F.when(F.col("first").isNotNull(), name("first")).alias("refers_to"),
            "payload_bytes",
            F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
        ),
        path,
    )


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads them back; a response's digest is worked out again from the payload read."""
    path = os.path.join(shared_dir(spark), "archives", uuid.uuid4().hex)
    archive_pages(_table(spark, folder, "pages"), path)
    found = read_archives(spark, path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return found.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from four of five folds."""
    scored = score_texts(_table(spark, folder, "documents"), _fold(5) != 1)
    return scored.withColumn("held_out", _fold(5) == 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that a document with a smaller id holds too."""
    return find_repeated_passages(_table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.9 and the group that they make up."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens, and digests of the ids and of the decoded text.

    ``tokenizers`` is the folder of the vocabulary files, ``TOKENIZER_DIR`` without it.
    """
    path = _vocabulary("byte_bpe_50k.json", tokenizers)
    tokens = encode(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return decode(tokens, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two vocabularies' tokens lie over every document, and how usual the links between them are in all documents."""
    a, b = _vocabulary("byte_bpe_50k.json", tokenizers), _vocabulary("piece_bpe_32k.model", tokenizers)
    aligned = align_tokens(_table(spark, folder, "documents"), a, b)
    # The groups' digest is a fraction of their size.
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return add_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "pairs", "times", digest))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(_table(spark, folder, "documents"))
