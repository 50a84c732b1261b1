"""Dropping lines that repeat across many documents (boilerplate, menus, notices).

Everything is a DataFrame expression: lines are exploded, normalised and
hashed once, documents are counted per hash, and each text is put together
again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: A-Z as a-z, without blanks at either end."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(BLANKS))


def repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """The positions of lines to drop: ``doc_id``, ``text_hash`` (of the whole text) and ``dropped`` (from 0).

    A line goes when its key has ``min_chars`` code points or more and stands
    in ``min_docs`` distinct documents or more, except in the largest
    ``doc_id`` that holds it.  Rows without a ``doc_id`` aren't counted and
    lose nothing.  A line's key travels as its 16-byte digest.
    """
    lines = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    keys = lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
    keys = keys.where(F.char_length("key") >= min_chars)
    keys = materialize(keys.select("doc_id", "text_hash", "pos", F.unhex(F.md5("key")).alias("key")))
    # One row for each document and key first: a very common line is then counted in many tasks.
    frequent = keys.select("key", "doc_id").distinct().groupBy("key").agg(
        F.count("*").alias("docs"), F.max("doc_id").alias("keeper")
    )
    # Stored before the join: sent to every task when small, and else joined so that a very common line is split over tasks.
    frequent = materialize(frequent.where(F.col("docs") >= min_docs).select("key", "keeper"))
    hits = keys.join(broadcast_if_small(frequent), "key").where("doc_id <> keeper")
    return hits.groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    The other lines stay as they are, joined by line feeds.  A null or empty
    text is one empty line, which stays.  Repeated rows are one document.
    """
    drops = repeated_lines(docs, min_docs, min_chars)
    rows = docs.select(F.struct("*").alias("doc"))
    here = (F.col("doc.doc_id") == drops["doc_id"]) & (F.xxhash64("doc.text") == drops["text_hash"])
    rows = rows.join(drops, here, "left").select(
        "doc", "dropped", F.split(F.coalesce("doc.text", F.lit("")), "\n").alias("lines")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return rows.select(
        "doc",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(kept).alias("kept_text"),
    )
