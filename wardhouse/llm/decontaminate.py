"""Finding benchmark passages in training documents with spaced seeds.

A seed is a fixed mask over neighbouring words: the words at its ``1``s are
hashed, those at its ``0``s may differ.  The hashes of the test items are
joined with those of all training positions, and each hit is verified by
comparing the item with the document's words around it, place by place, so
that a passage with some words replaced is still found.  Only DataFrame
expressions are used.  While the test hashes are few enough to be sent to every
task, a document's hashes never leave the task that reads it; beyond that, they
are shuffled without their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize
from .line_dedup import BLANKS, LOWER, UPPER

# A passage counts when, of this many neighbouring words, at least so many are the same.
WINDOW, SAME = 13, 11
# Wherever two of 13 neighbouring words are replaced, one of these masks still fits somewhere.
MASKS = ("110100111", "111001101")
SPAN = 9


def words(text: Column) -> Column:
    """A text's words in order, A-Z as a-z; null for a null text, one empty word for a blank one."""
    return F.split(F.btrim(F.translate(text, UPPER, LOWER), F.lit(BLANKS)), r"[\x20\x09-\x0D]+")


def _seeds(table: DataFrame, *ids: str) -> DataFrame:
    """Every seed of a table with ``words``: its ``place`` in the text and its ``seed``."""
    starts = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    places = table.select(*ids, "words", F.explode(starts).alias("place"))
    hashes = [
        F.xxhash64(F.lit(k), *(F.get("words", F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"))
        for k, mask in enumerate(MASKS)
    ]
    return places.select(*ids, "words", "place", F.explode(F.array(*hashes)).alias("seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, same: int = SAME) -> DataFrame:
    """The documents that hold a passage of a test item: ``doc_id``, ``item_id``, ``same_words``, ``doc_word``.

    A row says that, with the item laid over the document from word
    ``doc_word`` on (negative if its start is cut off), ``same_words`` words
    agree and some ``window`` neighbours hold ``same`` or more of them.  The
    best place of each pair is given, the first of equal ones.  Items with fewer
    than ``same`` words are too short to tell and match nothing, and so do null
    texts; repeated rows count once.
    """
    items = materialize(benchmark.select("item_id", words(F.col("text")).alias("item")).distinct())
    tests = _seeds(items.withColumnRenamed("item", "words"), "item_id")
    tests = materialize(tests.select("item_id", F.size("words").alias("size"), F.col("place").alias("item_place"), "seed").distinct())
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), words(F.col("text")).alias("words"))
    # Seeds travel without their text, which would otherwise be sent once for each of its words.
    hits = _seeds(texts, "row").select("row", "place", "seed").join(broadcast_if_small(tests), "seed")
    start = F.col("place") - F.col("item_place")
    hits = materialize(hits.select("row", "item_id", start.alias("doc_word"), "size").distinct())
    # Only the words that the item may cover go on from here.
    begin = F.greatest("doc_word", F.lit(0)) + 1
    part = F.slice("words", begin, F.col("size") + F.least("doc_word", F.lit(0)))
    hits = texts.join(broadcast_if_small(hits), "row").select("doc_id", "item_id", "doc_word", part.alias("part")).distinct()
    both = hits.join(items, "item_id")
    lead = F.greatest(-F.col("doc_word"), F.lit(0))
    equal = F.transform("item", lambda w, i: F.when(w == F.get("part", i - lead), 1).otherwise(0))
    both = both.select("doc_id", "item_id", "doc_word", equal.alias("equal"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    starts = F.sequence(F.lit(1), F.greatest(F.size("equal") - window + 1, F.lit(1)))
    best = F.array_max(F.transform(starts, lambda i: total(F.slice("equal", i, window))))
    found = both.select("doc_id", "item_id", "doc_word", total("equal").alias("same_words"), best.alias("best"))
    found = found.where(F.col("best") >= same)
    top = F.max(F.struct("same_words", (-F.col("doc_word")).alias("at"))).alias("top")
    return found.groupBy("doc_id", "item_id").agg(top).select(
        "doc_id", "item_id", F.col("top.same_words").alias("same_words"), (-F.col("top.at")).alias("doc_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a passage of a test item; rows without a ``doc_id`` stay."""
    bad = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_contaminated")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["_contaminated"], "left_anti")
