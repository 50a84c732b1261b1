"""Mixing sources by temperature into a training order with a token budget.

Each source's share of all tokens is raised to one exponent and normalised.
The exponent (1 keeps the shares, 0 makes them equal, more than 1 favours large
sources) is found by bisection:
the flattest mixture that meets a limit on how often a source is repeated, or
the one with a wanted entropy.  The weights are then realised as budgets of
tokens, filled by permutations of each source's blocks of documents: whole
rounds over the source first, then the first blocks of one more round, the
last of them cut at the budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize

BLOCK_DOCS = 1_000
NO_SOURCE = ""
# Beyond this, only sources of exactly the largest share have any weight.
MAX_EXPONENT = 2.0**40
# Weights are worked out on the driver, from one number for each source.
MAX_SOURCES = 1_000_000
# Up to this many sources, each task gets all weights; beyond, rows are shuffled to them.
BROADCAST_SOURCES = 100_000


def tempered(shares: dict[str, float], exponent: float) -> dict[str, float]:
    largest = max(shares.values(), default=1.0)
    raised = {k: (v / largest) ** exponent for k, v in shares.items()}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def _smallest(met: Callable[[float], bool], high: float) -> float:
    """The smallest exponent from 0 to ``high`` that meets a condition which all larger ones meet too."""
    low = 0.0
    if met(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if met(middle) else (middle, high)
    return high


def find_exponent(shares: dict[str, float], max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The smallest exponent at which no source is repeated more than ``max_repeats`` times (1 always does) and the
    weights' entropy is down to ``entropy`` bits.

    A source's repeats are its weight over its share: the budget equals the corpus.  An entropy below that of the
    shares needs an exponent over 1; then the largest sources are repeated as often as it takes.  One that no
    exponent gives is an error: several sources of the largest share always stay equal.
    """
    found = 0.0
    if not shares:
        return found
    if max_repeats is not None:
        repeats = lambda e: max(w / shares[k] for k, w in tempered(shares, e).items())
        found = _smallest(lambda e: repeats(e) <= max_repeats, 1.0)
    if entropy is not None:
        low_enough = lambda e: -sum(w * math.log2(w) for w in tempered(shares, e).values() if w) <= entropy
        high = 1.0
        while not low_enough(high):
            high *= 2
            if high > MAX_EXPONENT:
                raise ValueError(f"no exponent gives these sources an entropy of {entropy} bits")
        found = max(found, _smallest(low_enough, high))
    return found


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    block_docs: int = BLOCK_DOCS,
    text: bool = False,
) -> DataFrame:
    """The documents in training order: ``doc_id``, ``source``, ``n_tokens``, ``round``, ``block``, ``place``.

    Tokens are runs of other characters than blanks.  ``budget`` defaults to the corpus's own tokens.  A source
    gets its weight times the budget, to within its last document; a document
    appears once in each ``round`` (from 0) over its source.  Sorting by
    ``place``, from 0 to 1, interleaves the sources evenly.  A null source is a
    source of its own, named ``''``.  Texts without tokens cost nothing: each comes exactly once, in round and block
    0, at a place of its own.  Repeated rows are documents of their own; nothing is returned for an empty table.
    With ``text``, each row has its document's text as well.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("source", F.lit(NO_SOURCE)).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    rows = materialize(rows)
    first, place = F.lit(0).cast("long"), F.pmod("draw", F.lit(1_000_000)) / 1_000_000
    blank = rows.where("n_tokens = 0").select(
        "doc_id", "source", "n_tokens", first.alias("round"), first.alias("block"), place.alias("place"), "draw"
    )
    rows = rows.where("n_tokens > 0")
    totals = rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs"))
    found = totals.limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: check the source column")
    corpus = sum(r["tokens"] for r in found)
    shares = {r["source"]: r["tokens"] / corpus for r in found}
    weights = tempered(shares, find_exponent(shares, max_repeats, entropy))
    wanted = corpus if budget is None else budget
    plan = [
        (r["source"], r["tokens"], round(weights[r["source"]] * wanted), -(-r["docs"] // block_docs)) for r in found
    ]
    plan = docs.sparkSession.createDataFrame(plan, "source string, tokens long, quota long, blocks long")
    if len(found) <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)

    # A document's block follows from its draw alone, so no source is ever sorted as a whole.
    rows = rows.join(plan, "source").withColumn("block", F.pmod(F.xxhash64("draw"), F.col("blocks")))
    blocks = rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"), F.first("tokens").alias("tokens"), F.first("quota").alias("quota"))
    rounds = F.floor((F.col("quota") - 1) / F.col("tokens"))
    blocks = blocks.withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(rounds, F.lit(0)))))
    order = Window.partitionBy("source", "round").orderBy(F.xxhash64(F.lit(seed), "round", "block"), "block")
    ahead = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("ahead", F.coalesce(ahead, F.lit(0)) + F.col("round") * F.col("tokens"))
    blocks = blocks.where(F.col("ahead") < F.col("quota"))

    rows = rows.select("doc_id", "source", "n_tokens", "draw", "block").join(blocks, ["source", "block"])
    order = Window.partitionBy("source", "round", "block").orderBy(F.xxhash64("draw", "round"), "doc_id")
    ahead = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("ahead", F.coalesce(ahead, F.lit(0)) + F.col("ahead"))
    rows = rows.where(F.col("ahead") < F.col("quota"))
    place = (F.col("ahead") / F.col("quota")).alias("place")
    mixed = rows.select("doc_id", "source", "n_tokens", "round", "block", place, "draw").unionAll(blank)
    if text:
        texts = docs.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "text").dropDuplicates(["draw"])
        mixed = mixed.join(texts, "draw")
    return mixed.drop("draw")
