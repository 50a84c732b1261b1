"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct five-word shingles.  Two collections of
half keys, each made of ``ROWS`` minhashes, stand for the set, and a table key
is any half key of the first collection combined with any of the second: n**2
tables for 2 * n * ``ROWS`` minhashes.  Documents
that share a table key are candidates, and each link is confirmed on the
full sets.

Equal sets are one candidate from the start.  Within a table key, documents
are first compared with one pivot each, then only with those that they aren't
connected to yet, so a group of n near copies costs about n comparisons
instead of n**2, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .components import connected_components
from .words import join_hashes, mix, word_hashes

SHINGLE_WORDS = 5
ROWS = 5
# Half keys in each collection, for links from a similarity of 0.85 on and for lower ones.
# Two documents at 0.85 share a table key with a chance of 0.9998, and at 0.80 with 0.9993.
HALVES, MORE_HALVES = 16, 20
# Bits of a sketch; each shingle turns one over, so two sketches never differ in more bits than their sets in shingles.
SKETCH_BITS = 1024

_random = np.random.default_rng(7)
_FLIP = _random.integers(1, 2**63, 2 * max(HALVES, MORE_HALVES) * ROWS, dtype=np.uint64)
_TIMES = _random.integers(1, 2**63, 2 * max(HALVES, MORE_HALVES) * ROWS, dtype=np.uint64) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    hashes, at = word_hashes(texts)
    for begin, end in zip(at[:-1], at[1:], strict=True):
        words = hashes[begin:end]
        shingles = np.sort(join_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])] if len(shingles) else shingles


def half_keys(percent: int) -> int:
    """Half keys in each collection that links at ``percent`` hundredths need."""
    return HALVES if percent >= 85 else MORE_HALVES


def _minhashes(shingles: np.ndarray, count: int) -> np.ndarray:
    low = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(shingles), 512):
        part = (shingles[begin : begin + 512, None] ^ _FLIP[:count]) * _TIMES[:count]
        np.minimum(low, part.min(axis=0), out=low)
    return low


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate([*rows, np.zeros(0, dtype=np.uint64)]).astype(np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def signatures(docs: DataFrame, count: int) -> DataFrame:
    """``doc_id``, ``n`` (size of the set), ``same`` (equal for equal sets), ``halves`` (two times ``count``) and ``sketch`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, halves, sketches = [], [], [], []
            for shingles in _sets(batch["text"]):
                sizes.append(len(shingles))
                same.append(np.array([len(shingles), shingles.sum(), mix(shingles).sum()], dtype=np.uint64))
                if not len(shingles):
                    halves.append(shingles)
                    sketches.append(shingles)
                    continue
                halves.append(join_hashes_by_row(mix(_minhashes(shingles, 2 * count * ROWS)).reshape(-1, ROWS)))
                turned = np.bincount((shingles % SKETCH_BITS).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(turned.astype(np.uint8)).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), _lists(same), _lists(halves), _lists(sketches)],
                ["doc_id", "n", "same", "halves", "sketch"],
            )

    kinds = "doc_id long, n long, same array<long>, halves array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, kinds)


def join_hashes_by_row(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a table of hashes."""
    return np.array([join_hashes(row, len(row))[0] for row in rows], dtype=np.uint64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its full set ``shingles`` as an array of hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                sets = _lists(list(_sets(part["text"])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], sets], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def _in_shared_tables(reps: DataFrame, count: int) -> DataFrame:
    """The table keys that two documents or more have: ``key``, ``id`` and what a comparison needs."""
    halves = reps.select("id", F.posexplode("halves").alias("k", "half"))
    shared = halves.groupBy("k", "half").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y")
    halves = halves.join(shared.select("k", "half"), ["k", "half"])
    # Most documents share no half key with another and are gone here, before tables are formed.
    sides = halves.groupBy("id").agg(
        F.collect_list(F.when(F.col("k") < count, F.struct("k", "half"))).alias("us"),
        F.collect_list(F.when(F.col("k") >= count, F.struct("k", "half"))).alias("vs"),
    )
    tables = sides.select("id", "vs", F.explode("us").alias("u")).select("id", "u", F.explode("vs").alias("v"))
    key = F.xxhash64("u.k", "u.half", "v.k", "v.half").alias("key")
    tables = materialize(tables.select("id", F.col("u.k").alias("u"), F.col("v.k").alias("v"), key))
    shared = tables.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y").select("key")
    return materialize(tables.join(shared, "key").join(reps.select("id", "n", "sketch"), "id"))


def _alike(percent: int) -> Column:
    """Whether two members can be similar enough: as their sketches tell, their sets may differ in few enough shingles."""
    differ = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        differ = differ + F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
    return differ * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)


def _first_in_common(count: int) -> Column:
    """Whether no table before this one holds both members, so that a pair comes up once."""
    earlier = F.lit(False)
    for k in range(2 * count):
        before = F.col("a.u") > k if k < count else F.col("a.v") > k
        earlier = earlier | (before & (F.col("a.halves")[k] == F.col("b.halves")[k]))
    return ~earlier


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    common = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("c"), (F.size("x") + F.size("y")).alias("s"))
    return common.where(F.col("c") * 100 >= (F.col("s") - F.col("c")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of their union (80 or more); ``component_id`` is the smallest ``doc_id`` reachable by links and
    ``kept`` marks that document.  Fewer than five words are one shingle; a
    null, empty or blank text has none and links with nothing.  Repeated rows
    stay, with the same result.  A null ``doc_id`` is its own group and kept.
    """
    count = half_keys(percent)
    signed = materialize(signatures(docs, count))
    usable = signed.where("n > 0 and doc_id is not null")
    reps = usable.groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("halves").alias("halves"), F.first("sketch").alias("sketch")
    )
    reps = materialize(reps)
    members = _in_shared_tables(reps, count)
    candidates = members.select("id").distinct()
    wanted = docs.join(candidates, docs["doc_id"] == candidates["id"], "left_semi")
    sets = materialize(shingle_sets(wanted).dropDuplicates(["doc_id"]))

    # Every member with a pivot of its table; pivots differ between tables.
    order = F.xxhash64("id", "key")
    pivots = members.groupBy("key").agg(F.min_by(F.struct("id", "n", "sketch"), order).alias("b"))
    stars = members.alias("a").join(pivots, "key").where((F.col("a.id") != F.col("b.id")) & _alike(percent))
    links = materialize(_confirmed(_pairs(stars), sets, percent))
    groups = materialize(connected_components(links))

    # Then members of one table that aren't connected yet; each such pair has one outside the pivot's group.
    placed = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    main = placed.groupBy("key").agg(F.min_by("group", order).alias("main"), F.count_distinct("group").alias("groups"))
    placed = materialize(placed.join(main.where("groups > 1"), "key").join(reps.select("id", "halves"), "id"))
    apart = placed.where("group <> main").alias("a").join(placed.alias("b"), F.col("a.key") == F.col("b.key"))
    once = (F.col("b.group") == F.col("a.main")) | (F.col("a.id") < F.col("b.id"))
    apart = apart.where((F.col("a.group") != F.col("b.group")) & once & _first_in_common(count) & _alike(percent))
    links = links.unionAll(_confirmed(_pairs(apart), sets, percent))

    same = usable.join(reps.select("same", "id"), "same").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = materialize(connected_components(materialize(links.unionAll(same))))
    found = signed.join(groups, signed["doc_id"] == groups["id"], "left")
    group = F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
