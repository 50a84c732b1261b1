"""Repeated passages across documents by content-defined chunking.

A gear rolling hash runs over a text's bytes, and a chunk ends wherever the
hash is the smallest for ``REACH`` bytes on both sides.  Where a chunk ends
thus depends on the bytes near by alone: text put in or taken out elsewhere
moves no other chunk, and a passage gives the same chunks in every document.
Every run of as many words as a passage needs is known by one chunk inside it,
the one with the lowest digest.  Neighbouring runs mostly share their chunk, so
a text is a few stretches of runs.  Chunks are deduplicated by digest first, and
texts are split again for the stretches whose chunk another document holds: no
others are ever stored or moved.  A stretch that an earlier document holds as a
whole is repeated; where stretches of one chunk differ, as at a passage's ends,
their single runs are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small, materialize
from .words import exact_hashes, text_bytes, word_places

# Chunks have about twice as many bytes as a cut reaches to either side, and never fewer than that.
REACH = 24
# Bytes that a rolling hash takes in: a power of two.
GEAR_BYTES = 16
# Digests of a join that are sent to every task.  Of more, each sets one of a number of bits there (a power of two, at most this).
FEW_DIGESTS, DIGEST_BITS = DEFAULT_BROADCAST_MAX_ROWS, 1 << 28
# Places in texts that are sent to every task (8 bytes each); for more, the texts are moved to them.
FEW_PLACES = 4_000_000
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text's bytes start, and its end; no character is cut through."""
    if len(data) <= REACH:
        return np.array([0, len(data)])
    gear, width = _GEAR[data], 1
    while width < GEAR_BYTES:  # the hash of twice as many bytes from two hashes
        gear[width:] += gear[:-width] << np.uint32(width)
        width *= 2
    gear = (gear ^ (gear >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    gear[(data & 0xC0) == 0x80] = 0xFFFFFFFF
    low = np.pad(gear, REACH, constant_values=0xFFFFFFFF)
    width = 1
    while width * 2 <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (REACH - width)], low[REACH - width :])  # of REACH bytes from here on
    before, after = low[: len(data)], low[REACH + 1 : REACH + 1 + len(data)]
    after = np.pad(after, (0, len(data) - len(after)), constant_values=0xFFFFFFFF)
    found = np.flatnonzero((gear < before) & (gear < after))
    return np.concatenate([[0], found[found > 0], [len(data)]])


def _lowest(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The lowest digest from each ``first`` up to before its ``last``."""
    out, size = np.zeros(len(first), dtype=np.uint64), last - first
    width = 1
    while len(first) and width <= size.max():
        here = (size >= width) & (size < 2 * width)
        out[here] = np.minimum(digests[first[here]], digests[last[here] - width])
        digests = np.minimum(digests[:-width], digests[width:])  # of twice as many chunks from here on
        width *= 2
    return out


def _first_of_each(digests: np.ndarray) -> np.ndarray:
    once = np.zeros(len(digests), dtype=bool)
    once[np.unique(digests, return_index=True)[1]] = True
    return once


def _batches(columns: dict[str, np.ndarray], doc_id: int) -> Iterator[pa.RecordBatch]:
    """One document's rows, a bounded number at a time."""
    size = len(next(iter(columns.values())))
    for k in range(0, size, 100_000):
        part = [pa.array(c[k : k + 100_000]) for c in columns.values()]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), doc_id, dtype=np.int64)), *part], ["doc_id", *columns])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= 50_000:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, held = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _runs(text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a text's runs of ``words`` words start and end, and each one's chunk.

    A run's chunk is the one with the lowest digest of those well inside it (the run itself where there is none), so
    the same run has the same chunk in every document.
    """
    starts, ends = word_places(text)
    if len(starts) < words:
        return starts[:0], ends[:0], np.zeros(0, dtype=np.uint64)
    starts, ends = starts[: len(starts) - words + 1], ends[words - 1 :]
    edges = cuts(text)
    # Chunks whose cuts depend on the run's own bytes only are the same wherever it stands.
    first = np.searchsorted(edges, starts + REACH + GEAR_BYTES)
    last = np.searchsorted(edges, ends - REACH - 1, side="right") - 1
    inside = last > first
    chunk = np.zeros(len(starts), dtype=np.uint64)
    chunk[inside] = _lowest(exact_hashes(text, edges[:-1], edges[1:]), first[inside], last[inside])
    if not inside.all():
        chunk[~inside] = exact_hashes(text, starts[~inside], ends[~inside])
    return starts, ends, chunk


def _shared_chunks(docs: DataFrame, words: int) -> DataFrame:
    """The chunks of runs that more than one text has, stored."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch["text"])
            for i in range(len(batch)):
                chunk = np.unique(_runs(data[at[i] : at[i + 1]], words)[2]).view(np.int64)
                for k in range(0, len(chunk), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(chunk[k : k + 100_000])], ["chunk"])

    texts = docs.where("doc_id is not null and text is not null").select("text")
    chunks = texts.mapInArrow(lambda batches: _together(split(batches)), "chunk long")
    return materialize(chunks.groupBy("chunk").count().where("count > 1").select("chunk"))


def stretches(docs: DataFrame, words: int, chunks: DataFrame) -> DataFrame:
    """Every text's stretches of neighbouring runs of ``words`` words that have the same chunk, one of the stored ``chunks``.

    A few stretches with other chunks are among them.  ``doc_id``, ``word`` (where the first run starts), ``runs``
    (how many), ``start`` and ``end`` (in bytes), ``chunk``, ``digest`` (of all the stretch's bytes) and ``once``
    (false when the document had the same stretch before).
    """
    likely = _likely(chunks, "chunk")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch["text"])
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                text = data[at[i] : at[i + 1]]
                starts, ends, chunk = _runs(text, words)
                if not len(chunk):
                    continue
                word = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
                runs = np.diff(word, append=len(chunk))
                kept = likely(chunk[word].view(np.int64))
                word, runs = word[kept], runs[kept]
                start, end = starts[word], ends[word + runs - 1]
                digest = exact_hashes(text, start, end)
                columns = {"word": word.astype(np.int32), "runs": runs.astype(np.int32), "start": start.astype(np.int32), "end": end.astype(np.int32)}
                columns |= {"chunk": chunk[word].view(np.int64), "digest": digest.view(np.int64), "once": _first_of_each(digest)}
                yield from _batches(columns, doc_id)

    kinds = "doc_id long, word int, runs int, start int, end int, chunk long, digest long, once boolean"
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return texts.mapInArrow(lambda batches: _together(split(batches)), kinds)


def _single_runs(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Each run of the stored ``wanted`` stretches as a stretch of its own.

    ``wanted`` has a row for each ``doc_id`` with a list ``places``: where a stretch starts (in words), times 2^32, plus its runs.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch["text"])
            for i, (doc_id, places) in enumerate(zip(batch["doc_id"].to_pylist(), batch["places"], strict=True)):
                text = data[at[i] : at[i + 1]]
                starts, ends = word_places(text)
                chosen = np.zeros(max(0, len(starts) - words + 1) + 1, dtype=np.int64)
                places = places.values.to_numpy()
                first, runs = places >> 32, places & 0xFFFFFFFF
                # Another text with the same doc_id may be shorter.
                np.add.at(chosen, np.minimum(first, len(chosen) - 1), 1)
                np.add.at(chosen, np.minimum(first + runs, len(chosen) - 1), -1)
                word = np.flatnonzero(np.cumsum(chosen)[:-1])
                start, end = starts[word], ends[word + words - 1]
                digest = exact_hashes(text, start, end)
                columns = {"word": word.astype(np.int32), "start": start.astype(np.int32), "end": end.astype(np.int32)}
                yield from _batches(columns | {"digest": digest.view(np.int64), "once": _first_of_each(digest)}, doc_id)

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = wanted.agg(F.count("doc_id").alias("docs"), F.sum(F.size("places").cast("long")).alias("places")).first()
    if size["docs"] <= FEW_DIGESTS and (size["places"] or 0) <= FEW_PLACES:
        texts = texts.join(F.broadcast(wanted), "doc_id")
    else:
        # Texts without wanted stretches are gone before any text is moved.
        texts = texts.join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id")
    kinds = "doc_id long, word int, start int, end int, digest long, once boolean"
    found = texts.select("doc_id", "text", "places").mapInArrow(lambda batches: _together(split(batches)), kinds)
    return found.withColumn("runs", F.lit(1))


def _likely(digests: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """Tells in any task which values are among the stored ``digests``; a few others pass as well."""
    # At least 32 bits for each digest, up to 32 MB, however many digests there are.
    size = min(DIGEST_BITS, 1 << max(15, (32 * digests.count()).bit_length()))
    place = digests.select(F.col(column).bitwiseAND(size - 1).alias("place"))
    place = place.select(F.shiftright("place", 15).alias("part"), F.col("place").bitwiseAND((1 << 15) - 1).alias("bit"))
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for part in place.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        bits[part["part"]] = np.frombuffer(part["bits"], dtype=np.uint8)
    known = digests.sparkSession.sparkContext.broadcast(bits.ravel())

    def likely(values: np.ndarray) -> np.ndarray:
        place = values & (size - 1)
        return (known.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    return likely


def _with_likely_digest(rows: DataFrame, digests: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column`` is among the stored ``digests``, and a few others.  No row is moved."""
    likely = _likely(digests, column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(likely(batch[column].to_numpy())))

    return rows.mapInArrow(lambda batches: _together(keep(batches)), rows.schema)


def _marked(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """``rows`` with ``differ``, true for the stored ``chunks`` and a few others, in place of their ``chunk``.  No row is moved."""
    likely = _likely(chunks, "chunk")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = pa.array(likely(batch["chunk"].to_numpy()))
            yield batch.drop_columns(["chunk"]).append_column("differ", differ)

    return rows.mapInArrow(mark, rows.drop("chunk").withColumn("differ", F.lit(True)).schema)


def _join_digests(rows: DataFrame, digests: DataFrame, column: str) -> DataFrame:
    """Stored ``rows`` joined with stored ``digests``; most rows without a match are gone before any row is moved."""
    if digests.count() <= FEW_DIGESTS:
        return rows.join(F.broadcast(digests), column)
    return _with_likely_digest(rows, digests, column).join(digests, column)


def _with_first_holder(rows: DataFrame, shared: bool = False) -> DataFrame:
    """``rows``, which are read twice, with the smallest ``doc_id`` that has the same digest and where it stands ``there``.

    Both are null when no other document has the digest; with ``shared`` there are no such rows.
    """
    holder = F.when(F.col("once"), F.col("doc_id"))
    first = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"), F.min_by("start", holder).alias("there")
    )
    # Stored first, so that a digest with very many rows can be split over tasks when the tables are joined.
    first = materialize(first.where("first_doc_id <> last").drop("last"))
    return _join_digests(rows, first, "digest") if shared else rows.join(broadcast_if_small(first), "digest", "left")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages that an earlier document holds too: ``doc_id``, ``start``, ``size`` (in bytes), ``words``, ``first_doc_id``.

    A passage has ``min_words`` whole words or more and stands word for word in the document ``first_doc_id``, which
    has a smaller ``doc_id``.  Every run of ``min_words`` words that any earlier document holds lies in a passage, and
    no other run does; passages overlap when several documents hold parts of one.  Null and empty texts and rows
    without a ``doc_id`` hold nothing; repeated rows are one document.
    """
    rows = materialize(stretches(docs, min_words, _shared_chunks(docs, min_words)))
    differ = rows.groupBy("chunk").agg((F.min("digest") != F.max("digest")).alias("differ"))
    differ = materialize(differ.where("differ").select("chunk"))
    rows = materialize(_with_first_holder(_marked(rows, differ)))

    # A stretch new to the corpus may still have single runs in common with others of its chunk.  The first document
    # with a run is also the first with its stretch there, so no other stretches need to be looked at.
    new = rows.where("differ and coalesce(first_doc_id = doc_id, true)")
    place = F.shiftleft(F.col("word").cast("long"), 32) + F.col("runs")
    new = materialize(new.groupBy("doc_id").agg(F.collect_list(place).alias("places")))
    single = _with_first_holder(materialize(_single_runs(docs, new, min_words)), shared=True)

    shift = (F.col("there") - F.col("start")).alias("shift")
    columns = ["doc_id", "first_doc_id", shift, "word", "runs", "start", "end"]
    again = rows.select(*columns).unionAll(single.select(*columns)).where("doc_id <> first_doc_id")
    same = ["doc_id", "first_doc_id", "shift"]
    # One shuffle serves all steps from here on.
    again = again.repartition(*same).distinct()
    ahead = F.sum("runs").over(Window.partitionBy(*same).orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    found = again.withColumn("passage", F.col("word") - F.coalesce(ahead, F.lit(0))).groupBy(*same, "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.sum("runs") + min_words - 1).alias("words")
    )
    size = (F.col("end") - F.col("start")).cast("long").alias("size")
    return found.select("doc_id", F.col("start").cast("long").alias("start"), size, "words", "first_doc_id")


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with each repeated passage taken out of every text but the first that holds it."""
    spans = repeated_passages(docs, min_words).withColumn("end", F.col("start") + F.col("size"))
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What an earlier span covers already is left to it.
    spans = spans.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    spans = spans.where("start < end").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("size")))).alias("spans")
    )
    data = F.encode("doc.text", "UTF-8")
    end = lambda i: F.coalesce(F.get("spans", i - 1)["start"] + F.get("spans", i - 1)["size"], F.lit(0))
    start = lambda i: F.coalesce(F.get("spans", i)["start"], F.length(data))
    piece = lambda i: F.decode(F.substring(data, end(i) + 1, start(i) - end(i)), "UTF-8")
    kept = F.array_join(F.transform(F.sequence(F.lit(0), F.size("spans")), piece), "")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(kept)
    # The table's own columns stay in a struct, where their names can't clash.
    rows = docs.select(F.struct("*").alias("doc"))
    both = rows.join(spans, rows["doc.doc_id"] == spans["doc_id"], "left")
    return both.select(*((text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
