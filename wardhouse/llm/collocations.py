"""Phrases whose words stand together far more often than chance: counted with tries of candidates.

No part of a phrase is rarer than the phrase (the Apriori property), so only
frequent words make frequent phrases.  The corpus is read twice; words are
compared by their hashes:

1. words are counted, and the frequent ones get numbers;
2. every frequent word is sent on with the frequent words after it, equal rows
   of a task only once, to the one place where all rows with the same first two
   words meet;
3. there, each word sequence adds to one of a number of buckets.  Sequences in
   full buckets are candidates.  The states of all rows advance together, word
   by word, in a double-array trie of the candidates, and accepting states are
   counted.

The places are as many as the corpus needs, so each has a bounded number of rows
and candidates, and every row is looked up in its own place's trie alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize
from .bpe import slices
from .double_array import DEAD, ROOT, DoubleArray
from .words import exact_hashes, mix, text_bytes

# Buckets for the sequences of one length in one place (a power of two).
BUCKETS = 1 << 22
# Candidates of one trie: about 60 MB.  A place with more of them has several tries.
TRIE_PHRASES = 1 << 20
# Words of the corpus for each place, and those that a task sorts together.
PLACE_WORDS = 1 << 22
_TOGETHER = 1 << 21
# Different words that a task counts before it sends them on.
_REMEMBERED = 1 << 20
UNKNOWN = "und"

_ENDS_WORD, _ENDS_PIECE = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_ENDS_WORD[list(b" \t")] = True
_ENDS_WORD |= _ENDS_PIECE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WINDOW = 1 << 18


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of lower-case text: their hashes, and where they start and end."""
    turns = np.diff((~_ENDS_WORD[text]).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    hashes, k = np.zeros(len(starts), dtype=np.uint64), 0
    while k < len(starts):  # windows of whole words
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + _WINDOW, side="right")))
        begin = starts[k]
        hashes[k:stop] = exact_hashes(text[begin : ends[stop - 1]], starts[k:stop] - begin, ends[k:stop] - begin)
        k = stop
    return hashes, starts, ends


class _Part:
    """A few megabytes of texts as hashes.

    ``words`` are the hashes of all words (never 0) with a 0 after each piece; equal words of different languages have
    different hashes.
    """

    def __init__(self, part: pa.RecordBatch) -> None:
        data, at = text_bytes(part["text"])
        self.text = np.insert(_LOWER[data], at[1:], 10)  # a line feed ends each text
        hashes, self.starts, self.ends = _words(self.text)
        of = np.searchsorted(at[1:] + np.arange(1, len(at)), self.starts, side="right")  # each word's text
        self.langs, lang = np.unique(np.array(part["lang"].to_pylist(), dtype=object), return_inverse=True)
        self.lang = lang[of]
        names = [x.encode() + b" " for x in self.langs]
        seeds = [exact_hashes(np.frombuffer(x, np.uint8), np.array([0]), np.array([len(x)]))[0] for x in names]
        self.hashes = mix(hashes ^ np.array(seeds, dtype=np.uint64)[self.lang]) | np.uint64(1)
        piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[self.text]), self.starts)
        last = np.append(piece[1:] != piece[:-1], True)[: len(piece)]
        self.words = np.insert(self.hashes, np.flatnonzero(last) + 1, 0)

    def spelling(self, at: np.ndarray) -> tuple[list[str], list[str]]:
        """The languages and letters of these words."""
        raw = self.text
        words = [raw[a:b].tobytes().decode() for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist(), strict=True)]
        return self.langs[self.lang[at]].tolist(), words


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    for part in slices(batches, "text", 4 << 20):
        yield _Part(part)


class _Vocabulary:
    """Counts of words by their hash, each spelt out once."""

    def __init__(self) -> None:
        self.hashes, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.langs: list[str] = []
        self.words: list[str] = []

    def add(self, part: _Part, at: np.ndarray) -> None:
        """Counts the words at these places."""
        hashes, first, counts = np.unique(part.hashes[at], return_index=True, return_counts=True)
        order = np.argsort(self.hashes)
        place = np.searchsorted(self.hashes, hashes, sorter=order)
        known = np.append(self.hashes[order], np.uint64(0))[place] == hashes
        self.counts[order[place[known]]] += counts[known]
        langs, words = part.spelling(at[first[~known]])
        self.hashes, self.counts = np.append(self.hashes, hashes[~known]), np.append(self.counts, counts[~known])
        self.langs += langs
        self.words += words

    def rows(self) -> pa.RecordBatch:
        return _counts(self.langs, self.counts, self.words, self.hashes)


def _counts(langs: list[str], counts: np.ndarray, words: list[str] | None = None, hashes: np.ndarray | None = None) -> pa.RecordBatch:
    word = pa.nulls(len(langs), pa.string()) if words is None else pa.array(words, pa.string())
    number = pa.nulls(len(langs), pa.int64()) if hashes is None else pa.array(hashes.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), word, number, pa.array(counts, pa.int64())], ["lang", "word", "hash", "n"])


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word of a language occurs: ``lang``, ``word``, ``hash``, ``n``; all words of a language have no ``word`` and ``hash``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary()
        for part in _parts(batches):
            yield _counts(part.langs.tolist(), np.bincount(part.lang, minlength=len(part.langs)))
            vocabulary.add(part, np.arange(len(part.hashes)))
            if len(vocabulary.words) > _REMEMBERED:
                yield vocabulary.rows()
                vocabulary = _Vocabulary()
        yield vocabulary.rows()

    found = texts.mapInArrow(count, "lang string, word string, hash long, n long")
    return found.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _followed(words: np.ndarray, frequent: np.ndarray, longest: int) -> np.ndarray:
    """Each frequent word that another one follows in its piece, with up to ``longest`` - 1 of those: their numbers, then -1."""
    number = np.searchsorted(frequent, words).astype(np.int32)
    number[np.append(frequent, np.uint64(0))[number] != words] = -1
    number[words == 0] = -1
    number = np.append(number, np.full(longest, -1, dtype=np.int32))
    at = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
    rows = np.empty((longest, len(at)), dtype=np.int32)
    rows[0], rows[1] = number[at], number[at + 1]
    for k in range(2, longest):
        rows[k] = np.where(rows[k - 1] >= 0, number[at + k], -1)
    return rows


def _prefix_hashes(rows: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of the first two words of all rows, then of the first three, and so on."""
    hashes = rows[0].astype(np.uint64)
    for column in rows[1:]:
        hashes = mix((hashes << np.uint64(32)) ^ (hashes >> np.uint64(32)) ^ column.astype(np.uint32))
        yield hashes


def _packed(rows: np.ndarray, places: int, frequent: int) -> pa.RecordBatch:
    """Different rows and how often each came, by the place that their first two words belong to."""
    hashes = list(_prefix_hashes(rows))
    place = hashes[0] % np.uint64(places)
    # Equal rows come together, and those with the same first word, which then takes next to no room.
    high, low = places.bit_length(), frequent.bit_length()
    key = (place << np.uint64(64 - high)) | (rows[0].astype(np.uint64) << np.uint64(64 - high - low)) | (hashes[-1] >> np.uint64(high + low))
    order = np.argsort(key)
    rows, place = rows[:, order], place[order]
    first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: len(place)])
    counts, rows, place = np.diff(first, append=len(place)).astype(np.int32), rows[:, first], place[first]
    places, edges = np.unique(place, return_index=True)
    spans = zip(edges, [*edges[1:], len(place)][: len(edges)], strict=True)
    # First all lowest bytes, then all second ones: the higher ones are mostly equal.
    table = np.concatenate([rows, counts[None]])
    packed = [np.ascontiguousarray(table[:, a:b]).view(np.uint8).reshape(len(table), -1, 4).transpose(0, 2, 1).tobytes() for a, b in spans]
    return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(packed, pa.binary())], ["place", "packed"])


def _places(parts: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each place's rows and their counts.  What was packed comes sorted by place; one is held at a time."""

    def unpacked(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        table = np.concatenate(held, axis=1)
        return table[:-1], table[-1]

    now, held = None, []
    for part in parts:
        for place, packed in zip(part["place"].to_pylist(), part["packed"], strict=True):
            if place != now and held:
                yield unpacked(held)
                held = []
            now = place
            planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(longest + 1, 4, -1)
            held.append(np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0])
    if held:
        yield unpacked(held)


def _candidates(rows: np.ndarray, counts: np.ndarray, least: int, buckets: int) -> np.ndarray:
    """The different sequences at the start of rows that can occur ``least`` times or more, filled up with -1."""
    found, can = [], np.ones(rows.shape[1], dtype=bool)  # whether the sequence one word shorter can be frequent
    for size, hashes in enumerate(_prefix_hashes(rows), 2):
        can &= rows[size - 1] >= 0
        at = np.flatnonzero(can)
        bucket = (hashes[at] >> np.uint64(20)).astype(np.int64) & (buckets - 1)
        fits = np.bincount(bucket, weights=counts[at], minlength=buckets)[bucket] >= least
        can[at[~fits]] = False
        at = at[fits]
        phrases = rows[:, at[np.unique(hashes[at], return_index=True)[1]]]
        phrases[size:] = -1
        found.append(phrases)
    return np.concatenate(found, axis=1)


class _Phrases:
    """A trie of phrases, given like rows: each of their words has a number of three bytes."""

    def __init__(self, phrases: np.ndarray) -> None:
        self.size = phrases.shape[1]
        self.words = np.unique(phrases[phrases >= 0])
        number = self._numbers(phrases).T
        parts = np.stack([number >> 16, number >> 8 & 255, number & 255], axis=2)
        parts[number < 0] = -1
        self.trie = DoubleArray(parts.reshape(self.size, -1))

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """The words' numbers within the trie, -1 for others."""
        number = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[number] == words, number, -1)

    def occurrences(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each phrase stands at the start of a row."""
        at, states = np.arange(rows.shape[1]), np.full(rows.shape[1], ROOT)
        total = np.zeros(self.size, dtype=np.int64)
        for column in rows:
            word = self._numbers(column[at])
            on = word >= 0
            at, states, word = at[on], states[on], word[on]
            for shift in (16, 8, 0):
                states = self.trie.step(states, word >> shift & 255)
                on = states != DEAD
                at, states, word = at[on], states[on], word[on]
            ended = self.trie.value[states]
            on = ended >= 0
            total += np.bincount(ended[on], weights=counts[at[on]], minlength=self.size).astype(np.int64)
        return total


def _frequent_phrases(texts: DataFrame, words: np.ndarray, total: int, longest: int, least: int, buckets: int, most: int) -> DataFrame:
    """Sequences of two to ``longest`` words that occur ``least`` times or more: ``phrase`` (the words' hashes) and ``a``, how often.

    ``words`` are the sorted hashes of all frequent words, ``total`` is the number of all words of the texts.
    """
    places = 1 + total // PLACE_WORDS
    frequent = texts.sparkSession.sparkContext.broadcast(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in _parts(batches):
            held.append(_followed(part.words, frequent.value, longest))
            if sum(x.shape[1] for x in held) >= _TOGETHER:
                yield _packed(np.concatenate(held, axis=1), places, len(frequent.value))
                held = []
        if held:
            yield _packed(np.concatenate(held, axis=1), places, len(frequent.value))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts in _places(parts, longest):
            candidates = _candidates(rows, counts, least, buckets)
            for k in range(0, candidates.shape[1], most):
                phrases = candidates[:, k : k + most]
                a = _Phrases(phrases).occurrences(rows, counts)
                phrases, a = phrases[:, a >= least].T, a[a >= least]
                edges = np.append(0, np.cumsum((phrases >= 0).sum(axis=1))).astype(np.int32)
                hashes = frequent.value[phrases[phrases >= 0]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(edges, hashes), pa.array(a)], ["phrase", "a"])

    dealt = texts.mapInArrow(deal, "place int, packed binary").repartition(places, "place").sortWithinPartitions("place")
    return dealt.mapInArrow(count, "phrase array<long>, a long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """1,000,000 a² ÷ (left × right), rounded down, worked out in whole numbers of 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    over = (wide(a) * wide(a)).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    under = wide(left) * wide(right)
    return F.call_function("div", over.cast("decimal(38,0)"), under.cast("decimal(38,0)"))


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
    buckets: int = BUCKETS,
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """Each language's strongest phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split at punctuation and line breaks, then at blanks, with A-Z in lower case; a phrase has 2 to ``longest``
    words of one piece and occurs ``a`` >= ``least`` times.  Cut in two, its parts occur ``l`` and ``r`` times; the score
    is 1,000,000 a² ÷ (l r), rounded down, for the cut that gives the lowest (the first of these).  ``n`` counts the
    language's words.  A phrase within a longer one that occurs ``covered`` percent as often or more is left out.  Ranks
    go by score, then ``a`` (both descending), then the phrase's bytes.

    Texts without a language count as ``und``, null texts as empty; repeated rows count each time.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    found = materialize(_word_counts(texts).where((F.col("n") >= least) | F.col("hash").isNull()))
    totals = found.where("hash is null").select("lang", "n")
    common = found.where("hash is not null")
    words = np.unique(common.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    total = totals.agg(F.sum("n")).first()[0] or 0
    phrases = materialize(_frequent_phrases(texts, words, total, longest, least, buckets, trie_phrases))

    # How often each part of a phrase occurs: words, and phrases that are frequent because the whole is.
    part = lambda start, size: F.slice("phrase", start, size)
    counts = broadcast_if_small(materialize(common.select(F.array("hash").alias("part"), F.col("n").alias("f")).unionAll(phrases.toDF("part", "f"))))
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.size("phrase") - F.col("k"))})
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    cuts = cuts.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    lowest = cuts.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*")

    inner = phrases.where(F.size("phrase") > 2).select("a", F.explode(_shorter(longest)).alias("phrase"))
    longer = inner.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, "phrase", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))

    names = broadcast_if_small(materialize(common.select("hash", "lang", "word")))
    spelt = kept.select("*", F.posexplode("phrase").alias("place", "hash")).join(names, "hash")
    spelt = spelt.groupBy(F.col("phrase").alias("hashes"), "a", "l", "r", "score").agg(
        F.min("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def _shorter(longest: int) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    length = F.size("phrase")
    spans = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    parts = [F.when((length > size) & (length >= start + size - 1), F.slice("phrase", start, size)) for start, size in spans]
    return F.array_distinct(F.array_compact(F.array(*parts)))
