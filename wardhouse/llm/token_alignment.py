"""Aligning the tokens that two tokenizers make of the same texts.

Vocabulary A is a byte-level BPE, B a sentencepiece model.  Both cut the same
bytes, each in its own way.  A pointer into A's tokens and one into B's move
along the text: wherever the two tokens overlap they are linked, and where both
end at the same byte the text is cut into groups that hold the same bytes on
both sides.  The pointers of all texts of a batch are one NumPy vector and move
in lockstep.  Long texts get a pair of pointers for every few hundred bytes,
since the tokens that overlap at a given byte are known without the ones before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import broadcast_if_small, materialize
from .bpe import Memory, Rows, at_spaces, encoder, slices, totals

# Bytes of text that a pair of pointers goes through.
STRETCH = 512
# Linked id pairs whose counts are sent to every task: about 150 MB. More are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
_B = 32  # bits of an id of B in a pair's number


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The links and cuts of token rows over the same bytes, from the bytes at which tokens end.

    ``begins`` are the bytes at which texts begin (both rows have a border there).  Returns the linked tokens' places
    in A and B, then the places in A and B of the tokens that end a group; neither in order.
    """
    size = int(ends_a[-1]) if len(ends_a) else 0
    at = np.union1d(begins, np.arange(0, size, STRETCH))
    a, b = np.searchsorted(ends_a, at, side="right"), np.searchsorted(ends_b, at, side="right")
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, dtype=np.int64)] for _ in range(4))
    while True:
        on = (a < stop_a) | (b < stop_b)
        if not on.all():  # pointers that have arrived are dropped
            a, b, stop_a, stop_b = a[on], b[on], stop_a[on], stop_b[on]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        links_a.append(a)
        links_b.append(b)
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


class _Aligner:
    """Both tokenizers, and what they make of parts of texts that came before."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.a = encoder(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces, strict=True)
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in t], dtype=np.int64) for t in (self.a.pairs.bytes, self.bytes_b))
        self.digits = _digits(max(len(self.size_a), len(self.size_b)))
        # Texts can be taken apart at spaces unless a piece goes on after one.
        self.apart = not any(re.search("[^▁]▁", p) for p in pieces)
        self.parts = Memory(self._encode)

    def _encode(self, parts: list[str]) -> list[Rows]:
        """A's tokens, B's tokens, and whether B's have exactly the part's bytes; each part follows a space."""
        rows = self.b.encode(parts, num_threads=1) if parts else []
        same = [b"".join(map(self.bytes_b.__getitem__, row)) == (" " + p).encode() for p, row in zip(parts, rows, strict=True)]
        sizes = np.array([len(row) for row in rows], dtype=np.int64)
        ids = np.fromiter((i for row in rows for i in row), np.int64, int(sizes.sum()))
        return [self.a.encode_plain([" " + p for p in parts]), (ids, sizes), (np.array(same, dtype=np.int64), np.ones(len(parts), np.int64))]

    def tokens(self, texts: list[str | None]) -> tuple[Rows, Rows]:
        """Each text's tokens by A and by B; none where B changes the text's bytes."""
        row, counts = [], []
        for text in texts:
            parts = ([text] if not self.apart else at_spaces(text)) if text else []
            row += parts
            counts.append(len(parts))
        (a, sizes_a), (b, sizes_b), (same, _) = self.parts.look_up(row)
        good = totals(same, counts) == counts
        keep = np.repeat(good, counts)
        a, b = a[np.repeat(keep, sizes_a)], b[np.repeat(keep, sizes_b)]
        return (a, totals(sizes_a, counts) * good), (b, totals(sizes_b, counts) * good)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> _Aligner:
    return _Aligner(definition, model)


def _digits(size: int) -> np.ndarray:
    """The decimal digits of all numbers below ``size``, filled up with zero bytes."""
    return np.array([str(i) for i in range(size)], dtype=bytes).view(np.uint8).reshape(size, -1)


def _written(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray], last: np.ndarray, digits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2``, and where each token's text ends; ``last`` are the groups that end a text."""
    width = digits.shape[1]
    out = np.zeros((len(ids[0]) + len(ids[1]), width + 1), dtype=np.uint8)
    before = np.append(0, cuts[0] + 1), np.append(0, cuts[1] + 1)  # tokens before each group
    for side in (0, 1):
        group = np.repeat(np.arange(len(cuts[side])), np.diff(before[side]))
        place = np.arange(len(ids[side])) + before[1 - side][group + side]
        out[place, :width] = digits[ids[side]]
        out[place, width] = ord(",")
        out[place[cuts[side]], width] = ord("|;"[side])
        if side:
            out[place[cuts[1][last]], width] = 0
    shown = out != 0
    return out[shown].tobytes(), np.cumsum(shown.sum(axis=1))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each text: one row for each of ``docs``, repeated ones too.

    A (a byte-level ``tokenizer.json``) and B (a sentencepiece model) both encode the text with a space before it and
    without special tokens.  Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, the ids on
    both sides of each group (``a1,a2|b1;a3|b2,b3``); ``pairs``, the different linked ids as ``a * 2**32 + b``, and
    ``times``, how many links have them.  Null and empty texts have no tokens, and so have texts that B can't give back
    byte by byte.
    """
    definition, model = Path(path_a).read_text(encoding="utf-8"), Path(path_b).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _aligner(definition, model)
        most = len(both.digits)
        for part in slices(batches, "text"):
            (a, count_a), (b, count_b) = both.tokens(part["text"].to_pylist())
            ends_a, ends_b = np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b])
            first = (np.cumsum(count_a) - count_a)[count_a > 0]
            links_a, links_b, *cuts = lockstep(ends_a, ends_b, np.append(0, ends_a)[first])
            cuts_a, cuts_b = map(np.sort, cuts)
            doc_a = np.repeat(np.arange(len(part)), count_a)
            n_groups = np.bincount(doc_a[cuts_a], minlength=len(part))
            last = np.cumsum(n_groups)[n_groups > 0] - 1
            text, token_ends = _written((a, b), (cuts_a, cuts_b), last, both.digits)
            text_ends = np.append(0, token_ends)[np.append(0, np.cumsum(count_a + count_b))]
            # Equal pairs of a text side by side.
            keys = np.sort((doc_a[links_a] * most + a[links_a]) * most + b[links_b])
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            doc, pair = np.divmod(keys[new], most * most)
            pair = ((pair // most) << _B) + pair % most
            edges = np.append(0, np.cumsum(np.bincount(doc, minlength=len(part)))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(edges, x) for x in (pair, np.diff(new, append=len(keys)).astype(np.int32))]
            groups = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(text))
            counts = [count_a, count_b, n_groups, np.bincount(doc_a[links_a], minlength=len(part))]
            columns = [part["doc_id"], *(pa.array(c.astype(np.int64)) for c in counts), groups.cast(pa.string()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    kinds = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, {kinds}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each linked ``pair``: ``total``; ``best`` if no other pair with the same B id has more."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")))
    totals = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("total"))
    # A B id is linked with no more pairs than A has ids.
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << _B) - 1)))
    return totals.withColumn("best", F.col("total") == most)


def add_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` without its lists, but with ``n_best`` and ``count_sum``: how usual each text's links are in all texts.

    ``count_sum`` adds up the number of links that hold the same pair, over the text's links; ``n_best`` counts those
    links whose pair is the most frequent one of its B id, ties included.
    """
    rows = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = broadcast_if_small(materialize(link_counts(rows)), broadcast_pairs)
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    usual = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("total")).alias("count_sum")
    )
    filled = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    return rows.drop("pairs", "times").join(usual, "row", "left").select(*(c for c in aligned.columns if c not in ("pairs", "times")), *filled)
