"""Scoring texts with a word-pair language model smoothed by deleted interpolation.

The chance of a word mixes three estimates: how often it follows the word
before, how often it comes at all, and an equal share for every word.  The
weights depend on how often the word before was seen, in buckets of powers of
two, and are learned by expectation-maximisation on documents whose own
counts are taken out of the estimates.

Counts of words and pairs are never joined row by row.  Documents are dealt
into parts of a bounded size; a part asks for the counts of its distinct words and
pairs as packed arrays, one for each range of hashes; each range adds up what
all parts have and answers every part in the order it asked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .words import join_hashes, mix, word_hashes

PART_BYTES = 12 << 20
SCORED, TRAIN, HELD_OUT = 0, 1, 2  # only scored; counted; counted, and used to learn the weights
_END = np.uint64(0x5BD1E9955BD1E995)
_BUCKETS, _STEPS = 48, 4  # of context frequencies; steps in which estimates are told apart for each power of two


class _Part:
    """The words and pairs of a part's texts; each text ends with a token of its own, which also stands before it."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        hashes, at = word_hashes(texts)
        self.ends = at[1:] + np.arange(len(at) - 1)  # where each text's last token is
        self.starts = np.append(0, self.ends[:-1] + 1)[: len(self.ends)]
        self.words = np.insert(hashes, at[1:], _END)
        before = np.roll(self.words, 1)
        before[self.starts] = _END
        self.before = before
        self.pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.words)

    def keys(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The distinct words, then the distinct pairs: sorted, with their counts."""
        out = []
        for tokens in (self.words, self.pairs):
            tokens = np.sort(tokens)
            first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            out.append((tokens[first], np.diff(first, append=len(tokens))))
        return out


def _pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as differences, equal bytes side by side: a third smaller once compressed."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _planes(counts: np.ndarray) -> bytes:
    return counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _counts(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _dealt(docs: DataFrame, role: Column) -> tuple[DataFrame, int]:
    """The documents with their ``role`` and ``part``, and how many ranges of hashes keep as many keys as a part has."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), role.alias("role"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parts = size // PART_BYTES + 1
    # A part has documents of one role only.
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) * 3 + F.col("role")
    return rows.withColumn("part", part), max(2, 2 ** math.ceil(math.log2(parts + 1)))


def _ask(parts: DataFrame, ranges: int) -> DataFrame:
    """Each part's distinct keys, by kind (0 words, 1 pairs) and range."""
    shift = np.uint64(64 - int(math.log2(ranges)))

    def ask(table: pa.Table) -> pa.Table:
        part, role = table["part"][0].as_py(), table["role"][0].as_py()
        rows = []
        for kind, (keys, counts) in enumerate(_Part(table["text"]).keys()):
            edges = np.searchsorted(keys >> shift, np.arange(ranges + 1))
            for k in range(ranges):
                a, b = edges[k], edges[k + 1]
                if a < b:
                    own = _planes(counts[a:b]) if role else b""
                    rows.append({"kind": kind, "range": k, "part": part, "role": role, "keys": _pack(keys[a:b]), "counts": own})
        return pa.Table.from_pylist(rows, _ASKED)

    kinds = "kind int, range int, part long, role int, keys binary, counts binary"
    return parts.select("part", "role", "text").groupBy("part").applyInArrow(ask, kinds)


_ASKED = pa.schema(
    [("kind", pa.int32()), ("range", pa.int32()), ("part", pa.int64()), ("role", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
)
_ANSWERED = pa.schema(
    [("kind", pa.int32()), ("range", pa.int32()), ("part", pa.int64()), ("counts", pa.binary()), ("less", pa.binary()), ("distinct", pa.int64()), ("total", pa.int64())]
)


def _answer(asked: DataFrame) -> DataFrame:
    """The counts in all parts of the keys that each part asked for; ``less`` leaves out the held-out documents.

    ``distinct`` and ``total`` describe the range's counted keys, in one of its rows.
    """

    def answer(table: pa.Table) -> pa.Table:
        roles, asked = table["role"].to_pylist(), [_unpack(x.as_py()) for x in table["keys"]]
        sizes = [len(x) for x in asked]
        own = [_counts(c.as_py()) if role else np.zeros(n, np.int64) for role, c, n in zip(roles, table["counts"], sizes, strict=True)]
        keys, own = np.concatenate(asked), np.concatenate(own)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        first, place = np.flatnonzero(new), np.empty(len(keys), np.int64)
        place[order] = np.cumsum(new) - 1
        held = np.where(np.repeat(np.array(roles) == HELD_OUT, sizes), own, 0)
        total = np.add.reduceat(own[order], first)
        less = total - np.add.reduceat(held[order], first)
        rows, at = [], 0
        for k, (part, role, n) in enumerate(zip(table["part"].to_pylist(), roles, sizes, strict=True)):
            here = place[at : at + n]
            at += n
            rows.append({
                "kind": table["kind"][0].as_py(), "range": table["range"][0].as_py(), "part": part,
                "counts": _planes(total[here]), "less": _planes(less[here]) if role == HELD_OUT else b"",
                "distinct": int(np.count_nonzero(total)) if k == 0 else 0, "total": int(total.sum()) if k == 0 else 0,
            })
        return pa.Table.from_pylist(rows, _ANSWERED)

    kinds = "kind int, range int, part long, counts binary, less binary, distinct long, total long"
    return asked.groupBy("kind", "range").applyInArrow(answer, kinds)


def _estimates(texts: pa.ChunkedArray, answers: pa.Table, column: str) -> tuple[_Part, np.ndarray, ...]:
    """For each token of a part: its count, its pair's count and its context's count."""
    part = _Part(texts)
    answers = answers.sort_by([("kind", "ascending"), ("range", "ascending")])
    found = [[], []]
    for kind, data in zip(answers["kind"].to_pylist(), answers[column], strict=True):
        found[kind].append(_counts(data.as_py()))
    (words, _), (pairs, _) = part.keys()
    single = np.concatenate(found[0])[np.searchsorted(words, part.words)]
    pair = np.concatenate(found[1])[np.searchsorted(pairs, part.pairs)]
    before = np.roll(single, 1)
    before[part.starts] = single[part.ends]
    return part, single, pair, before


def _bucket(before: np.ndarray) -> np.ndarray:
    """0 for a context that was never seen, then one bucket for each power of two."""
    return np.minimum(np.frexp(before.astype(np.float64))[1], _BUCKETS - 1)


def _learn(parts: DataFrame, answers: DataFrame, seen: int, distinct: int) -> np.ndarray:
    """The weights of the three estimates in each bucket.

    The held-out tokens are first counted by bucket and rounded estimates,
    a table that doesn't grow with the corpus; the maximisation runs on it.
    """

    def count(docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, single, pair, before = _estimates(docs["text"], answers, "less")
        with np.errstate(divide="ignore", invalid="ignore"):
            two = np.where(pair > 0, np.round(-_STEPS * np.log2(pair / np.maximum(before, 1))), 1023)
            one = np.where(single > 0, np.round(-_STEPS * np.log2(single / max(seen, 1))), 1023)
        cells, n = np.unique((_bucket(before) * 1024 + two.astype(np.int64)) * 1024 + one.astype(np.int64), return_counts=True)
        return pa.table({"cell": cells.astype(np.int64), "n": n.astype(np.int64)})

    docs = parts.where(F.col("role") == HELD_OUT).select("part", "text")
    answers = answers.where(F.pmod("part", F.lit(3)) == HELD_OUT)
    found = docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(count, "cell long, n long")
    rows = found.groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = np.full((_BUCKETS, 3), 1 / 3)
    if not rows:
        return weights
    cells, n = np.array([r["cell"] for r in rows]), np.array([r["n"] for r in rows], dtype=np.float64)
    bucket, two, one = cells >> 20, cells >> 10 & 1023, cells & 1023
    chance = np.stack([np.where(two < 1023, 2.0 ** (-two / _STEPS), 0), np.where(one < 1023, 2.0 ** (-one / _STEPS), 0), np.full(len(n), 1 / (distinct + 1))], axis=1)
    for _ in range(100):
        share = weights[bucket] * chance
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], _BUCKETS) for k in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Every row's log10 probability: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Rows where ``learn_from`` holds are counted; a tenth of them by ``doc_id`` sets the
    weights. ``base_score`` uses single words alone, each count raised by a
    half.  A null text counts as empty: one end token.  Repeated rows count
    and are returned each time; with nothing to learn from, all words are unknown.
    """
    tenth = F.pmod(F.xxhash64(F.lit("weights"), "doc_id"), F.lit(10)) == 0
    role = F.when(F.coalesce(learn_from, F.lit(False)), F.when(tenth, HELD_OUT).otherwise(TRAIN)).otherwise(SCORED)
    parts, ranges = _dealt(docs, role)
    answers = materialize(_answer(_ask(parts, ranges)))
    seen, distinct = answers.where("kind = 0").agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    held_out = answers.where(F.pmod("part", F.lit(3)) == HELD_OUT).agg(F.lit(1)).first()
    weights = _learn(parts, answers, seen, distinct) if held_out else np.full((_BUCKETS, 3), 1 / 3)

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        part, single, pair, before = _estimates(docs["text"], answers, "counts")
        base = np.log10((single + 0.5) / (seen + 0.5 * (distinct + 1)))
        mixed = weights[_bucket(before)]
        chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * single / max(seen, 1) + mixed[:, 2] / (distinct + 1)
        add = lambda x: np.add.reduceat(x, part.starts)
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_tokens": (part.ends - part.starts + 1).astype(np.int64),
            "n_known": add((single > 0).astype(np.int64)),
            "train_tokens": np.full(len(part.ends), seen, dtype=np.int64),
            "base_score": add(base),
            "score": add(np.log10(chance)),
        })

    kinds = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return parts.select("part", "doc_id", "text").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, kinds)
