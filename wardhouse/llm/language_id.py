"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, words padded with a blank) in order of frequency.  A document gets
the language whose profile is nearest by out-of-place distance: the sum, over
the document's own most frequent n-grams, of how far each one's rank is from
its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"
# Profiles are held by every task: this many languages take about 30 MB.
MAX_LANGUAGES = 5_000
# N-grams gathered before they are counted, which bounds a task's memory.
GATHERED = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """The 1- to 3-grams of a text's words as numbers, 21 bits a character; none cross a word's end."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    padded = np.zeros(len(codes) + 2, dtype=np.int64)  # 0 stands for a blank
    padded[1:-1] = np.where(letter, codes, 0)
    padded = padded[np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))]
    two = padded[:-1] << 21 | padded[1:]
    three = two[:-1] << 21 | padded[2:]
    return np.concatenate([padded[padded != 0], two, three[padded[1:-1] != 0]])


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.diff(first, append=len(grams))


def _top(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; equally frequent ones by number."""
    values, counts = _counted(grams)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The profile of every ``lang`` in ``labelled`` (``text``, ``lang``): ``lang``, ``gram``, ``rank`` from 0.

    Counts cover all whole texts.  Rows without a language or without letters
    teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def flush() -> pa.RecordBatch:
            found = [(lang, *_counted(np.concatenate(parts))) for lang, parts in waiting.items()]
            waiting.clear()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for lang, grams, _ in found for _ in range(len(grams))], pa.string()),
                    pa.array(np.concatenate([grams for _, grams, _ in found])),
                    pa.array(np.concatenate([counts for _, _, counts in found]).astype(np.int64)),
                ],
                ["lang", "gram", "n"],
            )

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if len(grams := ngrams(text.as_py())):
                    waiting.setdefault(lang.as_py(), []).append(grams)
                    held += len(grams)
                if held >= GATHERED:
                    yield flush()
                    held = 0
        if waiting:
            yield flush()

    counts = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = counts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # Filtered as it is, so that Spark cuts each task's n-grams to the first ones before it shuffles them.
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size)
    return top.select("lang", "gram", (F.col("rank") - 1).alias("rank"))


def identify_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Every row of ``docs`` with its language: ``doc_id``, ``lang_pred`` and ``score``.

    Only ``text`` decides.  ``score`` is 1 for a document whose n-grams rank
    as in the profile and 0 for one that shares none with it.  A null text, a
    text without letters, and every text when there are no profiles is
    ``und`` with score 0.  Languages at equal distance go by name.
    """
    rows = profiles.orderBy("lang", "rank").limit(MAX_LANGUAGES * size + 1).collect()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: check the lang column")
    langs = sorted({r["lang"] for r in rows})
    number = {lang: k for k, lang in enumerate(langs)}
    entries = np.array([(r["gram"], number[r["lang"]], r["rank"]) for r in rows], dtype=np.int64).reshape(-1, 3)
    # All profiles' entries by n-gram; those of one n-gram lie side by side.
    entries = entries[np.argsort(entries[:, 0], kind="stable")]
    known = docs.sparkSession.sparkContext.broadcast((langs, entries[:, 0].copy(), entries[:, 1].copy(), entries[:, 2].copy()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, grams, owners, ranks = known.value
        for batch in batches:
            found, scores = [], np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                top = _top(seen, size) if langs and len(seen := ngrams(text.as_py())) else ()
                if not len(top):
                    found.append(UNDETERMINED)
                    continue
                begin, end = np.searchsorted(grams, top), np.searchsorted(grams, top, side="right")
                own = np.repeat(np.arange(len(top)), end - begin)
                ahead = np.cumsum(end - begin) - (end - begin)
                at = np.arange(len(own)) + (begin - ahead)[own]
                # An n-gram out of a profile is ``size`` places away; each one in it takes some of that back.
                nearer = np.bincount(owners[at], size - np.abs(ranks[at] - own), minlength=len(langs))
                best = int(np.argmax(nearer))
                found.append(langs[best])
                scores[i] = nearer[best] / (size * len(top))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
