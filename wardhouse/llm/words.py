"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Every operator that compares or
counts words uses these hashes, so equal words are equal numbers on every
executor and in every run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes worked on at once; a batch of any size needs a few dozen bytes for each of these.
WINDOW = 1 << 17

_random = np.random.default_rng(20240229)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
# A random number for each byte value, the same for both cases of A-Z.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BYTE[~_IS_WORD] = 0
# The same for comparisons that tell upper from lower case and one blank from another.
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step modulo 2**64, and those of its inverse."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        row = np.full(n, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words start and the last text's end."""
    data, at = text_bytes(texts)
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    begin = 0
    while begin < len(data):
        end = _cut(data, at, begin)
        part = data[begin:end]
        inside = _IS_WORD[part]
        before = np.zeros(len(part) + 1, dtype=bool)
        before[1:] = inside
        # A text's first word never continues the text before.
        before[at[np.searchsorted(at, begin) : np.searchsorted(at, end)] - begin] = False
        first = np.flatnonzero(inside & ~before[:-1])
        if len(first):
            up, down = _powers(max(WINDOW, 1 << (len(part) - 1).bit_length()))
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE[part] * up[: len(part)], out=sums[1:])
            # Other bytes than a word's own add nothing up to the next word.
            hashes.append(mix((sums[np.append(first[1:], len(part))] - sums[first]) * down[first]))
            starts.append(first + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text's bytes starts and ends."""
    turns = np.diff(_IS_WORD[data].astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def exact_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each start to its end, equal for equal bytes in any text."""
    up, down = _powers(max(WINDOW, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_EXACT[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _cut(data: np.ndarray, at: np.ndarray, begin: int) -> int:
    """The end of the next window: the last place at or before ``WINDOW`` bytes where no word goes on, or else the next one."""
    end, size = begin + WINDOW, WINDOW
    if end >= len(data):
        return len(data)
    text_start = int(at[np.searchsorted(at, end, side="right") - 1])
    gaps = np.flatnonzero(~_IS_WORD[data[max(begin, text_start) : end]])
    if len(gaps):
        return max(begin, text_start) + int(gaps[-1]) + 1
    if text_start > begin:
        return text_start
    while end < len(data):  # one word longer than the window
        stop = int(at[np.searchsorted(at, end, side="left")])
        gaps = np.flatnonzero(~_IS_WORD[data[end : min(stop, end + size)]])
        if len(gaps):
            return end + int(gaps[0])
        end = min(stop, end + size)
        if end == stop:
            return end
        size *= 2
    return len(data)


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbours in a row, in order (``len(hashes) - n + 1`` of them)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out = out * np.uint64(_STEP) + hashes[k : k + count]
    return mix(out)
