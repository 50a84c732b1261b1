"""Byte-pair encoding of whole texts by speculation: propose tokens, check them, merge only where the check fails.

Merging pair by pair is exact but slow.  Here, the longest tokens that fit are
proposed for all new words of a batch at once.  A row of tokens is what merging
gives exactly if every two neighbours are what merging gives for the two alone,
so one vectorised check of all neighbours settles most words.  Only the words
that fail it are merged, all of them together, one merge rank at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .double_array import DEAD, ROOT, DoubleArray

# How byte-level vocabularies split texts into words that no token crosses.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Texts whose tokens a worker remembers: about 50 MB.
REMEMBERED = 1 << 18
_NEVER = np.iinfo(np.int64).max
# Half a character, which no text holds, marks a part that follows no space.
_FIRST = "\ud800"
# All texts' values in a row, and how many each text has.
Rows = tuple[np.ndarray, np.ndarray]


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_bytes(vocabulary: dict[str, int], added: dict[str, int] | None = None) -> list[bytes]:
    """Each id's bytes."""
    symbols, out = byte_symbols(), [b""] * (max([*vocabulary.values(), *(added or {}).values()], default=-1) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(symbols[c] for c in token)
    for token, i in (added or {}).items():
        out[i] = token.encode()
    return out


class BytePairs:
    """A byte-level BPE vocabulary from the text of its ``tokenizer.json``."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]
        added = spec["added_tokens"]
        if model["type"] != "BPE" or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE vocabularies can be read")
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes = token_bytes(vocabulary, self.special)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        parts = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], dtype=np.int64).reshape(-1, 3)
        size = len(self.bytes)
        # The rank of the merge that makes a token, and what it merges; single bytes have rank -1.
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank[parts[:, 2]], self.left[parts[:, 2]], self.right[parts[:, 2]] = np.arange(len(parts)), parts[:, 0], parts[:, 1]
        keys = parts[:, 0] * size + parts[:, 1]
        self._order = np.argsort(keys)
        self._keys = np.append(keys[self._order], _NEVER)
        self._made = parts[self._order, 2]
        self.byte_id = np.zeros(256, dtype=np.int64)
        for i in vocabulary.values():
            if len(self.bytes[i]) == 1:
                self.byte_id[self.bytes[i][0]] = i
        # Merging a token's own bytes must give the token, or it is never proposed.
        made = parts[:, 2]
        whole = self.rank < 0
        sound = self._apart(parts[:, 0], parts[:, 1], np.arange(len(parts)))
        for k, (a, b, c) in enumerate(parts.tolist()):
            whole[c] = sound[k] and whole[a] and whole[b]
        proposed = np.array(sorted({*self.byte_id.tolist(), *made[whole[made]].tolist()}))
        longest = max(len(self.bytes[i]) for i in proposed)
        keys = np.full((len(proposed), longest), -1, dtype=np.int16)
        for row, i in enumerate(proposed):
            keys[row, : len(self.bytes[i])] = list(self.bytes[i])
        self.trie = DoubleArray(keys)
        self.trie.value = np.where(self.trie.value >= 0, proposed[self.trie.value], -1)

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of merging each two tokens (a huge number if they don't merge) and the token that it makes."""
        keys = a * len(self.bytes) + b
        at = np.searchsorted(self._keys, keys)
        found = self._keys[at] == keys
        at = np.where(found, at, 0)
        return np.where(found, self._order[at], _NEVER), self._made[at]

    def _apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the joined bytes of two tokens leaves the border between them alone (up to rank ``before``).

        Goes back through the merges that made the tokens at the border, latest first.  The two that stand there at any
        time must not merge sooner than the next merge takes one of them away; of equal ranks, the left one comes first.
        """
        good = np.ones(len(a), dtype=bool)
        live, a, b = np.arange(len(a)), a.copy(), b.copy()
        until_a = np.full(len(a), _NEVER) if before is None else before.copy()
        until_b = until_a - 1 if before is not None else until_a.copy()
        while len(live):
            rank, _ = self._merge_rank(a, b)
            bad = (rank < until_a) & (rank <= until_b) & (rank < _NEVER)
            good[live[bad]] = False
            last_a = self.rank[a] > self.rank[b]
            on = ~bad & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            until_a, until_b = np.where(last_a, self.rank[a], until_a), np.where(last_a, until_b, self.rank[b])
            a, b = np.where(last_a, self.right[a], a), np.where(last_a, b, self.left[b])
            live, a, b, until_a, until_b = live[on], a[on], b[on], until_a[on], until_b[on]
        return good

    def propose(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each byte, and its length; bytes of 256 and more end every token."""
        token, length = np.zeros(len(data), np.int64), np.ones(len(data), np.int64)
        at, states, depth = np.arange(len(data)), np.full(len(data), ROOT), 0
        data = np.append(data, 256)
        while len(at):
            symbols = data[np.minimum(at + depth, len(data) - 1)]
            states = np.where(symbols < 256, self.trie.step(states, symbols & 255), DEAD)
            depth += 1
            on = states != DEAD
            at, states = at[on], states[on]
            found = self.trie.value[states]
            token[at[found >= 0]], length[at[found >= 0]] = found[found >= 0], depth
        return token, length

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, as merging gives them, and how many each word has."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        # A border after each word keeps tokens within it.
        token, length = self.propose(np.insert(data, ends, 256))
        ends += np.arange(len(words))
        starts = np.append(0, ends[:-1] + 1)
        taken = np.zeros(len(token), dtype=bool)
        at, stop = starts[starts < ends], ends[starts < ends]
        while len(at):  # from token to token, in all words at once
            taken[at] = True
            at = at + length[at]
            at, stop = at[at < stop], stop[at < stop]
        place = np.flatnonzero(taken)
        flat, word = token[place], np.searchsorted(ends, place)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, pair = np.unique(flat[inner] * len(self.bytes) + flat[inner + 1], return_inverse=True)
        failed = np.zeros(len(words), dtype=bool)
        failed[word[inner[~self._apart(*np.divmod(pairs, len(self.bytes)))[pair]]]] = True
        failing = np.flatnonzero(failed)
        if len(failing):
            merged, again = self.merge([words[k] for k in failing])
            good = ~failed[word]
            flat, word = np.append(flat[good], merged), np.append(word[good], failing[again])
            order = np.argsort(word, kind="stable")
            flat, word = flat[order], word[order]
        return flat, np.bincount(word, minlength=len(words))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging: the tokens in a row, and the word that each belongs to.

        In every round each word makes its merges of the lowest rank, from left to right.
        """
        token = self.byte_id[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(token), _NEVER)  # of merging with the next token

        def look(at: np.ndarray) -> None:
            at = at[at + 1 < len(token)]
            found, _ = self._merge_rank(token[at], token[at + 1])
            rank[at] = np.where(word[at] == word[at + 1], found, _NEVER)

        look(np.arange(len(token)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(token):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(rank, first)
            over = np.repeat(lowest == _NEVER, sizes)
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & ~over)
            # In a run of overlapping merges every second one is made.
            start = np.flatnonzero(np.append(True, np.diff(hit) != 1)[: len(hit)])
            place = np.arange(len(hit)) - np.repeat(start, np.diff(start, append=len(hit)))
            hit = hit[place % 2 == 0]
            token[hit] = self._merge_rank(token[hit], token[hit + 1])[1]
            done.append((word[over], token[over]))
            keep = ~over
            keep[hit + 1] = False
            at = np.cumsum(keep) - 1
            token, word, rank = token[keep], word[keep], rank[keep]
            look(np.concatenate([at[hit], np.maximum(at[hit] - 1, 0)]))
            rank[-1:] = _NEVER
        word = np.concatenate([d[0] for d in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([d[1] for d in done])[order], word[order]


class Memory:
    """What texts are encoded as, remembered from call to call.

    ``encode`` gives, for a list of texts, one or more pairs of all their values in a row and how many each text has.
    """

    def __init__(self, encode: Callable[[list[str]], list[Rows]], most: int = REMEMBERED) -> None:
        self.encode, self.most = encode, most
        self.numbers: dict[str, int] = {}
        self.values: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.letters = 0

    def look_up(self, texts: list[str]) -> list[Rows]:
        """The same for any texts; only new ones are encoded."""
        if len(self.numbers) > self.most or self.letters > 40 * self.most:
            self.__init__(self.encode, self.most)
        at = np.fromiter(map(self.numbers.get, texts, repeat(-1)), np.int64, len(texts))
        missing = np.flatnonzero(at < 0)
        if len(missing) or not self.values:
            new = list(dict.fromkeys(texts[k] for k in missing.tolist()))
            for k, (values, sizes) in enumerate(self.encode(new)):
                if k == len(self.values):
                    self.values.append(np.zeros(0, dtype=np.int32))
                    self.starts.append(np.zeros(1, dtype=np.int64))
                self.values[k] = np.append(self.values[k], values.astype(np.int32))
                self.starts[k] = np.append(self.starts[k], self.starts[k][-1] + np.cumsum(sizes))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.letters += sum(map(len, new))
            at[missing] = np.fromiter((self.numbers[texts[k]] for k in missing.tolist()), np.int64, len(missing))
        out = []
        for values, starts in zip(self.values, self.starts, strict=True):
            first, sizes = starts[at], starts[at + 1] - starts[at]
            before = np.cumsum(sizes) - sizes
            out.append((values[np.repeat(first - before, sizes) + np.arange(sizes.sum())], sizes))
        return out


def totals(sizes: np.ndarray, counts: list[int]) -> np.ndarray:
    """The sums of ``sizes`` over neighbours: the first ``counts[0]``, the next ``counts[1]`` and so on."""
    return np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(np.array(counts, dtype=np.int64)))])


def at_spaces(text: str) -> list[str]:
    """The text split at every single space between two other characters than blanks, where no token goes across."""
    if _BLANKS.search(text) or text[:1] == " " or text[-1:] == " ":
        return _SINGLE.split(text)
    return text.split(" ")


_BLANKS, _SINGLE = re.compile(r" \s|\s "), re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts with a vocabulary and remembers the tokens of words and of what stands between spaces."""

    def __init__(self, definition: str) -> None:
        self.pairs = BytePairs(definition)
        self.words = Memory(lambda words: [self.pairs.encode_words([w.encode() for w in words])])
        self.parts = Memory(self._encode_parts, 2 * REMEMBERED)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.pairs.special)) + ")")

    def encode_plain(self, texts: list[str]) -> Rows:
        """The tokens of texts in which strings of special tokens are plain text."""
        rows = [WORDS.findall(text) for text in texts]
        [(ids, sizes)] = self.words.look_up(list(chain.from_iterable(rows)))
        return ids, totals(sizes, [len(row) for row in rows])

    def _encode_parts(self, parts: list[str]) -> list[Rows]:
        return [self.encode_plain([p[1:] if p[:1] == _FIRST else " " + p for p in parts])]

    def encode(self, texts: list[str | None]) -> Rows:
        """The tokens of whole texts; the strings of special tokens become these tokens."""
        row, counts, marks, at = [], [], [], []
        for text in texts:
            before = len(row)
            special = text and any(s in text for s in self.pairs.special)
            for k, part in enumerate(self.special.split(text) if special else [text or ""]):
                if k % 2:
                    at.append(len(row))
                    marks.append(self.pairs.special[part])
                    row.append(_FIRST + "!")  # any text of one token, which is replaced below
                elif part:
                    parts = at_spaces(part)
                    # All but a first part follow a space, which is theirs.
                    parts[0] = _FIRST + parts[0]
                    row += parts
            counts.append(len(row) - before)
        [(ids, sizes)] = self.parts.look_up(row)
        ids[(np.cumsum(sizes) - sizes)[at]] = marks
        return ids, totals(sizes, counts)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a vocabulary, given as the text of its file."""
    return Encoder(definition)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``most`` bytes of text (or ids of a list) in a column; a longer value is a part of its own."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends = np.append(0, np.cumsum(length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the text's token ids in a column ``ids`` in place of ``text``, as the vocabulary file at ``path`` defines them.

    The strings of special tokens in a text become these tokens; none is added.  Null and empty texts have no tokens.
    Repeated rows stay, and a column ``ids`` that was there before is replaced.
    """
    definition = Path(path).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, sizes = encoder(definition).encode(part["text"].to_pylist())
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), ids], [*kept, "ids"])

    kept = [c for c in docs.columns if c not in ("ids", "text")]
    return docs.select(*(docs[f"`{c}`"] for c in [*kept, "text"])).mapInArrow(run, _with(docs, kept, "ids array<int>"))


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` with the text that its column ``ids`` stands for in a column ``text``, special tokens included.

    Bytes that are no UTF-8 become U+FFFD.  Without ids (null or none), the text is empty.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    table = token_bytes(spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]})
    data, sizes = np.frombuffer(b"".join(table), dtype=np.uint8), np.array([len(x) for x in table])
    starts = np.cumsum(sizes) - sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 1 << 18):
            ids = part["ids"].flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes[ids])
            raw = data[np.repeat(starts[ids] - ends + sizes[ids], sizes[ids]) + np.arange(ends[-1] if len(ids) else 0)].tobytes()
            count = pc.list_value_length(part["ids"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            edges = np.append(0, ends)[np.append(0, np.cumsum(count))].tolist()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    kept = [c for c in tokens.columns if c != "text"]
    return tokens.select(*(tokens[f"`{c}`"] for c in kept)).mapInArrow(run, _with(tokens, kept, "text string"))


def _with(df: DataFrame, kept: list[str], column: str) -> str:
    return ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), column])
