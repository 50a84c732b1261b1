"""Word hashes against Python's own splitting."""

import re

import numpy as np
import pyarrow as pa
import pytest

from wardhouse.llm import words

TEXTS = ["One two ONE", None, "", " \t\n", "é È x", "a" * 500 + " b", "end", "next\x0bline\x1fsame", "one"]


@pytest.mark.parametrize("window", [7, 64, 1 << 17])
def test_equal_words_have_equal_hashes(monkeypatch, window):
    monkeypatch.setattr(words, "WINDOW", window)
    hashes, at = words.word_hashes(pa.chunked_array([TEXTS[:4], TEXTS[4:]]))
    known = {}
    for k, text in enumerate(TEXTS):
        expected = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert at[k + 1] - at[k] == len(expected)
        for word, h in zip(expected, hashes[at[k] : at[k + 1]], strict=True):
            assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)


def test_neighbours_are_joined_in_order():
    h = np.array([1, 2, 1, 2, 3], dtype=np.uint64)
    pairs = words.join_hashes(h, 2)
    assert pairs[0] == pairs[2] != pairs[1]
    assert len(words.join_hashes(h[:1], 2)) == 0
