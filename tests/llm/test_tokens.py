"""Tokens of two vocabularies against the libraries that the vocabularies belong to."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardhouse.llm.bpe import BytePairs, Memory, at_spaces, decode, encode, encoder, token_bytes
from wardhouse.llm.double_array import DEAD, ROOT, DoubleArray
from wardhouse.llm.token_alignment import add_link_counts, align_tokens


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def mixed_texts(n, seed=0):
    """Random characters, made up for the test: letters, blanks of all kinds, accents, other scripts and special tokens' strings."""
    draw = random.Random(seed)
    pool = [*map(chr, range(1, 256)), *"eeeaatt    \n\n\t'", "　", "😀", "語", "<|endoftext|>", "'s", "'re", "▁", "é"]
    return ["".join(draw.choices(pool if k % 2 else "ab c1-eth\n", k=draw.randrange(60))) for k in range(n)]


def test_trie_finds_exactly_its_keys():
    draw = random.Random(3)
    words = sorted({bytes(draw.choices(range(5 if k % 3 else 256), k=draw.randrange(1, 6))) for k in range(5000)})
    keys = np.full((len(words), 5), -1)
    for k, word in enumerate(words):
        keys[k, : len(word)] = list(word)
    trie = DoubleArray(keys)
    for word in [*words[::7], b"\x01\x02\x03\x04\x05\x06", b"\xff\xff\xff"]:
        state = np.array([ROOT])
        for byte in word:
            state = trie.step(state, np.array([byte]))
        found = trie.value[state[0]] if state[0] != DEAD else -1
        assert found == (words.index(word) if word in words else -1)
    assert DoubleArray(np.zeros((0, 3))).step(np.array([ROOT]), np.array([7]))[0] == DEAD


def test_encoding_equals_the_library(spark, paths):
    texts = [None, "", *mixed_texts(400), "a" * 5000, " " * 3001, "-=" * 4000, "".join(random.Random(1).choices("etaoins", k=20000))]
    rows = [(k, t, "taken", t) for k, t in enumerate(texts)] + [(1, "again", "x", "again")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, `the text` string")
    found = decode(encode(docs, paths[0]), paths[0]).collect()
    library = Tokenizer.from_file(paths[0])
    assert len(found) == len(rows)
    for r in found:
        text = r["the text"] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False) == text
    assert encode(docs.limit(0), paths[0]).count() == 0


def test_only_failing_words_need_merging(paths):
    with open(paths[0], encoding="utf-8") as file:
        pairs = BytePairs(file.read())
    words = [b" the", b" alignment", b" zqxjkvb", b"aaaaaaa", b"\xff\xfe"]
    flat, sizes = pairs.encode_words(words)
    merged, word = pairs.merge(words)
    assert flat.tolist() == merged.tolist()
    assert sizes.tolist() == np.bincount(word).tolist()


def test_remembered_texts_are_forgotten_in_time():
    asked = []

    def lengths(texts):
        asked.extend(texts)
        return [(np.array([len(t) for t in texts], dtype=np.int64), np.ones(len(texts), dtype=np.int64))]

    memory = Memory(lengths, most=3)
    for texts in (["a", "bb", "a"], ["bb", "ccc", "dddd"], ["a", "a"], []):
        assert memory.look_up(texts)[0][0].tolist() == [len(t) for t in texts]
    assert asked == ["a", "bb", "ccc", "dddd", "a"]


def test_parts_join_to_the_text():
    for text in mixed_texts(300, seed=5):
        assert " ".join(at_spaces(text)) == text


def aligned_by_hand(text, library, model, bytes_a):
    """Ids, groups and links by comparing every two tokens' byte ranges."""
    if not text:
        return [], [], [], []
    whole = (" " + text).encode()
    library.encode_special_tokens = True
    a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    pieces = [model.id_to_piece(i) for i in b]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(bytes_b) != whole or b"".join(bytes_a[i] for i in a) != whole:
        return [], [], [], []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in ([bytes_a[i] for i in a], bytes_b)]
    starts = [[0, *e[:-1]] for e in ends]
    links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
    groups, begin = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, side) if begin < e <= cut] for ids, side in zip((a, b), ends)])
        begin = cut
    return a, b, groups, links


def test_alignment_equals_comparing_all_ranges(spark, paths):
    texts = [None, "", "plain words, aligned twice", "plain words, aligned twice", *mixed_texts(150, seed=9), "antidisestablishment " * 120, "x" * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pairs", F.lit("taken"))
    found = {r.doc_id: r for r in add_link_counts(align_tokens(docs, *paths)).collect()}
    library, model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    with open(paths[0], encoding="utf-8") as file:
        bytes_a = encoder(file.read()).pairs.bytes
    expected = {k: aligned_by_hand(t, library, model, bytes_a) for k, t in enumerate(texts)}
    count, most = {}, {}
    for *_, links in expected.values():
        for link in links:
            count[link] = count.get(link, 0) + 1
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    assert len(found) == len(texts) and sum(bool(e[0]) for e in expected.values()) > 60
    for k, (a, b, groups, links) in expected.items():
        r = found[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == most[x[1]] for x in links)
    assert add_link_counts(align_tokens(docs.limit(0), *paths)).count() == 0
    # Joining by a shuffle gives the same.
    assert {r.doc_id: r for r in add_link_counts(align_tokens(docs, *paths), 0).collect()} == found


def test_special_tokens_have_their_own_bytes():
    assert token_bytes({"Ġa": 0, "b": 1}, {"<end>": 3}) == [b" a", b"b", b"", b"<end>"]
