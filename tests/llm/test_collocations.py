"""Phrases against counting every sequence of words one by one."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wardhouse.llm.collocations import collocations


def by_hand(rows, longest=3, least=10, covered=50, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for part in {p[i : i + size] for size in range(2, len(p)) for i in range(len(p) - size + 1)}:
                inside[part] = max(inside[part], a)
        found = []
        for p, a in frequent.items():
            if p in inside and 100 * inside[p] >= covered * a:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture()
def rows():
    """Made-up texts from few words, so that phrases repeat, overlap themselves and tie."""
    draw = random.Random(4)
    words = [*"abcde", "Éa", "B", "語", "x-y", "it's"]
    texts = []
    for k in range(150):
        text = "".join(draw.choice(words) + draw.choice(["  ", " ", " ", " ", "\t", ", ", ".\n"]) for _ in range(draw.randrange(80)))
        texts.append((k, text, draw.choice(["en", "en", "fr", None, ""]), "s", 1))
    texts += [(900, None, "en", "s", 0), (901, "", None, "s", 0), (902, " \n.,", "de", "s", 0), texts[0], texts[0], (None, "a a a a a a", "en", None, None)]
    return [*texts, (903, "long text of many words " * 4000 + "z" * 400_000, "en", "s", 1)]


def test_phrases_equal_counting_by_hand(make_docs, rows):
    found = sorted(tuple(r) for r in collocations(make_docs(rows)).collect())
    expected = by_hand(rows)
    assert len(expected) > 100
    assert found == expected


def test_few_buckets_and_many_tries_change_nothing(make_docs, rows):
    found = sorted(tuple(r) for r in collocations(make_docs(rows), longest=4, least=6, top=30, buckets=1 << 16, trie_phrases=400).collect())
    assert found == by_hand(rows, longest=4, least=6, top=30)


def test_no_texts_no_phrases(make_docs):
    assert collocations(make_docs([])).count() == 0
    assert collocations(make_docs([(1, None, None, None, None)])).count() == 0


def test_texts_are_read_equally_often_however_many_tries(spark, make_docs, rows):
    reads = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    docs = make_docs(rows)
    docs = docs.mapInArrow(count_rows, docs.schema)
    found = sorted(tuple(r) for r in collocations(docs, trie_phrases=40).collect())
    assert found == by_hand(rows)
    assert reads.value <= 3 * len(rows)
