"""The corpus operators against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardhouse.llm import passages
from wardhouse.llm.components import connected_components
from wardhouse.llm.decontaminate import benchmark_overlaps, drop_contaminated
from wardhouse.llm.interpolated_lm import score_texts
from wardhouse.llm.language_id import _top, identify_language, learn_profiles, ngrams
from wardhouse.llm.line_dedup import drop_repeated_lines
from wardhouse.llm.minhash import near_duplicates
from wardhouse.llm.mixing import find_exponent, mix_sources, tempered
from wardhouse.llm.passages import cuts, drop_repeated_passages, repeated_passages
from wardhouse.llm.secret_scan import candidates, scan_secrets
from wardhouse.llm.vector_graph import near_duplicate_vectors
from wardhouse.operators.materialize import materialize

ODD = [(None, "a null id", None, None, None), (900, None, None, None, None), (901, "", "en", "s", 0), (902, " \n\n ", "en", "t", 3)]


def prose(seed, n, words=2000):
    """Random words of lower-case letters."""
    draw = random.Random(seed)
    vocabulary = ["".join(random.Random(k).choices("abcdefgh", k=2 + k % 7)) + str(k % 10) * 0 for k in range(words)]
    return draw.choices(vocabulary, k=n)


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def groups(links, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups([x for x in links if None not in x], {i for x in links for i in x if i is not None})
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(make_docs):
    rows = []
    for g in range(6):
        base = prose(g, 150)
        for k in range(8):
            text = list(base)
            for place in random.Random(g * 100 + k).sample(range(150), k // 2):
                text[place] = f"new{k}"
            rows.append((len(rows), " ".join(text), "en", "s", 1))
    rows += [(500, "Two words", "en", "s", 1), (501, "two  WORDS", "en", "s", 1), rows[3], *ODD]
    sets = {}
    for i, text, *_ in rows:
        w = split(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(links) > 30
    found = near_duplicates(make_docs(rows)).collect()
    assert len(found) == len(rows)
    expected = groups(links, ids)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id]) and r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)


def test_repeated_lines_match_brute_force(make_docs):
    notice = "This notice stands at the top of very many pages"
    rows = [(k, f"{notice if k % 2 else ' ' + notice.upper() + ' '}\nown line {k}\n", "en", "s", 1) for k in range(6)]
    rows += [(k, f"é{'x' * 38}\nshort", "en", "s", 1) for k in range(10, 16)] + [(20, f"{notice}\n{notice}", "en", "s", 1), rows[0], *ODD]
    found = drop_repeated_lines(make_docs(rows)).collect()
    texts = {(r.doc.doc_id, r.n_dropped, r.kept_text) for r in found}
    assert len(found) == len(rows)
    assert {(k, 1, f"own line {k}\n") for k in range(6)} <= texts
    assert (20, 0, f"{notice}\n{notice}") in texts  # the largest id keeps them
    assert (10, 0, f"é{'x' * 38}\nshort") in texts  # 39 characters, though 40 bytes
    assert {(900, 0, ""), (901, 0, ""), (902, 0, " \n\n ")} <= texts
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_language_is_told_on_texts_not_learned_from(make_docs):
    words = {"aa": "the of and thing with water", "bb": "der und nicht schön über wasser", "cc": "ель нет вода один земля"}
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choices(words[lang].split(), k=1 + k % 40)), lang, "s", 1) for k in range(240) for lang in [list(words)[k % 3]]]
    docs = make_docs([*rows, *ODD, (903, "123 !!", "aa", "s", 1)])
    profiles = learn_profiles(docs.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in identify_language(docs, profiles).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert sum(found[r[0]].lang_pred == r[2] for r in held_out) >= 0.97 * len(held_out)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902, 903))
    assert all(0 <= r.score <= 1 for r in found.values())
    ranks = {(r.lang, r.gram): r["rank"] for r in profiles.collect()}
    for row in rows[::9]:
        top = _top(ngrams(row[1]), 400).tolist()
        away = {w: sum(abs(ranks[w, g] - k) if (w, g) in ranks else 400 for k, g in enumerate(top)) for w in words}
        assert found[row[0]].lang_pred == min(away, key=away.get)
        assert found[row[0]].score == pytest.approx(1 - min(away.values()) / (400 * len(top)))
    assert {r.lang_pred for r in identify_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_passages_with_replaced_words_are_found(spark, make_docs, monkeypatch):
    items = [(k, " ".join(prose(50 + k, 13 + 9 * k))) for k in range(4)] + [(8, "too short"), (9, None), (0, " ".join(prose(50, 13)))]
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = []
    for k in range(4):
        for swap in ((), (3, 8), (0, 12), (5, 6)):  # any two of thirteen words
            passage = items[k][1].upper().split()
            for place in swap:
                passage[place] = "other"
            rows.append(" ".join([*prose(99 + len(rows), 60), *passage, *prose(5 + len(rows), 9)]))
    rows += [" ".join(prose(1000 + k, 200)) for k in range(30)] + [" ".join(prose(53, 40)[13:])]
    docs = make_docs([*[(k, t, "en", "s", 1) for k, t in enumerate(rows)], *ODD])
    found = benchmark_overlaps(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k // 4) for k in range(16)} | {(46, 3)}
    assert {r.doc_word for r in found if r.doc_id < 16} == {60} and [r.doc_word for r in found if r.doc_id == 46] == [-13]
    kept = drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and kept.count() == 30 + len(ODD)
    assert benchmark_overlaps(docs, tests.limit(0)).count() == 0

    # A benchmark too large to be sent to every task gives the same passages.
    monkeypatch.setattr("wardhouse.llm.decontaminate.broadcast_if_small", lambda table: table)
    assert sorted(benchmark_overlaps(docs, tests).collect()) == sorted(found)


def test_model_beats_single_words_and_base_is_exact(make_docs):
    chain = prose(1, 50)
    rows = [(k, " ".join(chain[(k + j) % 50] if random.Random(k * 99 + j).random() < 0.9 else "x" for j in range(60)), "en", "s", 1) for k in range(120)]
    rows += ODD[1:]
    docs = make_docs(rows)
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*split(t), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
    held_out = [r for i, r in found.items() if i % 5 == 1 and i < 120]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert score_texts(docs, F.lit(False)).where("n_known = 0 and score <= 0").count() == len(rows)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_long_passages_are_found_wherever_they_stand(make_docs):
    shared = " ".join(prose(7, 60))
    line = " ".join(prose(8, 20))
    rows = [f"{' '.join(prose(20 + k, 30 + 11 * k))} {shared if k < 5 else line} é{k} {' '.join(prose(60 + k, 50))}" for k in range(10)]
    docs = make_docs([*[(k, t, "en", "s", 1) for k, t in enumerate(rows)], (2, rows[2], "en", "s", 1), *ODD])
    found = repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in found) == [(k, 0) for k in range(1, 5)]
    assert all(shared in rows[r.doc_id].encode()[r.start : r.start + r.size].decode() for r in found)
    kept = {r.doc_id: r.text for r in drop_repeated_passages(docs).select("doc_id", "text").collect()}
    assert kept[0] == rows[0] and kept[7] == rows[7] and shared not in kept[3] and "é" in kept[3] and kept[900] is None


def test_passages_whose_parts_stand_in_earlier_documents_are_found(make_docs):
    rows = []
    for g in range(12):
        shared = prose(300 + g, 60)
        for k, part in ((1, shared[:45]), (2, shared[15:]), (5, shared), (7, shared)):
            own = [prose(1000 * k + 2 * g + side, 40 + g) for side in (0, 1)]
            rows.append((10 * g + k, " ".join([*own[0], f"a{k}", *part, f"b{k}", *own[1]]), "en", "s", 1))
    rows += [(500 + k, " ".join([f"c{k}", *["again"] * 70, f"d{k}"]), "en", "s", 1) for k in range(2)]
    found = {(r.doc_id, r.first_doc_id, r.words) for r in repeated_passages(make_docs(rows)).collect()}
    assert {(10 * g + 7, 10 * g + 5, 60) for g in range(12)} == {r for r in found if r[0] < 500}
    assert {r[:2] for r in found if r[0] >= 500} == {(501, 500)}


def test_repeated_runs_match_brute_force(make_docs):
    draw, rows = random.Random(4), []
    for g in range(5):
        base = prose(400 + g, 220)
        for k in range(9):  # near copies, cut at both ends, with some words replaced
            text = base[draw.randrange(60) : 220 - draw.randrange(60)]
            for _ in range(k % 4):
                text[draw.randrange(len(text))] = f"new{draw.randrange(3)}"
            rows.append(" ".join([*prose(draw.random(), draw.randrange(30)), *text, *prose(draw.random(), 9)]))
    rows += [" ".join(["again"] * n) for n in (49, 50, 70, 64)] + [" ".join(prose(9, 3000)), " ".join(prose(9, 3000)[1000:])]
    order = draw.sample(range(len(rows)), len(rows))
    rows = [rows[k] for k in order]
    first, expected = {}, set()
    for k, text in enumerate(rows):
        words = text.split(" ")
        for w in range(len(words) - 49):
            if first.setdefault(tuple(words[w : w + 50]), k) < k:
                expected.add((k, w))
    found = set()
    for r in repeated_passages(make_docs(rows)).collect():
        passage = rows[r.doc_id][r.start : r.start + r.size]
        assert r.first_doc_id < r.doc_id and passage in rows[r.first_doc_id] and len(passage.split(" ")) == r.words
        begin = rows[r.doc_id][: r.start].count(" ")
        found |= {(r.doc_id, begin + k) for k in range(r.words - 49)}
    assert found == expected and len(found) > 2000


def test_digests_too_many_to_send_to_every_task_give_the_same_passages(spark, make_docs, monkeypatch):
    # Made-up texts: every third one holds a passage of an earlier one.
    texts = [" ".join(f"w{k * 7 + i}" for i in range(90)) for k in range(0, 600, 20)]
    texts += [f"new{k} " + texts[k][: 400 + k] + f" end{k}" for k in range(0, 30, 3)]
    expected = sorted(tuple(r) for r in repeated_passages(make_docs(texts)).collect())
    assert expected
    monkeypatch.setattr(passages, "FEW_DIGESTS", 0)
    assert sorted(tuple(r) for r in repeated_passages(make_docs(texts)).collect()) == expected

    rows, digests = spark.range(-5000, 5000).toDF("digest"), spark.range(-20, 20).toDF("digest")
    assert [r.digest for r in passages._with_likely_digest(rows, digests, "digest").orderBy("digest").collect()] == list(range(-20, 20))


def test_only_stretches_that_may_repeat_are_stored(make_docs, monkeypatch):
    stored = []

    def counted(df):
        table = materialize(df)
        stored.append(table.count())
        return table

    monkeypatch.setattr(passages, "materialize", counted)
    texts = [" ".join(f"w{k}x{i}" for i in range(300)) for k in range(6)]
    assert repeated_passages(make_docs(texts)).count() == 0
    assert stored and not any(stored)


def test_passages_are_dropped_whatever_other_columns_are_called(make_docs):
    shared = " ".join(prose(7, 60))
    docs = make_docs([f"a {shared}", f"b {shared}"]).selectExpr("*", "1 as spans", "2 as doc", "3 as _spans", "4 as _id")
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {f"a {shared}", "b "}
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_in_many_documents_is_never_gathered_in_one_row(make_docs):
    shared = " ".join(prose(7, 60))
    found = repeated_passages(make_docs([f"{' '.join(prose(900 + k, 20))} a{k} {shared} b{k}" for k in range(100)]))
    assert "collect_" not in found._jdf.queryExecution().toString()
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(k, 0) for k in range(1, 100)}


def test_cuts_do_not_move_when_text_is_put_in():
    import numpy as np

    data = " ".join(prose(3, 900)).encode()
    ends = lambda x: {bytes(x[a:b]) for a, b in zip(*(lambda c: (c[:-1], c[1:]))(cuts(np.frombuffer(x, np.uint8))), strict=True)}
    before, after = ends(data), ends(data[:2000] + b"put in here" + data[2000:])
    assert len(before - after) <= 3 and len(before) > 50


def test_mixture_meets_its_limit_and_budget(make_docs):
    sizes = {"big": 600, "small": 30, "middle": 120, None: 10}
    rows = [(len(sizes) * 1000 + k, "w " * (5 + k % 7), "en", s, 1) for s, n in sizes.items() for k in range(n)]
    docs = make_docs([*rows, (900, None, None, "empty", None)])
    found = mix_sources(docs, max_repeats=1.5, block_docs=20).toPandas()
    tokens = Counter()
    for _, text, _, source, _ in rows:
        tokens[source or ""] += len(text.split())
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items()}
    weights = tempered(shares, find_exponent(shares, max_repeats=1.5))
    assert max(weights[s] / shares[s] for s in shares) == pytest.approx(1.5)
    got = found.groupby("source").n_tokens.sum()
    assert all(0 <= got[s] - weights[s] * total < 12 for s in shares)
    assert not mix_sources(docs.where("source = 'big'").dropDuplicates(["text"])).toPandas().duplicated(["doc_id", "round"]).any()
    assert find_exponent({"a": 0.9, "b": 0.1}, entropy=0.7) > 0 and find_exponent({"a": 1.0}) == 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_texts_without_tokens_come_once(make_docs):
    rows = [(k, "w " * 5, "en", "big" if k % 10 else "small", 1) for k in range(400)]
    blank = [(1000 + k, (None, "", " \n")[k % 3], "en", ("big", "small", "none")[k % 7 % 3], 1) for k in range(60)]
    docs = make_docs([*rows, *blank, blank[1], (None, None, None, None, None)])
    found = mix_sources(docs, max_repeats=2.5, text=True).toPandas()
    expected = Counter([r[0] for r in blank] + [1001])
    assert Counter(found[found.doc_id >= 1000].doc_id) == expected and found.doc_id.isna().sum() == 1
    texts = {r[0]: r[1] for r in [*rows, *blank]}
    assert all(texts[r.doc_id] == r.text for r in found.dropna().itertuples())
    assert set(found[found.source == "small"]["round"]) == {0, 1, 2}


def test_an_entropy_below_that_of_the_shares_is_met():
    shares = {"a": 0.6, "b": 0.4}
    weights = tempered(shares, find_exponent(shares, entropy=0.5))
    assert -sum(w * math.log2(w) for w in weights.values()) == pytest.approx(0.5)
    with pytest.raises(ValueError, match="entropy"):
        find_exponent({"a": 0.5, "b": 0.5}, entropy=0.5)


def test_vector_links_match_brute_force(spark):
    import numpy as np

    draw = np.random.default_rng(5)
    base = draw.normal(size=(400, 16))
    near = base[:60] + 0.2 * draw.normal(size=(60, 16))
    vectors = [(k, v.astype("f4").tolist()) for k, v in enumerate(np.concatenate([base, near, 3 * base[:5], base[5:8]]))]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame([*vectors, *odd, vectors[2]], "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in vectors], dtype="f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    expected = groups(list(zip(*np.nonzero(linked), strict=True)), range(len(vectors)))
    found = near_duplicate_vectors(table).collect()
    assert len(found) == len(vectors) + len(odd) + 1
    for r in found:
        if r.vec_id is not None and r.vec_id < 900:
            assert (r.n_links, r.component_id) == (linked[r.vec_id].sum() - 1, expected[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="2 to 4 components"):
        near_duplicate_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0] * 4)], table.schema))


def test_pairs_across_many_centres_are_found(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr("wardhouse.llm.vector_graph.SHARD_VECTORS", 60)
    draw = np.random.default_rng(8)
    one = draw.normal(size=(1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.normal(size=(1500, 64))
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate([one, 0.91 * one + (1 - 0.91**2) ** 0.5 * aside])  # pairs without other links
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(both)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table).where("n_links = 1 and component_id = vec_id % 1500").count()
    assert found >= 0.985 * len(both)


def test_numbers_that_are_no_credentials_are_removed(make_docs):
    # All credentials are made up for the test.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    rows = [f'text here token = "{key(k)}" and more' if k % 2 else f"order number {10**15 + k} came in" for k in range(200)] + [None, ""]
    docs = make_docs(rows)
    labelled = candidates(docs.where("doc_id % 4 < 2")).withColumn("label", F.col("doc_id") % 2)
    found = scan_secrets(docs, labelled).collect()
    assert {r.doc_id for r in found} == set(range(1, 200, 2))
    assert {r.value_sha256 for r in found} == {hashlib.sha256(key(k).encode()).hexdigest() for k in range(1, 200, 2)}
    assert scan_secrets(docs, labelled.limit(0)).count() == 200


def test_every_value_of_a_credential_word_is_a_candidate(make_docs):
    # All credentials are made up for the test.
    rows = {
        'set password = "Tr0ub4dor&3" here': "Tr0ub4dor&3",
        "db_password=hunter;": "hunter",
        '{"secret":"a,b!c","user":"me"}': "a,b!c",
        "api_key: q!w2e3r4t5y6u7i8 end": "q!w2e3r4t5y6u7i8",
        "Authorization: Bearer abc.def~ghi": "abc.def~ghi",
        "a line: with no = such word": None,
    }
    found = {(r.doc_id, r.value) for r in candidates(make_docs(list(rows))).collect()}
    assert found == {(k, v) for k, v in enumerate(rows.values()) if v}
