"""Importance resampling, quality and spelling variants against brute force and held-out labels, on small
made-up rows with NULLs, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from casework.llm import importance, ngrams, quality, spelling

DOCS = "doc_id long, text string, weight string, rank int, quality int, score string"


def documents(spark, texts):
    """Documents with further columns that are named like results."""
    return spark.createDataFrame([(i, t, "x", 7, 8, "y") for i, t in enumerate(texts)], DOCS)


def prose(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_ngram_hashes():
    want = [crc32(w) for w in (b"a", b"bc", b"a", b"a bc", b"bc a", b"a bc a")]
    assert ngrams.ngram_hashes([b"a", b"bc", b"a"], 3).tolist() == want
    assert ngrams.ngram_hashes([b"a"], 3).tolist() == [crc32(b"a")] and not len(ngrams.ngram_hashes([], 2))


def test_bit_planes_sum_gains_exactly():
    rng = np.random.default_rng(3)
    for top in (1, 50, 40_000):
        gains = rng.integers(-top, top + 1, importance.PLACES)
        for size in (0, 1, 30, 100_000):
            buckets = rng.integers(0, rng.choice([1, 9, importance.BUCKETS]), size)
            assert importance.GainPlanes(gains).weight(buckets) == gains[buckets].sum()


# ---- importance ----

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_importance_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "...", "One", "É É-É Ünder_score 42x", prose(rng, 20_000)] + [prose(rng, rng.randrange(5, 60)) for _ in range(150)]
    texts[50:60] = [texts[40]] * 10
    target = [prose(rng, 30, 40) for _ in range(10)] + [None]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 70"))
    rows = importance.draw(importance.weigh(docs, documents(spark, target)), percent=20).collect()

    counted = [buckets_of(r.text) for r in docs.collect()]
    corpus, wanted = Counter(b for _, f in counted for b in f), Counter(b for t in target for b in buckets_of(t)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in corpus}
    want = []
    for (n_words, features), row in zip(counted, docs.collect()):
        weight = sum(gain[b] for b in features)
        h = int(hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append([row.doc_id, n_words, len(features), weight, score, None])
    drawn = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0]))
    for rank, row in enumerate(drawn[:len(drawn) * 20 // 100], 1):
        row[5] = rank
    got = [[r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in rows]
    order = lambda r: (r[0], r[5] or 0)
    assert sorted(got, key=order) == sorted(want, key=order)


def test_importance_of_empty_tables_and_rows_without_an_id(spark):
    none, some = documents(spark, []), documents(spark, ["a b c"] * 40)
    assert importance.draw(importance.weigh(none, some)).count() == 0
    rows = importance.draw(importance.weigh(some, none).selectExpr("IF(doc_id > 4, doc_id, NULL) AS doc_id", "n_words", "weight"),
                           percent=50, min_words=3).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 21)) and len(rows) == 40


# ---- quality ----

def test_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    good = [prose(rng, 60, 5000) for _ in range(200)]
    bad = [f"w{i} " * 40 if i % 2 else prose(rng, 50, 5000).replace(" ", "### ") for i in range(200)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + [None, "", "w1 " * 100_000])
    docs = docs.union(docs.filter("doc_id = 3"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 200)] + [(1, 5), (None, 1), (900, None)],
                                   "doc_id long, quality int")
    model = quality.fit(docs, labels)
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held_out = [r for r in rows if 200 <= r.doc_id < 400]
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in held_out]) > 0.97
    scores = {r.doc_id: r.score for r in rows}
    assert scores[400] == scores[401] and scores[402] < 0.5
    assert set(docs.columns) | {"predicted"} == set(rows[0].asDict())


def test_quality_without_labels(spark):
    docs = documents(spark, ["a b", None])
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5, 0.5]
    assert quality.score(docs.limit(0), model).count() == 0


# ---- spelling ----

def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:]


@pytest.mark.parametrize("block", [8192, 50])
def test_near_words_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(block)
    words = {"".join(p) for p in product("ab", repeat=7)} | {"a" * n for n in range(7, 12)} | {"é" + "a" * 6, "ÿaaaaaa"}
    words |= {"".join(rng.choices("abcé", k=rng.randrange(7, 10))) for _ in range(300)} | {"x" * 3000, "x" * 3001}
    words = sorted(words)
    for from_start in (True, False):
        half = (lambda w, v: v.startswith(w[:len(w) // 2])) if from_start else (lambda w, v: v.endswith(w[-(len(w) // 2):]))
        want = {(w, v) for w in words for v in words if one_edit(w, v) and half(w, v)}
        found = list(spelling.near_in_bucket(words, words, from_start))
        assert want <= set(found) and len(found) == len(set(found)) and all(one_edit(w, v) for w, v in found)
    rows = [(w, rng.choice([2, 2, 3, 30, 300, 4000])) for w in words]
    df = spark.createDataFrame(rows, "word string, n long")
    count = dict(rows)
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in words}
    form = {w: f if f and count[f] >= 10 * count[w] else None for w, f in form.items()}
    got = {r.word: r for r in spelling.group_variants(df).collect()}
    assert len(got) == len(words)
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            form[word], root, count[word], len(near[word]), count.get(form[word]))


def test_vocabulary(spark):
    texts = [None, "", "Letters, LETTERS7letters short", "ÉCLAIRS éclairs Éclairs", "word́word lettersß", "éclairs " * 50_000]
    docs = documents(spark, texts)
    got = {r.word: r.n for r in spelling.vocabulary(docs.union(docs.filter("doc_id = 2"))).collect()}
    assert got == {"letters": 6, "Éclairs": 2, "éclairs": 50_001}  # only A to Z are lower-cased
    assert spelling.group_variants(spelling.vocabulary(docs.limit(0))).count() == 0
