"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows with
NULLs, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from casework.llm import (byte_bpe, line_dedup, main_text, mixing, ngram_join, order_minhash, toxicity, url_rules,
                          vector_search, web_archives)
from casework.llm.url_rules import ALLOW, BLOCK, RuleAutomaton, UrlRule
from casework.sources import storage

DOCS = "doc_id long, text string, source string, score int, size string"


def documents(spark, texts, sources=None):
    """Documents with further columns, some of them named like results."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, s, 7, "x") for i, (t, s) in enumerate(zip(texts, sources))], DOCS)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


# ---- lines ----

def test_lines_of_many_sites_stay_only_once(spark):
    rng = random.Random(1)
    own = [words(rng, 8) for _ in range(6)]
    texts = [f"{own[i]}\nAll rights  reserved.\nshort one" for i in range(5)] + [None, "", own[5]]
    sources = ["a", "a", "b", "c", None, "a", "b", "c"]
    docs = documents(spark, texts, sources)
    docs = docs.union(docs.filter("doc_id = 4"))
    rows = line_dedup.remove_boilerplate(docs, min_sites=4).collect()
    got = {r.doc_id: (r.text, r.removed_lines) for r in rows}
    assert len(rows) == 9 and got[0] == (texts[0], 0) and got[5] == (None, 0) and got[6] == ("", 0)
    assert all(got[i] == (f"{own[i]}\nshort one", 1) for i in (1, 2, 3, 4))
    assert all(r.removed_lines == 0 for r in line_dedup.remove_boilerplate(docs, min_sites=5).collect())


def test_lines_of_few_words_are_counted_too(spark):
    notices = ["Privacy Policy", "未经许可不得转载本站的任何内容", "สงวนลิขสิทธิ์ตามกฎหมาย"]
    texts = ["\n".join([f"own{i}", "", *notices, "Read more", *["Oh."] * (i < 5)]) for i in range(6)]
    rows = line_dedup.remove_boilerplate(documents(spark, texts, [f"s{i}" for i in range(6)])).collect()
    got = {r.doc_id: (r.text, r.removed_lines) for r in rows}
    # "Oh." is short and on five sites only.
    assert got == {0: (texts[0], 0), 5: ("own5\n", 4)} | {i: (f"own{i}\n\nOh.", 4) for i in range(1, 5)}


# ---- vectors ----

def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (300, 16))
    vectors[100:140] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1, None]), (903, [5] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           vector_search.top_k(df, df.filter("vec_id % 20 = 0 OR vec_id > 900"), 5).collect()}
    want = {}
    for q in range(0, 300, 20):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)
        want |= {(q, r): (i, -s) for r, (s, i) in enumerate(scores[:5], 1)}
    assert got == want


def test_top_k_over_many_blocks_and_repeated_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 15)
    vectors = np.random.default_rng(3).integers(-9, 9, (400, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [9] * 8)],
                               "vec_id long, vector array<long>")
    asked = df.filter("vec_id % 10 = 0")
    got = sorted(map(tuple, vector_search.top_k(df, asked.union(asked), 4).collect()))
    want = []
    for q in range(0, 400, 10):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:4], 1)]
    assert got == want


# ---- pages ----

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
<div class="ad">Buy, buy, buy, now, today, and tomorrow, and for ever and ever, and once again, always.</div>
<div id="content"><h1>Head &amp; line</h1><p><b>First,   part<br>of it<p>Second \n part, with more words.<script>x("</p>")</script>
<ul><li>One<li>Two</ul></div><div class="comments"><p>Nice, really nice, very nice comment, I would say.</p></div>
<form>Search</form><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &lt; text"),
                                   (5, "u", "<div>" * 3000 + "deep"), (1, "u", PAGE)], "page_id long, url string, html string")
    rows = main_text.main_text(pages).collect()
    got = {r.page_id: r.text for r in rows}
    assert got == {1: "Head & line\nFirst, part of it\nSecond part, with more words.\nOne\nTwo", 2: "", 3: "",
                   4: "plain < text", 5: "deep"}
    assert len(rows) == 6 and all(r.n_chars == len(r.text) for r in rows)


PROSE = "A made-up sentence, long enough to count, that stands for the text of a page."


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article><p>{0}</p></article><div class="sidebar"><p>Side text.</p></div></div>',
    '<div id="page-with-menu"><div class="menu">Menu</div><div><p>{0}</p></div></div><div class="related"><p>More.</p></div>',
    '<main><div class="has-sidebar"><article><p>{0}</p></article><div class="related"><article>More.</article></div></div></main>',
    '<span class="with-banner"><div><p>{0} <i class="share">Share</i></p></div></span>',
    '<div class="no-sidebar"><p>{0}</p></div><div class="comments"><article><p>{0} {0} No, never.</p></article></div>',
    '<article><p>{0}</p></article><div class="sidebar"><p>{0} {0} About us.</p></div>',
    '<form id="page"><nav>Menu</nav><div><article><p>{0}</p></article></div><input></form>',
    '<form id="page"><div><p>{0}</p></div><button>Send</button></form>',
    '<div><p>{0}</p></div><div class="reader-comments"><p>{0} {0} {0} Made-up reply.</p></div>',
    '<div class="no-comments"><p>{0}</p></div><form><p>Write to us</p></form>',
    '<table><tr><td><a href="1">Home</a> <a href="2">News</a> <a href="3">About</a></td><td><p>{0}</p></td></tr></table>',
])
def test_names_of_wrappers_do_not_drop_the_text(page):
    assert main_text.extract_main_text(f"<body>{page.format(PROSE)}</body>") == PROSE


def test_main_text_of_unclosed_heads_and_several_articles():
    extract = main_text.extract_main_text
    assert extract(f"<html><head><title>T</title><meta name=a><body><p>{PROSE}</p></body>") == PROSE
    assert extract(f"<head><title>T</title><p>{PROSE}</p>") == PROSE
    assert extract(f"<body><article><p>{PROSE}</p></article><article><p>{PROSE} 2</p></article></body>") == f"{PROSE}\n{PROSE} 2"
    assert extract("<body><form>Name <input></form></body>") == ""


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<!--", "</a ", "<div></x>", "<li><b>", "<p>"])
def test_main_text_of_long_broken_markup(piece):
    start = time.monotonic()
    assert main_text.extract_main_text(f"<p>{PROSE}</p>" + piece * (500_000 // len(piece))) == PROSE
    assert time.monotonic() - start < 30


def test_pages_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.main_text(pages).count() == 0 == url_rules.judge_urls(pages, [UrlRule("net", "/", BLOCK)]).count()


@pytest.mark.parametrize("wraps", [0, 1, 2, 5])
def test_all_sections_stay_however_deep_they_are_wrapped(wraps):
    texts = [f"Section {i}. {PROSE * (1 + 5 * (i == 1))}" for i in range(4)]
    sections = [f"{'<div>' * wraps}<p>{t}</p>{'</div>' * wraps}" for t in texts]
    links = "<div><div>" + "".join(f"<a href=x>Page {i}</a> " for i in range(9)) + "</div></div>"
    page = f"<body>{links}<div id=content>{sections[0]}{sections[1]}Between.{sections[2]}{links}{sections[3]}</div></body>"
    got = main_text.extract_main_text(page).split("\n")
    assert [t for t in got if "Page" not in t] == [*texts[:2], "Between.", *texts[2:]]
    assert "Page" not in got[0]


def test_url_rules_match_brute_force(spark):
    rules = [UrlRule("net", "/", BLOCK), UrlRule("example.net", "/en/", ALLOW), UrlRule("org", "/fr/", ALLOW)]
    automaton, rng = RuleAutomaton(rules), random.Random(3)
    for _ in range(3000):
        host = rng.choice(["", "a.", "x"]) + rng.choice(["net", "example.net", "org", "com", "netx"])
        path = rng.choice(["", "/", "/en/", "/en/x", "/en", "/fr/a", "/a.net/en/"])
        fit = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        assert automaton.match(host, path) == max(fit, key=lambda r: len(r.text), default=None)
    wild = RuleAutomaton([UrlRule("ads*.com", "/*track", BLOCK)])
    assert wild.match("www.ads12.com", "/a/track/1") and not wild.match("ads.org", "/x.com/track")
    pages = spark.createDataFrame([(1, "HTTP://A.NET/x?q#f"), (2, None), (3, "no url"), (4, "a://b.com")],
                                  "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.net", "/x", "net/", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("b.com", "", None, "allow")}


# ---- similar texts ----

def shingled(text, n):
    found = [w for w in re.split("[\\x20\\x09-\\x0D]+", (text or "").lower()) if w]
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_texts_match_brute_force(spark, size, percent):
    rng, texts = random.Random(size), [None, "", " \n", "one", "ONE ", "one two"]
    for length in (6, 12, 30, 60, 150, 400):
        for _ in range(4):
            base = words(rng, length).split()
            for _ in range(14):  # near copies, more than are compared right away
                copy = list(base)
                for _ in range(rng.randrange(max(2, length // 25))):
                    copy[rng.randrange(length)] = f"new{rng.randrange(999)}"
                texts.append(" ".join(copy))
    sets, parent = [shingled(t, size) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            one, two = sorted((root(a), root(b)))
            parent[two] = one
    docs = documents(spark, texts)
    rows = ngram_join.link_texts(docs.union(docs.limit(3)), size, percent).collect()
    assert len(rows) == len(texts) + 3
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root(r.doc_id)) for r in rows)


@pytest.mark.parametrize("more", [1, 2])
def test_linked_sets_share_a_signature_when_every_large_part_differs(more):
    # All shingles lie in a few of k + more parts, and each of these parts has one change.
    rng, size, changes = np.random.default_rng(7), 90, 14
    band, *tops = ngram_join.band_of(size, 85)
    pool = rng.integers(0, 2**63, 2_000_000).astype(np.uint64)
    cells = []
    for number, top in zip((band, band + 1), tops):
        parts = 30 * top // 185 + more
        cells.append((ngram_join.mix(pool + np.uint64(number)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32))
    of = [pool[(cells[0] == i) & (cells[1] == i)] for i in range(changes)]
    shared = np.concatenate([x[2:8] for x in of])[:size - changes // 2]
    one = np.concatenate([shared, [x[0] for x in of[::2]]])
    two = np.concatenate([shared, [x[0] for x in of[1::2]]])
    assert 100 * len(shared) >= 85 * (len(shared) + changes)
    assert len(np.intersect1d(ngram_join.signatures(np.sort(one), 85), ngram_join.signatures(np.sort(two), 85)))


def test_copies_of_a_set_do_not_hide_others():
    signature, node = np.full(14, 5), np.array([1] * 12 + [2, 3])
    pairs, frequent = ngram_join._candidates(*ngram_join._thinned(signature, node))
    assert pairs.tolist() == [[1, 2], [1, 3], [2, 3]] and not len(frequent)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    text, other = words(rng, 300), words(rng, 300)
    edited = text[:1500 - 300] + other[:300]
    rows = [(1, text, edited, other), (2, text, text, None), (3, None, "", "a")]
    df = order_minhash.fingerprints(spark.createDataFrame(rows, "id long, a string, b string, c string"), ["a", "b", "c"])
    got = {r.id: (r.near, r.far) for r in df.select(
        "id", order_minhash.likeness("a", "b").alias("near"), order_minhash.likeness("a", "c").alias("far")).collect()}
    assert got[1][0] > 0.2 > got[1][1] and got[2][0] == 1 and got[3][0] == 1
    # The same words in another order are less alike than their sets.
    halves = text[len(text) // 2:] + text[:len(text) // 2]
    same = [order_minhash.fingerprint(t) for t in (text, halves)]
    assert same[0] != same[1]


@pytest.mark.parametrize("length", [0, 3, 9, 700, 9000])
def test_fingerprints_match_a_plain_version(length):
    text = words(random.Random(length), length, vocabulary=90)[:length] + "ab" * (length // 9)
    hashes = order_minhash._kmer_hashes(text).tolist()
    seen, numbered = {}, []
    for kmer in hashes:  # every occurrence of a k-mer has its own number
        kmer >>= 24
        numbered.append((kmer + seen.get(kmer, 0) * 0xA0761D6478BD642F) % 2**64)
        seen[kmer] = seen.get(kmer, 0) + 1
    marks = order_minhash.mix(np.array(numbered, np.uint64))
    want = ""
    for factor in order_minhash.ORDERS.tolist():
        least = sorted(range(len(marks)), key=lambda i: (int(marks[i]) >> 32) * factor % 2**32)[:order_minhash.TUPLE]
        least = sorted(least * (order_minhash.TUPLE if len(marks) == 1 else 1))[:order_minhash.TUPLE]
        slot = np.zeros(1, np.uint64)
        for i in least:
            slot = order_minhash.mix(slot * np.uint64(3) + marks[i])
        want += f"{int(slot[0]) >> 48:04x}"
    assert order_minhash.fingerprint(text) == want


def test_likeness_of_short_texts_spreads_as_independent_orders_do():
    rng, found = random.Random(4), []
    for _ in range(600):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=40))
        one, two = (order_minhash.fingerprint(t) for t in (text, text[:36] + "#+#+"))
        found.append(np.mean([one[i:i + 4] == two[i:i + 4] for i in range(0, len(one), 4)]))
    mean = np.mean(found)
    assert np.std(found) < 1.2 * np.sqrt(mean * (1 - mean) / order_minhash.SLOTS)


def test_large_linked_sets_share_signatures():
    rng = np.random.default_rng(9)
    for size in rng.integers(200, 3000, 1500):
        union = rng.integers(0, 2**63, size, np.uint64)
        apart = rng.permutation(size)[:size * 15 // 100]  # as different as linked sets can be
        cut = rng.integers(0, len(apart) + 1)
        one, two = (np.delete(union, part) for part in (apart[:cut], apart[cut:]))
        assert len(np.intersect1d(ngram_join.signatures(one, 85), ngram_join.signatures(two, 85))) > 1


def test_repeated_rows_do_not_meet_as_pairs(spark):
    rng = random.Random(8)
    text = words(rng, 80, 5000)
    rows = documents(spark, [text, f"{text} end", words(rng, 80, 5000)])
    docs = rows.join(spark.range(3000).select(F.lit(1).alias("copy")))
    got = ngram_join.link_texts(docs, words=4, percent=85).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 0, 3000), (1, 0, 3000), (2, 2, 3000)]


# ---- mixing ----

def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    texts = [words(rng, rng.randrange(1, 60)) for _ in range(900)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    totals = {s: sum(r["size"] for r in rows if r.source == s) for s in set(sources)}
    weights, left, goal = {"a": 3, "b": 1, "c": 2, None: 3}, set(totals), {}
    budget = 1.5 * sum(totals.values())
    while left:  # gives full sources their cap and shares the rest anew
        share = (budget - sum(goal.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 2 * totals[s]}
        goal |= {s: 2 * totals[s] if full else share * weights[s] for s in full or left}
        left -= full or left
    for source, total in totals.items():
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {total}
        assert mine[0].target == pytest.approx(goal[source])
        assert abs(sum(r.times * r["size"] for r in mine) - goal[source]) <= 30 and max(r.times for r in mine) <= 2
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_of_any_language(spark):
    texts = ["Plain words, and more.", "这是一个没有空格的普通句子。", "a\na\na\na", "1234567890", "", None]
    got = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(mixing.quality(F.col("text"))).collect()]
    assert got == pytest.approx([1, 1, 0.25, mixing.LEAST_QUALITY, 1, 1])


# ---- archives ----

def test_archives_round_trip(spark):
    payloads = [b"one", b"", b"one", "\u00e9\r\n\r\nWARC/1.1\r\n".encode(), b"", b"x" * 100_000]
    folder = storage.new_run_dir(spark, "archive-test")
    for version, tail in ((1, ""), (2, " 200 - - 0 a.arc")):
        rows = []
        for i, payload in enumerate(payloads):
            http = f"HTTP/1.1 200 OK\r\nX-Capture-Id: {10 * version + i}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            head = f"http://a.example/a b 192.0.2.1 20250102030405 text/html{tail} {len(http + payload)}\n"
            rows.append((bytearray(head.encode() + http + payload),))
        web_archives.write_archives(spark.createDataFrame(rows, "record binary"), f"{folder}/arc/v{version}",
                                    web_archives.ARC_END, web_archives.arc_opening(version))
    arc = web_archives.read_arc(spark, f"{folder}/arc/*")
    web_archives.convert(arc, f"{folder}/warc", min_payload=1)
    got = {r.capture: r for r in web_archives.read_warc(spark, f"{folder}/warc").collect()}
    assert len(got) == 12 and {r.uri for r in got.values()} == {"http://a.example/a b"}
    for capture, row in got.items():
        payload = payloads[capture % 10]
        last = 20 + max(i for i, p in enumerate(payloads) if p == payload)
        revisit = bool(payload) and capture != last
        assert (row.record_type, row.refers_to) == (("revisit", last) if revisit else ("response", None))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload) and (revisit or bytes(row.payload) == payload)


def test_a_repeated_record_revisits_the_other(spark):
    http = b"HTTP/1.1 200 OK\r\nX-Capture-Id: 7\r\nContent-Length: 3\r\n\r\none"
    record = f"http://a.example/ 192.0.2.1 20250102030405 text/html {len(http)}\n".encode() + http
    folder = storage.new_run_dir(spark, "repeated-record-test")
    web_archives.write_archives(spark.createDataFrame([(bytearray(record),)] * 3, "record binary"), f"{folder}/arc",
                                web_archives.ARC_END, web_archives.arc_opening(1))
    web_archives.convert(web_archives.read_arc(spark, f"{folder}/arc"), f"{folder}/warc")
    got = [(r.record_type, r.capture, r.refers_to, r.payload_bytes) for r in
           web_archives.read_warc(spark, f"{folder}/warc").collect()]
    assert sorted(got, key=str) == [("response", 7, None, 3)] + [("revisit", 7, 7, 3)] * 2


def test_damaged_archives_are_read_as_far_as_they_go(spark):
    def record(number, date, payload, missing=0):
        http = f"HTTP/1.1 200 OK\r\nX-Capture-Id: {number}\r\n\r\n".encode() + payload
        return f"http://a.example/{number} 192.0.2.1 {date} text/html {len(http) + missing}\n".encode() + http

    parts = [record(1, "20250102030405", b"one"), b"no header", record(2, "soon", b"two"), record("x", "20250102030405", b"two"),
             record(4, "20250102030405", b"two", missing=50)]
    folder = storage.new_run_dir(spark, "damaged-archive-test")
    web_archives.write_archives(spark.createDataFrame([(bytearray(b"\n".join(parts)),)], "record binary"), f"{folder}/arc",
                                web_archives.ARC_END, web_archives.arc_opening(1))
    web_archives.convert(web_archives.read_arc(spark, f"{folder}/arc"), f"{folder}/warc")
    got = {r.uri[-1]: (r.capture, r.date, r.record_type, r.refers_to) for r in
           web_archives.read_warc(spark, f"{folder}/warc").collect()}
    day = "2025-01-02T03:04:05Z"
    assert got == {"1": (1, day, "response", None), "2": (2, "1970-01-01T00:00:00Z", "response", None),
                   "x": (None, day, "revisit", 2), "4": (4, day, "response", None)}
    content = web_archives.gzip.compress(b"a" * 9) + web_archives.gzip.compress(b"b" * 9)
    assert web_archives.unpacked(content) == b"a" * 9 + b"b" * 9 and web_archives.unpacked(content[:-12]).startswith(b"a" * 9)


# ---- tokens ----

def test_tokens_match_the_reference_encoder_and_decode(spark):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    rng = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "'s", "don't", "a", "Zoë", "12", "!?", "<|endoftext|>", "\u3000", "日本", "🙂", "\x00"]
    texts = [None, "", " ", "a" * 20_000] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)]
    encoded = byte_bpe.encode(documents(spark, texts), tokens)
    rows = byte_bpe.decode(encoded, tokens).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == plain.encode_ordinary(text) and bytes(row.decoded).decode() == text


# ---- toxicity ----

def test_clause_patterns():
    reader = toxicity.Reader({"grump$": 1.0})
    found = {t: [p for p, v in zip(toxicity.PATTERNS, reader.features(t)) if v] for t in (
        "What a grump.", "You are a grump!", "He is not a grump.", "She said grump, and left.", "I will hurt you.",
        "grumpy weather", "", "It may hurt.")}
    assert list(found.values()) == [["insult"], ["aimed insult"], ["negated insult"], ["reported insult"], ["threat"],
                                    [], [], []]


def test_toxicity_is_learned_and_holds_out(spark):
    # Made-up insults of a made-up language.
    rng, rows = random.Random(9), []
    for i in range(600):
        text = words(rng, 60).split()
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            text[rng.randrange(60)] = rng.choice(["zorgel", "zorgelix", "plimf"])
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.filter("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = toxicity.score(table, model).filter("doc_id % 5 = 0").collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored)
    odd = toxicity.score(documents(spark, [None, "", "x " * 50_000]), model).collect()
    assert [r.predicted for r in odd] == [0, 0, 0] and all(0 <= r["score"] <= 1 for r in odd)
    nothing = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic").limit(0))
    assert toxicity.score(table, nothing).filter("predicted = 1").isEmpty()


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert line_dedup.remove_boilerplate(none).count() == 0
    assert ngram_join.link_texts(none, 4, 85).count() == 0
    assert order_minhash.fingerprints(none, ["text"]).count() == 0
    assert none.withColumn("vector", F.array(F.lit(1).cast("long"))).transform(
        lambda d: vector_search.top_k(d, d, 3, id_col="doc_id")).count() == 0
