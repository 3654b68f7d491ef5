"""The corpus pipeline stage by stage, on small made-up documents with NULLs, copies and clashing columns."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from casework.llm import byte_bpe, jobs, line_dedup, mixing, ngram_join
from casework.sources import storage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, key int, edge int, last int, epochs int"
NOTICE = "All rights of this made-up site are reserved."


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def row(doc_id, text, source):
    return doc_id, text, "en", source, len(text or ""), 1, 2, 3, 4, 5


def made_up_documents():
    """Ids below 100 are toxic by a made-up insult, 100 to 399 clean, 400 to 429 near copies of one text."""
    rng = random.Random(4)
    rows = [row(i, f"{prose(rng, 30)} you zorgel {prose(rng, 5)}, zorgel.", f"s{i % 4}") for i in range(100)]
    rows += [row(i, f"{prose(rng, 40)}\n{NOTICE}", f"s{i % 4}") for i in range(100, 400)]
    base = prose(rng, 200)
    rows += [row(i, f"{base} end{i}", f"s{i % 4}") for i in range(400, 430)]
    return rows + [row(500, None, None), row(501, "", "s1"), row(None, "a text without an id", "s1"), rows[150]]


def test_each_stage_does_its_work(spark, tmp_path):
    spark.createDataFrame(made_up_documents(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 100)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs, after = jobs.table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = storage.write_snapshot(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        after[name] = docs.collect()
        assert name == "encoding" or docs.columns == corpus_pipeline.DOCUMENT
    clean = sorted([*range(100, 430), 150, 500, 501])
    for name in ("toxicity", "line_dedup"):
        assert sorted(r.doc_id for r in after[name] if r.doc_id is not None) == sorted(clean) and len(after[name]) == 334
    assert {r.doc_id for r in after["line_dedup"] if NOTICE in (r.text or "")} == {100}
    assert {r.doc_id for r in after["near_duplicates"]} == {*range(100, 401), 500, 501, None}
    texts = {r.doc_id: r.text or "" for r in after["near_duplicates"]}
    assert {r.doc_id for r in after["mixing"]} <= set(texts) and len(after["mixing"]) > 334
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    assert len(after["encoding"]) == len(after["mixing"])
    assert all(b"".join(tokens[i] for i in r.token_ids).decode() == texts[r.doc_id] for r in after["encoding"])


def test_columns_named_like_inner_ones(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    assert line_dedup.remove_boilerplate(docs).columns == [*docs.columns, "removed_lines"]
    mixed = mixing.mix_sources(docs)
    assert mixed.select("id", "edge", "last", "epochs").distinct().collect() == [(1, 3, 4, 5)]
    assert mixed.count() == docs.count()


def test_rows_without_id_still_link(spark):
    text = prose(random.Random(5), 100)
    rows = [(None, text), (7, text), (3, text + " more"), (None, "alone here"), (9, None)]
    got = {(r.doc_id, r.component_id) for r in ngram_join.link_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == {(None, 3), (7, 3), (3, 3), (None, None), (9, 9)}


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
