"""Corpus jobs over a data folder: each is a function of ``(spark, data_dir)``.

They apply the operators of this package to the whole ``documents``, ``pages`` and
``embeddings`` tables and derive short digests of the results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import (
    byte_bpe, importance, line_dedup, main_text, mixing, ngram_join, quality, toxicity, url_rules, vector_search)
from casework.llm.url_rules import ALLOW, BLOCK, UrlRule

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Vectors whose id is divisible by this are queries.
QUERY_STEP = 50
NEAREST = 5
#: Folds of the labelled documents, and the one that no model may learn from.
TOXICITY_FOLDS, QUALITY_FOLDS = (5, 0), (3, 1)
#: Components are scaled by this and rounded down before scoring.
VECTOR_SCALE = 256.0
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, by inner product of scaled
    integer components. Vectors that are NULL or hold a NULL, NaN or infinite component take
    no part."""
    finite = ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    vectors = table(spark, data_dir, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)).alias("vector"))
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEAREST)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes.

    ``tokenizer_dir`` holds the rank file; by default the environment variable TOKENIZER_DIR
    names it.
    """
    tokens = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), tokens)
    return byte_bpe.decode(encoded, tokens).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources repeat."""
    return line_dedup.remove_boilerplate(table(spark, data_dir, "documents")).select(
        "doc_id", "source", "text", F.length("text").cast("long").alias("n_chars"), "removed_lines")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent alike."""
    return ngram_join.link_texts(table(spark, data_dir, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def held_out(folds: tuple[int, int] = TOXICITY_FOLDS, id_col: str = "doc_id") -> Column:
    """Rows whose labels no model may learn from: one fold, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds[0] == folds[1]


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out labels."""
    docs, unseen = table(spark, data_dir, "documents").select("doc_id", "text"), held_out(QUALITY_FOLDS)
    model = quality.fit(docs, table(spark, data_dir, "labels").filter(~unseen))
    return quality.score(docs, model).select("doc_id", unseen.alias("held_out"), "score", "predicted")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the rank of the five percent drawn."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weighed = importance.weigh(docs, table(spark, data_dir, "benchmark")).drop("text")
    return importance.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
