"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written as Parquet and read
again as the next stage's documents. Stages pass on the columns of ``DOCUMENT`` and drop others.
Empty and NULL texts stay until the mix, which samples them like any other text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm import byte_bpe, jobs, line_dedup, mixing, ngram_join, toxicity
from casework.sources import storage

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    labels = jobs.table(spark, data_dir, "labels").filter(~jobs.held_out())
    return toxicity.score(docs, toxicity.fit(docs, labels)).filter("predicted = 0").select(*DOCUMENT)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that many sources repeat out of the texts; every document stays."""
    return line_dedup.remove_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*DOCUMENT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 percent of its five-word shingles.

    Rows with one id count as one document; rows without an id can't be told apart and stay.
    """
    linked = ngram_join.link_texts(docs, words=5, percent=80)
    firsts = linked.filter("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").select(*DOCUMENT)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and samples documents until each source reaches its share of the mix."""
    mixed = mixing.mix_sources(docs).filter("times > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(*DOCUMENT)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    return byte_bpe.encode(docs, tokens).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir`` and returns the token ids."""
    folder = storage.new_run_dir(spark, "corpus-pipeline")
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = storage.write_snapshot(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
