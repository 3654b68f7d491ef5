"""Removal of boilerplate lines, judged by how many sites carry a line.

A HyperLogLog sketch of the sites is kept per line and merged by aggregation, so a line held by
a third of all documents costs one small row per task. Lines whose estimate is close to the
threshold are counted exactly. The first occurrence of a boilerplate line stays, so nothing that
is said somewhere disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.sources import storage

#: Lines on at least so many sites are boilerplate.
MIN_SITES = 3
#: Lines with fewer words and fewer characters are short. They meet by chance, so they are
#: boilerplate only on ``SHORT_FACTOR`` times as many sites. Scripts without spaces have long
#: lines of one word.
MIN_WORDS = 3
MIN_CHARS = 10
SHORT_FACTOR = 2
#: Estimates within this share of the threshold are replaced by exact counts.
NEAR = 0.1
#: Two hashes name a line.
LINE = ["line", "check"]
ROW = ["id", "key"]


def _plain(line: Column) -> Column:
    """A line as it is compared: lower case, white space as single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def boilerplate_lines(lines: DataFrame, min_sites: int, folder: str) -> DataFrame:
    """Lines (by ``LINE``) on at least ``min_sites`` sites, ``SHORT_FACTOR`` times as many if they
    are ``short``, with their first occurrence."""
    least = F.when(F.col("short"), min_sites * SHORT_FACTOR).otherwise(min_sites)
    spread = storage.write_snapshot(
        lines.groupBy(*LINE, "short").agg(F.hll_sketch_agg("site").alias("sites"), F.min(F.struct(*ROW, "at")).alias("first"))
        .select(*LINE, "first", F.hll_sketch_estimate("sites").alias("sites"), least.alias("least"))
        .filter(F.col("sites") >= F.col("least") * (1 - NEAR)), f"{folder}/spread")
    near = F.abs(F.col("sites") - F.col("least")) <= NEAR * F.col("least")
    exact = lines.join(spread.filter(near), LINE, "left_semi").select(*LINE, "short", "site").distinct().groupBy(
        *LINE, "short").agg(F.count("*").alias("exact")).filter(F.col("exact") >= least).select(*LINE)
    return spread.filter(~near).select(*LINE, "first").union(
        spread.join(exact, LINE).select(*LINE, "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS,
                       id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, and ``removed_lines``, their number.

    A line is boilerplate when at least ``min_sites`` distinct sites carry it (a NULL site counts
    as one), or ``SHORT_FACTOR`` times as many if it has neither ``min_words`` words nor
    ``min_chars`` characters; it stays only where it first occurs, by id and place. Empty lines stay.
    Rows are never dropped: a text that loses every line becomes empty, NULL stays NULL, and
    equal rows are treated alike. A row with a NULL id keeps its lines. An input column named ``removed_lines`` is replaced.
    """
    spark = docs.sparkSession
    folder = storage.new_run_dir(spark, "line-dedup")
    key = F.xxhash64(text_col)
    split = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.xxhash64(site_col).alias("site"),
                        F.posexplode(F.split(text_col, "\n")).alias("at", "raw")).withColumn("raw", _plain(F.col("raw")))
    lines = storage.write_snapshot(
        split.filter("raw != ''").select(
            *ROW, "site", "at", F.xxhash64("raw").alias("line"), F.hash("raw").alias("check"),
            ((F.size(F.split("raw", " ")) < min_words) & (F.length("raw") < min_chars)).alias("short")), f"{folder}/lines")
    boilerplate = storage.write_snapshot(boilerplate_lines(lines, min_sites, folder), f"{folder}/boilerplate")
    repeated = lines.join(boilerplate, LINE).filter(F.struct(*ROW, "at") != F.col("first"))
    removed = storage.write_snapshot(
        repeated.groupBy(F.col("id").alias("_id"), F.col("key").alias("_text")).agg(F.collect_set("at").alias("_removed")),
        f"{folder}/removed")
    kept = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("_removed", at))
    marked = docs.withColumn("_key", key).join(
        removed, (F.col(id_col) == F.col("_id")) & (F.col("_key") == F.col("_text")), "left")
    return marked.withColumns({
        text_col: F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
        "removed_lines": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
    }).select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
