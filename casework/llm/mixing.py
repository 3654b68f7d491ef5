"""Mixing sources to target weights under a word budget.

Each source gets a share of the budget by weight, at most ``cap`` times its own size. A target
above the source's size takes every document once per complete epoch; the rest of the target is
an Efraimidis-Spirakis sample: documents get exponential keys scaled by their quality weight and
are taken in key order until their words add up to what is left.

Keys are cut into fixed ranges, so the running sum over a source of any size is a sum over range
totals plus one range that is sorted in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.sources import storage

#: Key ranges of a source.
RANGES = 4096
#: Characters that prose of any language uses little.
SYMBOLS = "0123456789#$%&*+/<=>@[\\]^_`{|}~"
#: Quality weight of a text of symbols alone.
LEAST_QUALITY = 0.1


@dataclass(frozen=True)
class Mix:
    """Budget as a multiple of all words, weights of the sources in name order (repeating, NULL
    last), the most often a document is taken, and the seed of the sample."""

    budget: float = 1.5
    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    cap: float = 2.0
    seed: int = 17


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Sampling weight of a text, from ``LEAST_QUALITY`` to 1: the share of its characters that are no
    digits or symbols, times the share of its lines that are no repeats. NULL and empty texts weigh 1."""
    lines = F.split(text, "\n")
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    share = plain * F.size(F.array_distinct(lines)) / F.size(lines)
    return F.when(F.length(text) > 0, F.greatest(share, F.lit(LEAST_QUALITY))).otherwise(1.0)


def _sized(docs: DataFrame, mix: Mix, id_col: str, text_col: str) -> DataFrame:
    """Adds ``size``, the sampling key ``_key`` and its range ``_range``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(mix.seed)), 11) + 0.5) / F.lit(2.0**53)
    return docs.withColumn("size", word_count(F.col(text_col))).withColumn("_key", -F.log(uniform) / quality(F.col(text_col))).withColumn(
        "_range", F.floor((1 - F.exp(-LEAST_QUALITY * F.col("_key"))) * RANGES))


def targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Per source (``_source``, ``source_size``): its target in words.

    Sources that their cap holds below their share leave the excess to the others by weight. With
    sources sorted by cap per weight, one running sum finds which ones that are.
    """
    place = F.row_number().over(Window.orderBy(F.col("_source.name").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    everything = Window.partitionBy()
    level = Window.orderBy("_ratio", F.col("_source.name").asc_nulls_last())
    before, onward = (level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing))
    budget = mix.budget * F.sum("source_size").over(everything)
    return (
        sizes.withColumn("_weight", F.element_at(weights, (F.pmod(place - 1, F.lit(len(mix.weights))) + 1).cast("int")))
        .withColumn("_cap", mix.cap * F.col("source_size")).withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", budget)
        .withColumn("_share", (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onward))
        .withColumn("_full", F.col("_share") >= F.col("_ratio"))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0)))
        .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything))
        .select("_source", "source_size", F.when(F.col("_full"), F.col("_cap")).otherwise(
            F.col("_left") * F.col("_weight") / F.col("_open")).alias("target"))
    )


def mix_sources(docs: DataFrame, mix: Mix = Mix(), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``times``, how often the mix
    takes the document: complete epochs first, then the sample.

    The same input and seed give the same mix. A NULL source is a source, NULL and empty texts
    have size 0, equal rows are taken alike, and input columns with one of these names are
    replaced.
    """
    spark = docs.sparkSession
    folder = storage.new_run_dir(spark, "mixing")
    added = ["size", "source_size", "target", "times"]
    keep = [c for c in docs.columns if c not in added]
    # As a struct, a NULL source joins like any other.
    sized = _sized(docs.select(*keep), mix, id_col, text_col).withColumn("_source", F.struct(F.col(source_col).alias("name")))
    keys = storage.write_snapshot(
        sized.select(F.col(id_col).alias("id"), "_source", "size", "_key", "_range"), f"{folder}/keys")
    ranges = storage.write_snapshot(keys.groupBy("_source", "_range").agg(F.sum("size").alias("words")), f"{folder}/ranges")
    goals = targets(ranges.groupBy("_source").agg(F.sum("words").alias("source_size")), mix).withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    goals = storage.write_snapshot(goals, f"{folder}/goals")

    # The range in which a source's running sum reaches the rest of its target.
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    edge = sums.join(goals, "_source").filter(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))).select(
        "_source", "rest", "before", F.col("_range").alias("edge"))
    edge = storage.write_snapshot(edge, f"{folder}/edges")
    inside = keys.join(edge, "_source").filter("_range = edge")
    running = F.sum("size").over(Window.partitionBy("_source").orderBy("_key", "id").rowsBetween(Window.unboundedPreceding, 0))
    # The document at the edge is taken when that brings the sum nearer to the target.
    taken = inside.withColumn("middle", F.col("before") + running - F.col("size") / 2).filter("middle <= rest")
    last = taken.groupBy("_source").agg(F.max(F.struct("_key", "id")).alias("last"))
    plan = goals.join(edge.select("_source", "edge"), "_source", "left").join(last, "_source", "left")
    plan = storage.write_snapshot(plan.select(
        "_source", "source_size", "target", *[F.col(c).alias(f"_{c}") for c in ("epochs", "edge", "last")]), f"{folder}/plan")

    sampled = F.coalesce((F.col("_range") < F.col("_edge")) | (F.struct(F.col("_key"), F.col(id_col).alias("id")) <= F.col("_last")),
                         F.col("_range") < F.col("_edge"), F.lit(False))
    return sized.join(plan, "_source").withColumn(
        "times", F.col("_epochs") + sampled.cast("long")).select(*keep, *added)
