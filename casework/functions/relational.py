"""Relational building blocks shared by the jobs: top row per key, parallel numbering inside
large groups, round-robin dealing and keyed merges of a state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.sources import storage


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                payload: Sequence[str], lowest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or lowest) ``order`` tuple.

    Written as a grouped max/min over a struct so that each task pre-reduces its rows before
    the shuffle, instead of sorting every row of a key in one window. In struct comparison a
    NULL field is the smallest value.
    """
    s = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                 *[F.col(p).alias(p) for p in payload])
    agg = F.min(s) if lowest else F.max(s)
    return df.groupBy(*keys).agg(agg.alias("_top")).select(
        *keys, *[F.col(f"_top.{p}").alias(p) for p in payload]
    )


def micros(c: Column) -> Column:
    """A timestamp (with or without zone) as microseconds, usable in negated sort keys."""
    return F.unix_micros(c.cast("timestamp"))


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (), name: str = "k",
                kind: str = "int") -> DataFrame:
    """1-based position of each row by ``order``, within its ``group`` if one is named, as a number
    of type ``kind``.

    A plain window would send a whole queue to one task. Spark instead cuts the rows into ranges
    of about equal size by sampling them and sorts each range; a row's place in its sorted range and
    the sizes of the ranges before give its position. So rows are shuffled once, and only counts are
    shuffled after that. The ranges are written once, since a second sample could cut elsewhere.
    ``group`` columns must not be NULL, and ``order`` must be unique within a group.
    """
    # Of an increasing id, the upper bits name the task and the lower 33 count its rows.
    row = F.monotonically_increasing_id()
    placed = storage.write_snapshot(
        df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("_row", row).withColumn(
            "_range", F.shiftright("_row", 33)),
        storage.new_run_dir(df.sparkSession, "numbered"))
    ranges = placed.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return placed.join(offsets, [*group, "_range"]).withColumn(
        name, (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast(kind)).drop(
        "_range", "_row", "_first", "_before")


def slot_of(k: Column, n: Column) -> Column:
    """Position dealt to the k-th item over n slots, cycling: (k - 1) mod n + 1; NULL for n = 0."""
    return F.when(n > 0, F.pmod(k - 1, n) + 1)


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Raises when ``key`` repeats in a merge source."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {key}={dup[0][key]} appears more than once")


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert-only merge: rows of ``source`` whose key is absent from ``target`` are added;
    existing rows win."""
    new = source.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def update_matched(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Update-only merge: for target rows whose key is in ``source``, ``columns`` take the
    source's values (NULL included); no row is added or removed."""
    src = source.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = target.join(src, key, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
