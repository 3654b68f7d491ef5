"""Staff roster: newest load, status per analyst and group, and name matching with agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.text import clean_name, fold_name
from casework.sources.tables import dim, latest_snapshot


def latest_roster(roster: DataFrame) -> DataFrame:
    """Rows of the newest whole roster load, unchanged (repeats and NULLs included).

    An analyst present only in older loads is off the roster.
    """
    return latest_snapshot(roster, "loaded_at")


def roster_status(roster_now: DataFrame) -> DataFrame:
    """One status per (folded analyst, clean group) of the newest load: handover
    ('REASSIGN') beats 'ACTIVE', which beats the rest (smallest remaining status)."""
    r = roster_now.filter(F.col("analyst").isNotNull() & F.col("route_group").isNotNull())
    agg = r.groupBy(fold_name("analyst").alias("analyst_key"), clean_name("route_group").alias("group_key")).agg(
        F.max(F.col("status") == "REASSIGN").alias("_h"),
        F.max(F.col("status") == "ACTIVE").alias("_a"),
        F.min("status").alias("_m"),
    )
    status = F.when(F.col("_h"), "REASSIGN").when(F.col("_a"), "ACTIVE").otherwise(F.col("_m"))
    return agg.select("analyst_key", "group_key", status.alias("status"))


def agent_roster_match(agents: DataFrame, roster_now: DataFrame) -> DataFrame:
    """For every named agent, whether a newest-roster analyst matches it exactly, after
    cleaning (upper-case, trim) and after folding accents. Exact implies clean implies folded."""
    names = roster_now.filter(F.col("analyst").isNotNull()).select("analyst").distinct()
    exact = names.select(F.col("analyst").alias("agent"), F.lit(True).alias("exact"))
    clean = names.select(clean_name("analyst").alias("_ck")).distinct().withColumn("clean", F.lit(True))
    folded = names.select(fold_name("analyst").alias("_fk")).distinct().withColumn("folded", F.lit(True))
    a = agents.filter(F.col("agent").isNotNull()).select(
        "agent_id", "agent", clean_name("agent").alias("_ck"), fold_name("agent").alias("_fk")
    )
    j = a.join(dim(exact), "agent", "left").join(dim(clean), "_ck", "left").join(dim(folded), "_fk", "left")
    return j.select(
        "agent_id", "agent",
        F.coalesce("exact", F.lit(False)).alias("exact"),
        F.coalesce("clean", F.lit(False)).alias("clean"),
        F.coalesce("folded", F.lit(False)).alias("folded"),
    )


def active_slots(roster_now: DataFrame) -> DataFrame:
    """Dealing slots: distinct (folded group, clean analyst) with status exactly 'ACTIVE',
    with the smallest roster spelling of the analyst in that group."""
    r = roster_now.filter(
        (F.col("status") == "ACTIVE") & F.col("analyst").isNotNull() & F.col("route_group").isNotNull()
    )
    return r.groupBy(fold_name("route_group").alias("group_key"), clean_name("analyst").alias("analyst_key")).agg(
        F.min("analyst").alias("spelling")
    )
