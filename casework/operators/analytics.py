"""Operational summaries over the pipeline's tables: backlog per queue and analyst, breach
counts per team, waiting work per team and business-age quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.relational import count_if
from casework.functions.text import clean_name
from casework.functions.times import business_days_between, is_sentinel, is_set, null_if_sentinel, today
from casework.operators.activity import step_types
from casework.operators.cases import case_flags
from casework.operators.refine import activity_day_status
from casework.sources.tables import dim


def group_backlog_summary(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per ledger route group (NULL its own group): classified cases, backlog, overdue and
    the greatest business age."""
    j = classified.join(ledger.select("case_id", "route_group"), "case_id", "left")
    return j.groupBy("route_group").agg(
        F.count(F.lit(1)).alias("cases"),
        count_if(F.col("backlog")).alias("backlog"),
        count_if(F.col("case_sla") == "OVERDUE").alias("overdue"),
        F.max("business_age").alias("max_age"),
    )


def analyst_sla_board(classified: DataFrame) -> DataFrame:
    """Per assignee (clean name; NULL its own row): classified cases per deadline bucket,
    backlog and the oldest business age."""
    return classified.groupBy(clean_name("analyst").alias("analyst_key")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("case_sla") == "OVERDUE").alias("overdue"),
        count_if(F.col("case_sla") == "DUE_TODAY").alias("due_today"),
        count_if(F.col("case_sla") == "DUE_TOMORROW").alias("due_tomorrow"),
        count_if(F.col("case_sla") == "ON_TIME").alias("on_time"),
        count_if(F.col("backlog")).alias("backlog"),
        F.max("business_age").alias("oldest"),
    )


def breach_by_team(breaches: DataFrame, cases: DataFrame) -> DataFrame:
    """Per (breach team, home flag): breaches in scope and how many of those cases are
    still open."""
    flags = cases.select("case_id", case_flags()["is_open"].alias("is_open"))
    j = breaches.join(flags, "case_id", "left")
    return j.groupBy("breach_team", "breach_home").agg(
        F.count(F.lit(1)).alias("cases"), count_if(F.col("is_open")).alias("open_cases")
    )


def team_open_activity_sla(activities, activity_types, teams, cfg: Config) -> DataFrame:
    """Per team of the step type (unknown type or team: NULL), distinct open steps by
    day-level deadline bucket and the earliest start."""
    steps = activities.filter(is_sentinel("ended_at")).groupBy("case_id", "type_id", "started_at", "agent_id").agg(
        F.max("due_at").alias("due_at")
    )
    types = dim(step_types(activity_types, teams).select("type_id", "team"))
    s = steps.join(types, "type_id", "left").withColumn(
        "_b", activity_day_status(F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), F.col("due_at"), cfg)
    )
    return s.groupBy("team").agg(
        F.count(F.lit(1)).alias("open_steps"),
        count_if(F.col("_b") == "OVERDUE").alias("overdue"),
        count_if(F.col("_b") == "DUE_TODAY").alias("due_today"),
        count_if(F.col("_b") == "DUE_TOMORROW").alias("due_tomorrow"),
        count_if(F.col("_b") == "ON_TIME").alias("on_time"),
        F.min("started_at").alias("oldest_start"),
    )


def business_age_quantiles(cases: DataFrame, processes: DataFrame, cfg: Config, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of business age of open cases per header
    process, with the exact count. The percentile sketch keeps memory per group bounded."""
    aged = cases.filter(case_flags()["is_open"]).select(
        "process_id", business_days_between(F.to_date("started_at"), today(cfg), cfg).alias("business_age")
    )
    agg = aged.groupBy("process_id").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.percentile_approx("business_age", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.join(dim(processes.select("process_id", "process")), "process_id", "left").select(
        "process_id", "process", "n_open",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
    )


def deadline_compliance(cases: DataFrame, processes: DataFrame, cfg: Config) -> DataFrame:
    """Per process and month of closing, how many finished cases met their deadline and how many
    business days they took. Cancelled cases don't count as finished."""
    start, end = F.to_date("started_at"), F.to_date("ended_at")
    due = F.to_date(null_if_sentinel("deadline_at"))
    finished = cases.filter(is_set("ended_at") & is_sentinel("cancelled_at"))
    counts = finished.groupBy("process_id", F.date_format("ended_at", "MM-yyyy").alias("month")).agg(
        F.count("*").alias("finished"), count_if(due.isNull()).alias("no_deadline"), count_if(end > due).alias("late"),
        count_if(end <= due).alias("on_time"), F.avg(business_days_between(start, end, cfg)).alias("mean_business_days"))
    return counts.join(dim(processes.select("process_id", "process")), "process_id", "left").select(
        "process_id", "month", "process", "finished", "no_deadline", "late", "on_time",
        F.try_divide("on_time", F.col("on_time") + F.col("late")).alias("on_time_share"), "mean_business_days")


def team_dwell_time(cases: DataFrame, activities: DataFrame, types: DataFrame, teams: DataFrame,
                    processes: DataFrame) -> DataFrame:
    """Per process and team, how long closed steps took and their share of the process's time.

    The 90th percentile is exact: minutes repeat often, so they are counted first and the ranks run
    over the counts.
    """
    steps = activities.filter(is_set("ended_at") & ~is_sentinel("started_at")).distinct()
    minutes = F.greatest(F.timestamp_diff("MINUTE", F.col("started_at"), F.col("ended_at")), F.lit(0))
    named = dim(types.select("type_id", "team_id").join(dim(teams), "team_id", "left").select("type_id", "team"))
    rows = steps.join(named, "type_id", "left").join(cases.select("case_id", "process_id"), "case_id", "left").select(
        F.struct("process_id", "team").alias("key"), "case_id", minutes.alias("minutes"))
    totals = rows.groupBy("key").agg(F.count("*").alias("steps"), F.count_distinct("case_id").alias("cases"),
                                     F.sum("minutes").alias("total_minutes"), F.avg("minutes").alias("mean_minutes"))
    upto = Window.partitionBy("key").orderBy("minutes")
    ranks = rows.groupBy("key", "minutes").count().withColumn("rank", F.sum("count").over(upto))
    p90 = ranks.join(totals.select("key", "steps"), "key").filter(10 * F.col("rank") >= 9 * F.col("steps")).groupBy(
        "key").agg(F.min("minutes").alias("p90_minutes"))
    of_process = F.sum("total_minutes").over(Window.partitionBy("key.process_id"))
    return totals.join(p90, "key").select("key.*", "steps", "cases", "total_minutes", "mean_minutes", "p90_minutes",
                                          F.try_divide("total_minutes", of_process).alias("share")).join(
        dim(processes.select("process_id", "process")), "process_id", "left").select(
        "process_id", "team", "process", "steps", "cases", "total_minutes", "mean_minutes", "p90_minutes", "share")


LEDGER_FACTS = ("analyst", "route_group", "phase", "origin", "reason", "risk")


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cases that a run gave a new owner or other ledger facts, with the values before and after.
    An owner's spelling alone is an update, not a move."""
    before = old.select("case_id", F.struct(*LEDGER_FACTS).alias("old"))
    pairs = new.select("case_id", F.struct(*LEDGER_FACTS).alias("new")).join(before, "case_id", "left").filter(
        ~F.col("old").eqNullSafe(F.col("new")))
    moved = ~clean_name("old.analyst").eqNullSafe(clean_name("new.analyst"))
    return pairs.select(
        "case_id", F.when(F.col("old").isNull(), "ASSIGNED").when(moved, "MOVED").otherwise("UPDATED").alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("analyst", "phase", "risk") for side in ("old", "new")],
        "new.origin", "new.reason")
