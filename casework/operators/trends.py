"""How the case load develops: the daily queue per process, moves between teams and words that
complaints begin to use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.relational import count_if
from casework.functions.text import plain_text
from casework.functions.times import business_days_between, is_sentinel, is_set, null_if_sentinel, today
from casework.sources.tables import dim

#: Complaints of so many days before the clock are recent.
RECENT_DAYS = 28
#: Words reported per process.
TERMS = 20


def _spans(cases: DataFrame) -> DataFrame:
    """Start, closing and deadline date of every case whose state is known. The closing date is the
    earlier of end and cancellation but never before the start, and NULL while the case is open."""
    start = F.to_date("started_at")
    closed = F.least(*[F.to_date(null_if_sentinel(c)) for c in ("ended_at", "cancelled_at")])
    still_open = is_sentinel("ended_at") & is_sentinel("cancelled_at")
    return cases.filter(~is_sentinel("started_at") & (closed.isNotNull() | still_open)).select(
        "process_id", start.alias("start"), F.when(closed.isNotNull(), F.greatest(closed, start)).alias("close"),
        F.to_date("deadline_at").alias("due"))


def backlog_trend(cases: DataFrame, processes: DataFrame, cfg: Config) -> DataFrame:
    """Per day and header process: cases opened and closed, and how many are open at the end of the
    day, are in backlog and are overdue.

    Every case gives a few changes, such as one more overdue case from some day on and one less from
    its closing on. They are summed per day, and running sums over the days give the counts, so the
    work follows the number of cases and not how long they stay open. Cases without a known state
    are left out, and a deadline on the sentinel date has passed.
    """
    spans = _spans(cases)
    first = spans.agg(F.min("start")).scalar()
    days = cases.sparkSession.range(1).select(first.alias("first")).filter(F.col("first") <= today(cfg)).select(
        "first", F.explode(F.sequence("first", today(cfg))).alias("day")).select(
        "day", business_days_between("first", "day", cfg).alias("index"))
    # A start date's cases are in backlog from the first day that lies enough business days later.
    reached = days.groupBy("index").agg(F.min("day").alias("late"))
    late = days.select(F.col("day").alias("start"), (F.col("index") + cfg.backlog_after_days + 1).alias("index")).join(
        dim(reached), "index").select("start", "late")

    names = ("opened", "closed", "backlog", "overdue")

    def change(day: Column, name: str, by: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by if n == name else 0).alias(n) for n in names])

    def while_open(since: Column, name: str) -> list[Column]:
        counted = F.coalesce(F.col("close") > since, since.isNotNull())
        return [F.when(counted, change(since, name, 1)), F.when(counted, change(F.col("close"), name, -1))]

    changes = spans.join(dim(late), "start", "left").select("process_id", F.explode(F.array(
        change(F.col("start"), "opened", 1), change(F.col("close"), "closed", 1), *while_open(F.col("late"), "backlog"),
        *while_open(F.greatest(F.date_add("due", 1), F.when(F.col("due").isNotNull(), F.col("start"))), "overdue"))).alias("change"))
    daily = changes.filter("change.day IS NOT NULL").groupBy("process_id", "change.day").agg(
        *[F.sum(f"change.{n}").alias(n) for n in names])
    every = spans.select("process_id").distinct().select("process_id", first.alias("first")).filter(
        F.col("first") <= today(cfg)).select("process_id", F.explode(F.sequence("first", today(cfg))).alias("day"))
    so_far = Window.partitionBy("process_id").orderBy("day")
    filled = every.join(daily, ["process_id", "day"], "left").fillna(0, names)
    return filled.join(dim(processes.select("process_id", "process")), "process_id", "left").select(
        "day", "process_id", "process", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_cases"),
        F.sum("backlog").over(so_far).alias("backlog"), F.sum("overdue").over(so_far).alias("overdue"))


def step_handovers(cases: DataFrame, activities: DataFrame, types: DataFrame, teams: DataFrame, processes: DataFrame) -> DataFrame:
    """Per process and pair of teams, how often a case's closed step was followed by one of the other
    team (or the same), by the same agent, and after how many minutes of waiting.

    Copies of a step count once. Their notes are compared by hash, so no long text is shuffled.
    """
    steps = activities.filter(is_set("ended_at") & ~is_sentinel("started_at")).withColumn(
        "closing_note", F.xxhash64("closing_note", F.isnull("closing_note"))).distinct()
    named = dim(types.select("type_id", "team_id").join(dim(teams), "team_id", "left").select("type_id", "team"))
    order = Window.partitionBy("case_id").orderBy("started_at", "ended_at", "type_id", F.col("agent_id").asc_nulls_first())
    step = F.struct("team", "agent_id", "ended_at")
    wait = F.greatest(F.timestamp_diff("MINUTE", F.col("before.ended_at"), F.col("started_at")), F.lit(0))
    moves = steps.join(named, "type_id", "left").withColumn("before", F.lag(step).over(order)).filter("before IS NOT NULL").select(
        "case_id", F.col("before.team").alias("from_team"), F.col("team").alias("to_team"),
        F.col("before.agent_id").eqNullSafe(F.col("agent_id")) & F.col("agent_id").isNotNull(), wait).toDF(
        "case_id", "from_team", "to_team", "same", "wait")
    per_case = moves.groupBy("case_id", "from_team", "to_team").agg(
        F.count("*").alias("moves"), count_if(F.col("same")).alias("same_agent"), F.sum("wait").alias("wait"))
    totals = per_case.join(cases.select("case_id", "process_id"), "case_id", "left").groupBy("process_id", "from_team", "to_team").agg(
        F.sum("moves").alias("moves"), F.count("*").alias("cases"), F.sum("same_agent").alias("same_agent"),
        F.sum("wait").alias("total_wait_minutes"))
    return totals.join(dim(processes.select("process_id", "process")), "process_id", "left").select(
        "process_id", "from_team", "to_team", "process", "moves", "cases", "same_agent", "total_wait_minutes",
        (F.col("total_wait_minutes") / F.col("moves")).alias("mean_wait_minutes"))


def emerging_complaint_terms(cases: DataFrame, cfg: Config) -> DataFrame:
    """Per header process, the words that complaints of the last four weeks use more often than
    earlier ones, by the difference of the shares in units of its standard error."""
    recent = F.to_date("started_at") >= F.date_sub(today(cfg), RECENT_DAYS)
    words = F.filter(F.split(F.lower(plain_text(F.col("text"))), " "), lambda w: (w != "") & ~w.rlike("[0-9]"))
    dated = cases.filter(~is_sentinel("started_at")).select("process_id", recent.alias("recent"), "text")
    totals = dated.groupBy("process_id").agg(count_if(F.col("recent")).alias("n"), count_if(~F.col("recent")).alias("m"))
    found = dated.select("process_id", "recent", F.explode(F.array_distinct(words)).alias("word")).groupBy("process_id", "word").agg(
        count_if(F.col("recent")).alias("recent_cases"), count_if(~F.col("recent")).alias("earlier_cases"))
    a, b, n, m = map(F.col, ("recent_cases", "earlier_cases", "n", "m"))
    share = (a + b) / (n + m)
    score = F.round((a / n - b / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m)), 6)
    scored = found.join(dim(totals.filter((n > 0) & (m > 0))), "process_id").filter(a + b < n + m).withColumn("score", score)
    best = Window.partitionBy("process_id").orderBy(F.desc("score"), "word")
    return scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= TERMS).select(
        "process_id", "rank", "word", "recent_cases", "earlier_cases", "score")
