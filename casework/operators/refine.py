"""Refine stage: the worklist of open, assigned cases and the phase revision written back
to the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.text import clean_name, not_blank, parse_money, strip_markup
from casework.functions.times import (
    day_status_open,
    is_business_day,
    is_sentinel,
    is_set,
    null_if_sentinel,
    run_time,
    today,
)
from casework.operators.activity import home_types, worklist_activity
from casework.operators.cases import open_case_ids
from casework.sources.tables import dim


def specialist_spelling(roster_now: DataFrame, cfg: Config) -> Column:
    """The specialist's newest-roster spelling when 'ACTIVE' in a regulator group, else NULL
    (a scalar subquery over the roster)."""
    return roster_now.filter(
        (clean_name("analyst") == clean_name(F.lit(cfg.specialist)))
        & (F.col("status") == "ACTIVE")
        & F.upper(F.col("route_group")).contains(cfg.specialist_group_marker)
    ).agg(F.min("analyst")).scalar()


def asks_transfer(text: Column, cfg: Config) -> Column:
    """The case text mentions a transfer (keywords, ignoring case); NULL text never does."""
    low = F.lower(text)
    out = None
    for kw in cfg.specialist_keywords:
        cond = low.contains(kw.lower())
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))


def regulator_cases(activities, activity_types, processes, cfg: Config) -> DataFrame:
    """Ids of cases with an activity of a regulator ('NIP') process."""
    types = activity_types.join(processes, "process_id").filter(
        F.upper(F.col("process")).contains(cfg.specialist_group_marker)
    ).select("type_id")
    return activities.select("case_id", "type_id").join(dim(types), "type_id").select("case_id").distinct()


def specialist_override(cases, activities, activity_types, processes, roster_now, cfg: Config) -> DataFrame:
    """Cases that must go to the regulator specialist: their text mentions a transfer
    (case-insensitive keywords), one of their activities belongs to a regulator ('NIP')
    process, and the specialist is 'ACTIVE' in a regulator group of the newest roster.
    Open or not, every qualifying case is listed with the specialist's roster spelling."""
    c = cases.filter(asks_transfer(F.col("text"), cfg)).select("case_id").join(
        regulator_cases(activities, activity_types, processes, cfg), "case_id", "left_semi"
    )
    return c.select("case_id", specialist_spelling(roster_now, cfg).alias("analyst"),
                    F.lit(cfg.specialist_note).alias("note")).filter(F.col("analyst").isNotNull())


def closed_home_work(activities, activity_types, teams, agents, cfg: Config) -> DataFrame:
    """Distinct (case, clean agent name) of closed, non-opening home-team activities."""
    types = dim(home_types(activity_types, teams, None, cfg).select("type_id"))
    done = activities.filter(
        is_set("ended_at") & F.col("description").isNotNull() & (F.col("description") != cfg.opening_step)
    ).join(types, "type_id").join(dim(agents.select("agent_id", clean_name("agent").alias("_k"))), "agent_id")
    return done.select("case_id", "_k").distinct()


def assignee_history_flag(ledger, activities, activity_types, teams, agents, cfg: Config) -> DataFrame:
    """Per ledger case, whether its assignee (clean name) closed a non-opening home-team
    activity of the case."""
    mine = closed_home_work(activities, activity_types, teams, agents, cfg).withColumn("has_history", F.lit(True))
    return ledger.select("case_id", clean_name("analyst").alias("_k")).join(mine, ["case_id", "_k"], "left").select(
        "case_id", F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history")
    )


def revised_phase(override_applies: Column, ledger_phase: Column, has_history: Column,
                  agent: Column, analyst: Column, note: Column) -> tuple[Column, Column, Column]:
    """Phase revision rule; returns (old_phase, phase, revision_note).

    First match: the specialist override gives 'NEW'; 'REASSIGNED' stays; history of the
    assignee on the case, or the current agent being the assignee, gives 'RETURN'; else
    the ledger phase ('NEW' when NULL). The note is the override note, or 'old -> new' when
    the phase changed and there is an assignee.
    """
    old = F.coalesce(ledger_phase, F.lit("NEW"))
    same_person = clean_name(F.coalesce(agent, F.lit(""))) == clean_name(F.coalesce(analyst, F.lit("")))
    phase = (
        F.when(override_applies, "NEW")
        .when(ledger_phase == "REASSIGNED", "REASSIGNED")
        .when(has_history | same_person, "RETURN")
        .otherwise(old)
    )
    revision = (
        F.when(override_applies, note)
        .when(analyst.isNotNull() & (phase != old), F.concat(old, F.lit(" -> "), phase))
    )
    return old, phase, revision


def party_details(cases: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer name and plan of each case by its raw customer key (exact match), and its
    'key - name' label."""
    cust = customers.select(
        F.col("customer_key").alias("_ck"), F.col("name").alias("_name"), F.col("plan").alias("_plan"),
        F.lit(True).alias("_hit"),
    )
    j = cases.select("case_id", "customer_key", "customer_name").join(
        cust, F.col("customer_key") == F.col("_ck"), "left"
    )
    return j.select(
        "case_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
        F.col("_name").alias("customer_name"),
        F.col("_plan").alias("plan"),
        F.concat(F.col("customer_key"), F.lit(" - "), F.col("customer_name")).alias("code_name"),
    )


def activity_day_status(ended: Column, due: Column, cfg: Config) -> Column:
    """Day-level status of a step: open steps by due date against today; closed steps are
    'LATE' when they ended on a later date than due, else 'ON_TIME'."""
    closed = F.when(F.to_date(ended) > F.to_date(due), "LATE").otherwise("ON_TIME")
    return F.when(due.isNull() | ended.isNull(), F.lit(None).cast("string")).when(
        is_sentinel(ended), day_status_open(due, cfg)
    ).otherwise(closed)


def days_past_due(due: Column, cfg: Config) -> Column:
    return F.datediff(today(cfg), F.to_date(due)).cast("int")


def activity_sla(activities: DataFrame, cfg: Config) -> DataFrame:
    """Day-level service status of every activity with a due and an end time (repeats kept)."""
    a = activities.filter(F.col("due_at").isNotNull() & F.col("ended_at").isNotNull())
    return a.select(
        "case_id", "type_id", "started_at", "due_at", "ended_at",
        activity_day_status(F.col("ended_at"), F.col("due_at"), cfg).alias("activity_sla"),
        days_past_due(F.col("due_at"), cfg).alias("days_past_due"),
    )


def business_deadline(start: Column, cfg: Config) -> Column:
    """The n-th business day, within twice as many days and two weeks, counting the start date as day 1 when it is a business day."""
    d = F.to_date(start)
    days = F.sequence(d, F.date_add(d, 2 * cfg.customer_deadline_days + 14))
    return F.element_at(F.filter(days, lambda x: is_business_day(x, cfg)), cfg.customer_deadline_days)


def calendar_shift_deadline(start: Column, cfg: Config) -> Column:
    """Literal-calendar variant: start + (n - 1) days, a Saturday moved to the Sunday after
    and a Sunday to the Tuesday after; holidays ignored."""
    d = F.date_add(F.to_date(start), cfg.customer_deadline_days - 1)
    dow = F.dayofweek(d)
    return F.when(dow == 7, F.date_add(d, 1)).when(dow == 1, F.date_add(d, 2)).otherwise(d)


def customer_deadline(activities: DataFrame, cfg: Config) -> DataFrame:
    """Customer deadline for every distinct activity start date, true and literal variants."""
    dates = activities.select(F.to_date("started_at").alias("start_date")).filter(
        F.col("start_date").isNotNull()
    ).distinct()
    return dates.select(
        "start_date",
        business_deadline(F.col("start_date"), cfg).alias("deadline"),
        calendar_shift_deadline(F.col("start_date"), cfg).alias("deadline_calendar_shift"),
    )


def closing_note_clean(activities: DataFrame, cfg: Config) -> DataFrame:
    """Closing notes with the fixed literal markup tokens stripped (repeats kept)."""
    return activities.filter(F.col("closing_note").isNotNull()).select(
        "case_id", "type_id", "started_at", "closing_note",
        strip_markup(F.col("closing_note"), cfg.unknown_text).alias("note_clean"),
    )


AMOUNT_KINDS = ("REFUND", "INVOICE", "DISCOUNT", "DISCOUNT_FALLBACK", "REVERSAL")


def case_amounts(cases: DataFrame, amounts: DataFrame, unknown_text: str = "NAO INFORMADO") -> DataFrame:
    """Refund, invoice, discount and reversal of each case and its refund reference, from money
    text such as '1.234,56' in a long (case, kind, value) table.

    Of several readable values of one kind the largest counts; a kind without one is zero. A
    missing discount takes the fallback's value. The reference is free text, NULL when unknown.
    """
    money = amounts.withColumn("money", parse_money(F.col("value")))
    wide = money.groupBy("case_id").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("money"))).alias(k.lower()) for k in AMOUNT_KINDS],
        F.max(F.when((F.col("kind") == "REFUND_REFERENCE") & not_blank("value") & (F.trim("value") != unknown_text),
                     F.trim("value"))).alias("refund_reference"))
    zero = F.lit(0).cast("decimal(18,2)")
    return cases.select("case_id").join(wide, "case_id", "left").select(
        "case_id", F.coalesce("refund", zero).alias("refund"), F.coalesce("invoice", zero).alias("invoice"),
        F.coalesce("discount", "discount_fallback", zero).alias("discount"),
        F.coalesce("reversal", zero).alias("reversal"), "refund_reference")


def member_details(cases: DataFrame, customers: DataFrame, unknown_text: str = "NAO INFORMADO") -> DataFrame:
    """Membership of each case's customer by its raw customer key: an unknown kinship is empty, and
    a member who has not left has no leaving date."""
    members = customers.select("customer_key", F.when(F.col("kinship") == unknown_text, "").otherwise(
        F.col("kinship")).alias("kinship"), "member_type", "joined_at", F.to_date(null_if_sentinel("left_at")).alias("left_on"))
    return cases.select("case_id", "customer_key").join(members, "customer_key", "left").drop("customer_key")


def worklist_frame(inputs, ledger: DataFrame, roster_now: DataFrame, cfg: Config) -> DataFrame:
    """Wide worklist: one row per open case that has a ledger row and an open home-team
    activity of an allowed process (denied ids excluded), with everything later stages use.

    Per-case facts (customer, regulator work, the assignee's closed work) are joined onto
    the worklist rows, so each is computed once and only where the worklist needs it.
    """
    open_ids = open_case_ids(inputs.cases)
    if cfg.denied_case_ids:
        open_ids = open_ids.filter(~F.col("case_id").isin(*cfg.denied_case_ids))
    act = worklist_activity(inputs.activities, inputs.activity_types, inputs.teams, inputs.processes, cfg)
    led = ledger.select(
        "case_id", "analyst", "reason", F.col("phase").alias("ledger_phase"), F.col("route_group").alias("ledger_group"),
        "assigned_at", "risk",
    )
    cases = inputs.cases.select(
        "case_id", F.col("process_id").alias("case_process_id"), "complement_id", "customer_key",
        F.col("customer_name").alias("case_customer_name"), F.col("text").alias("case_text_raw"),
        F.col("started_at").alias("case_started_at"), F.col("deadline_at").alias("case_deadline_at"),
    )
    customers = inputs.customers.select(F.col("customer_key").alias("_ck"), F.col("name").alias("customer_name"), "plan")
    regulator = regulator_cases(inputs.activities, inputs.activity_types, inputs.processes, cfg).withColumn(
        "_regulator", F.lit(True))
    history = closed_home_work(inputs.activities, inputs.activity_types, inputs.teams, inputs.agents, cfg).withColumn(
        "has_history", F.lit(True))
    w = (
        open_ids.join(led, "case_id").join(act, "case_id").join(cases, "case_id")
        .join(customers, F.col("customer_key") == F.col("_ck"), "left").drop("_ck")
        .join(dim(inputs.complements.select("complement_id", "complement")), "complement_id", "left")
        .join(dim(inputs.agents.select("agent_id", "agent")), "agent_id", "left")
        .join(regulator, "case_id", "left")
        .withColumn("_k", clean_name("analyst"))
        .join(history, ["case_id", "_k"], "left").drop("_k")
    )
    specialist = F.when(
        asks_transfer(F.col("case_text_raw"), cfg) & F.coalesce(F.col("_regulator"), F.lit(False)),
        specialist_spelling(roster_now, cfg),
    )
    w = w.withColumns({"specialist": specialist, "override_note": F.when(specialist.isNotNull(), F.lit(cfg.specialist_note))}).drop("_regulator")
    applies = F.col("specialist").isNotNull()
    old, phase, note = revised_phase(
        applies, F.col("ledger_phase"), F.coalesce(F.col("has_history"), F.lit(False)),
        F.col("agent"), F.col("analyst"), F.col("override_note"),
    )
    return w.select(
        "*",
        applies.alias("override_applies"),
        old.alias("old_phase"),
        phase.alias("phase"),
        note.alias("revision_note"),
        activity_day_status(F.col("ended_at"), F.col("due_at"), cfg).alias("activity_sla"),
        business_deadline(F.col("started_at"), cfg).alias("customer_deadline"),
        strip_markup(F.col("closing_note"), cfg.unknown_text).alias("note_clean"),
    )


def worklist(wide: DataFrame) -> DataFrame:
    """The published worklist columns of the wide worklist."""
    return wide.select(
        "case_id", "analyst", "phase", "revision_note", "reason", "process", "complement", "type_id", "agent",
        "team", F.col("started_at").alias("activity_started_at"), F.col("due_at").alias("activity_due_at"),
        "activity_sla", "customer_deadline", "customer_name", "plan", "note_clean", "case_started_at",
        "case_deadline_at",
    )


def apply_refinement(ledger: DataFrame, wide: DataFrame, roster_now: DataFrame, cfg: Config) -> DataFrame:
    """Writes each worklist case's revised phase and the run time into the ledger; where the
    specialist override applies and the specialist is 'ACTIVE' anywhere on the newest
    roster, also the specialist as analyst, origin 'SPECIALIST' and the override note.
    Other ledger rows stay as they are; no row is added or removed."""
    active = roster_now.filter(F.col("status") == "ACTIVE").select(clean_name("analyst").alias("_sk")).distinct()
    upd = wide.select("case_id", "phase", "specialist", "override_note", "override_applies").join(dim(active), clean_name("specialist") == F.col("_sk"), "left")
    takes = F.col("override_applies") & F.col("_sk").isNotNull()
    src = upd.select(
        "case_id", "phase", F.lit(True).alias("_takes_any"),
        takes.alias("_takes"), F.col("specialist"), F.col("override_note"),
    )
    led = ledger.join(src.select(
        "case_id", F.col("phase").alias("_phase"), "_takes", "_takes_any", "specialist", "override_note"
    ), "case_id", "left")
    hit = F.col("_takes_any").isNotNull()
    take = F.coalesce(F.col("_takes"), F.lit(False))
    return led.select(
        "case_id",
        F.when(take, F.col("specialist")).otherwise(F.col("analyst")).alias("analyst"),
        "route_group",
        F.when(hit, F.col("_phase")).otherwise(F.col("phase")).alias("phase"),
        F.when(take, F.lit("SPECIALIST")).otherwise(F.col("origin")).alias("origin"),
        "assigned_at",
        F.when(hit, run_time(cfg)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(take, F.col("override_note")).otherwise(F.col("reason")).alias("reason"),
        "risk",
    )

