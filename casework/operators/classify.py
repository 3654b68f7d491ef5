"""Classify stage: final phase, deadlines, business age, location, breach owner, digests,
comment and risk for every visible worklist case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.relational import micros, top_per_key, update_matched
from casework.functions.text import clean_name, first_token, fold_name, has_whole_word, plain_text, strip_zeros
from casework.functions.times import (
    business_days_between,
    deadline_status,
    is_business_day,
    is_holiday,
    is_sentinel,
    is_set,
    null_if_sentinel,
    to_local,
    today,
)
from casework.operators.activity import step_types
from casework.sources.tables import dim


def business_age(cases: DataFrame, cfg: Config) -> DataFrame:
    """Business days each case has been open, from its start date up to (not including)
    today, and whether that is more than the backlog limit."""
    age = business_days_between(F.to_date("started_at"), today(cfg), cfg)
    return cases.select("case_id", age.alias("business_age"), (age > cfg.backlog_after_days).alias("backlog"))


def business_calendar(cases: DataFrame, cfg: Config) -> DataFrame:
    """One row per day from the first to the last start or deadline date of the cases. The business
    days from one day up to another are the difference of their ``business_index``."""
    dates = [F.to_date(null_if_sentinel(c)) for c in ("started_at", "deadline_at")]
    span = cases.agg(F.min(F.least(*dates)).alias("first"), F.max(F.greatest(*dates)).alias("last")).filter("first IS NOT NULL")
    return span.select("first", F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", is_holiday("day", cfg).alias("is_holiday"), is_business_day("day", cfg).alias("is_business"),
        business_days_between("first", "day", cfg).alias("business_index"))


def sla_status(cases: DataFrame, current: DataFrame, cfg: Config) -> DataFrame:
    """Minute-level deadline status of each case and of its current activity."""
    cur = current.select("case_id", F.col("due_at").alias("_due"))
    return cases.select("case_id", "deadline_at").join(cur, "case_id", "left").select(
        "case_id",
        deadline_status(F.col("deadline_at"), cfg).alias("case_sla"),
        deadline_status(F.col("_due"), cfg).alias("activity_sla"),
    )


def case_text_clean(cases: DataFrame) -> DataFrame:
    """Plain text of each case's complaint."""
    return cases.select("case_id", plain_text(F.col("text")).alias("case_text"))


def breach_owner(cases, activities, activity_types, teams, processes, cfg: Config) -> DataFrame:
    """For overdue ombudsman and regulator cases in scope, the team of the earliest activity
    closed on a later date than the case deadline; 'YES' when that is the home team (or
    nobody can be charged), else 'NO'.

    Scope: not cancelled, started after the configured date, deadline before today 00:00,
    header process name containing one of the configured markers.
    """
    names = dim(processes.select("process_id", "process"))
    marker = None
    for m in cfg.breach_process_markers:
        cond = F.col("process").contains(m)
        marker = cond if marker is None else (marker | cond)
    scope = cases.join(names, "process_id", "left").filter(
        is_sentinel("cancelled_at")
        & (F.to_date("started_at") > F.lit(cfg.breach_started_after).cast("date"))
        & (F.col("deadline_at") < F.lit(cfg.today).cast("timestamp_ntz"))
        & F.coalesce(marker, F.lit(False))
    ).select("case_id", F.to_date("deadline_at").alias("_deadline_day"))
    late = activities.filter(is_set("ended_at")).select("case_id", "type_id", "agent_id", "ended_at").join(
        scope, "case_id"
    ).filter(F.to_date("ended_at") > F.col("_deadline_day"))
    first = top_per_key(
        late, ["case_id"],
        [micros(F.col("ended_at")), -F.col("type_id"), F.col("agent_id").isNull(), -F.col("agent_id")],
        ["type_id"], lowest=True,
    )
    teams_of = dim(step_types(activity_types, teams).select("type_id", "team"))
    charged = first.join(teams_of, "type_id", "left").select("case_id", F.col("team").alias("breach_team"))
    out = scope.select("case_id").join(charged, "case_id", "left")
    home = F.col("breach_team").isNull() | F.col("breach_team").contains(cfg.home_team)
    return out.select("case_id", "breach_team", F.when(home, "YES").otherwise("NO").alias("breach_home"))


def case_location(cases, processes, form_values, activities, cfg: Config) -> DataFrame:
    """State and city of each case from its form fields, by the first location rule whose
    pattern matches the folded header process name. Only fields of cases with an opening
    activity count; the greatest trimmed value wins. No rule: 'NOT SPECIFIED'; a rule but
    no value: NULL."""
    rules = cfg.location_rules
    folded = fold_name(F.col("process"))
    rule_no = None
    for i, r in reversed(list(enumerate(rules))):
        rule_no = F.when(folded.like(r.pattern), F.lit(i)).otherwise(rule_no if rule_no is not None else F.lit(None))
    c = cases.select("case_id", "process_id").join(dim(processes.select("process_id", "process")), "process_id", "left")
    c = c.select("case_id", rule_no.cast("int").alias("rule_no"))
    spark = cases.sparkSession
    rows = [(i, p, r.state_field, r.city_field) for i, r in enumerate(rules) for p in r.process_ids]
    rule_df = spark.createDataFrame(rows, "rule_no int, process_id int, state_field int, city_field int")
    opened = activities.filter(F.col("description") == cfg.opening_step).select("case_id")
    fv = form_values.filter(F.col("value").isNotNull()).join(F.broadcast(rule_df), "process_id").filter(
        (F.col("field_id") == F.col("state_field")) | (F.col("field_id") == F.col("city_field"))
    ).join(opened, "case_id", "left_semi")
    val = F.trim(F.col("value"))
    pivot = fv.groupBy("case_id", "rule_no").agg(
        F.max(F.when(F.col("field_id") == F.col("state_field"), val)).alias("_state"),
        F.max(F.when(F.col("field_id") == F.col("city_field"), val)).alias("_city"),
    )
    j = c.join(pivot, ["case_id", "rule_no"], "left")
    none = F.col("rule_no").isNull()
    return j.select(
        "case_id",
        F.when(none, "NOT SPECIFIED").otherwise(F.col("_state")).alias("state"),
        F.when(none, "NOT SPECIFIED").otherwise(F.col("_city")).alias("city"),
    )


def active_pairs(roster_now: DataFrame) -> DataFrame:
    """(folded analyst, clean group) pairs with an 'ACTIVE' row on the newest roster."""
    return roster_now.filter(
        (F.col("status") == "ACTIVE") & F.col("analyst").isNotNull() & F.col("route_group").isNotNull()
    ).select(fold_name("analyst").alias("analyst_key"), clean_name("route_group").alias("group_key")).distinct()


def _case_groups(df: DataFrame, *people: str) -> DataFrame:
    """Each case, with its columns ``people``, paired with the clean names of its process and complement."""
    names = F.array_distinct(F.array(clean_name("process"), clean_name("complement")))
    return df.select("case_id", *people, F.explode(names).alias("group_key")).filter(F.col("group_key").isNotNull())


def shared_cases(wide: DataFrame, history: DataFrame, roster_now: DataFrame) -> DataFrame:
    """Worklist cases whose last handler and assignee differ (folded) and are both 'ACTIVE'
    on the newest roster in one group equal to the case's process or complement (clean)."""
    people = wide.select("case_id", "process", "complement", fold_name("analyst").alias("_ak")).join(
        history.select("case_id", fold_name("last_handler").alias("_hk")), "case_id", "left"
    )
    pairs = dim(active_pairs(roster_now))
    cand = people.filter(F.col("_hk").isNotNull() & F.col("_ak").isNotNull() & (F.col("_hk") != F.col("_ak")))
    both = _case_groups(cand, "_ak", "_hk").join(
        pairs.select(F.col("analyst_key").alias("_ak"), "group_key"), ["_ak", "group_key"], "left_semi").join(
        pairs.select(F.col("analyst_key").alias("_hk"), "group_key"), ["_hk", "group_key"], "left_semi"
    ).select("case_id").distinct().withColumn("_s", F.lit(True))
    return wide.select("case_id").join(both, "case_id", "left").select(
        "case_id", F.coalesce(F.col("_s"), F.lit(False)).alias("shared")
    )


def departing_in_case_groups(wide: DataFrame, person: str, status: DataFrame) -> DataFrame:
    """Case ids where ``person`` (folded) is 'REASSIGN' in a group equal to the case's
    process or complement (clean)."""
    leaving = status.filter(F.col("status") == "REASSIGN").select("analyst_key", "group_key")
    g = _case_groups(wide.withColumn("analyst_key", fold_name(person)), "analyst_key")
    return g.join(dim(leaving), ["analyst_key", "group_key"], "left_semi").select("case_id").distinct()


def final_phase(wide: DataFrame, history: DataFrame, shared: DataFrame, status: DataFrame) -> DataFrame:
    """Final phase of each worklist case, ignoring the ledger's phase. First match: last
    handler marked 'REASSIGN' in the case's process or complement gives 'REASSIGNED' (and
    the analyst replaced); shared work gives 'SHARED'; history of the assignee gives
    'RETURN'; else 'NEW'."""
    h = history.select("case_id", "last_handler", "assignee_has_history")
    w = wide.select("case_id", "process", "complement").join(h, "case_id", "left")
    replaced = departing_in_case_groups(w, "last_handler", status).withColumn("_r", F.lit(True))
    j = w.join(replaced, "case_id", "left").join(shared, "case_id", "left")
    phase = (
        F.when(F.col("_r"), "REASSIGNED")
        .when(F.col("shared"), "SHARED")
        .when(F.coalesce(F.col("assignee_has_history"), F.lit(False)), "RETURN")
        .otherwise("NEW")
    )
    return j.select(
        "case_id", phase.alias("phase"),
        F.when(F.col("_r"), F.col("last_handler")).alias("analyst_replaced"),
    )


def hide_departing(wide: DataFrame, status: DataFrame, cfg: Config) -> DataFrame:
    """Worklist cases kept after dropping those whose assignee is still 'REASSIGN' in the
    case's process or complement (when the switch is on)."""
    if not cfg.hide_departing:
        return wide
    gone = departing_in_case_groups(wide, "analyst", status)
    return wide.join(gone, "case_id", "left_anti")


def _stamp_text(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "dd/MM/yyyy HH:mm"), F.lit("not found"))


def comment_text(phase: Column, handler: Column, handler_open: Column, handler_close: Column,
                 assignee_close: Column, replaced: Column, activity_start: Column,
                 contact_detail: Column, history_detail: Column) -> Column:
    """Analyst-facing comment: a phase sentence, the CRM contact digest (always, under its
    heading) and the case-history digest when there is one."""
    is_open = F.coalesce(handler_open, F.lit(False))
    who = F.coalesce(handler, F.lit("unknown"))
    sentence = (
        F.when((phase == "SHARED") & is_open,
               F.concat(F.lit("Shared case: "), who, F.lit(" has taken the case over in an open step.")))
        .when(phase == "SHARED",
              F.concat(F.lit("Shared case: last handled by "), who, F.lit(", last close "),
                       _stamp_text(handler_close), F.lit(". Agree with them who continues.")))
        .when(phase == "REASSIGNED",
              F.concat(F.lit("Reassigned from "), F.coalesce(replaced, F.lit("unknown")), F.lit(". Last close: "),
                       F.when(is_open & assignee_close.isNull(), F.lit("open step"))
                       .otherwise(_stamp_text(F.coalesce(assignee_close, handler_close))), F.lit(".")))
        .when((phase == "RETURN") & (assignee_close.isNull()) & is_open,
              F.concat(F.lit("Returning case, taken on "), F.date_format(activity_start, "dd/MM/yyyy"), F.lit(".")))
        .when(phase == "RETURN",
              F.concat(F.lit("Returning case. Last close: "),
                       _stamp_text(F.coalesce(assignee_close, handler_close)), F.lit(".")))
    )
    contacts = F.concat(F.lit("CRM contacts:\n"), F.coalesce(contact_detail, F.lit("none")))
    history = F.when(history_detail.isNotNull(), F.concat(F.lit("\n\n\nCase history:\n"), history_detail))
    return F.concat_ws("\n\n", sentence, F.concat(contacts, F.coalesce(history, F.lit(""))))


def risk_level(worklist: DataFrame, contact_marks: DataFrame, history_marks: DataFrame, cfg: Config) -> DataFrame:
    """Risk level per worklist case: premium plan word, a label of the customer's CRM requests or
    cases that mentions litigation, or more than one of these labels beginning with the first word
    of the case's process; else NULL. ``contact_marks`` and ``history_marks`` are counts per label word
    (see ``label_marks``), so a customer with very many items costs no more than others."""
    w = worklist.select("case_id", "plan", "customer_key", strip_zeros("customer_key").alias("customer"),
                        F.lower(first_token("process")).alias("word"))
    j = w.join(contact_marks.withColumnsRenamed({"litigation": "_l1", "lines": "_n1"}), "customer_key", "left").join(
        history_marks.withColumnsRenamed({"litigation": "_l2", "lines": "_n2"}), "customer", "left")
    repeats = sum(F.coalesce(F.try_element_at(n, F.col("word")), F.lit(0)) for n in (F.col("_n1"), F.col("_n2")))
    return j.select(
        "case_id",
        F.when(F.coalesce(has_whole_word("plan", cfg.premium_plan_words), F.lit(False)), "PREMIUM")
        .when(F.coalesce("_l1", F.lit(False)) | F.coalesce("_l2", F.lit(False)), "LITIGATION")
        .when((F.col("word") != "") & (repeats > 1), "REPEAT").alias("risk"))


def attach_digests(wide: DataFrame, contacts_digest: DataFrame, history_digest: DataFrame) -> DataFrame:
    cd = contacts_digest.select("customer_key", F.col("detail").alias("contact_detail"))
    hd = history_digest.select("customer", F.col("detail").alias("history_detail"))
    return wide.withColumn("customer", strip_zeros("customer_key")).join(cd, "customer_key", "left").join(
        hd, "customer", "left"
    )


def audit_columns(cfg: Config) -> dict[str, Column]:
    reference = F.coalesce(to_local(F.col("updated_at"), cfg), F.to_date("started_at").cast("timestamp_ntz"))
    return {
        "reference_local": reference,
        "assigned_local": F.coalesce(to_local(F.col("assigned_at"), cfg), reference),
    }


def apply_risk(ledger: DataFrame, classified: DataFrame) -> DataFrame:
    """Copies each classified case's risk (NULL included) into its ledger row."""
    return update_matched(ledger, classified.select("case_id", "risk"), "case_id", ["risk"])


CLASSIFIED_COLUMNS = [
    "case_id", "analyst", "customer_key", "customer_name", "plan", "risk", "phase", "analyst_replaced", "process",
    "complement", "state", "city", "case_started_date", "case_deadline_at", "activity_started_at",
    "activity_due_at", "case_sla", "activity_sla", "breach_home", "breach_team", "business_age", "backlog",
    "case_text", "comment",
]
