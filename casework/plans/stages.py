"""Refine and classify stages, and the daily run that chains assign, refine and classify.

Each stage reads the ledger the previous stage left. The daily run commits every stage's
ledger as a snapshot in its run folder before the next stage starts; a restart over the
same folder reuses committed stages, so a failure never loses earlier commits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.text import plain_text, strip_zeros
from casework.functions.times import deadline_status
from casework.operators.activity import handler_history
from casework.operators.classify import (
    CLASSIFIED_COLUMNS,
    apply_risk,
    attach_digests,
    breach_owner,
    business_age,
    case_location,
    comment_text,
    final_phase,
    hide_departing,
    risk_level,
    shared_cases,
)
from casework.operators.digests import case_history_digest, case_items, contact_digest, contact_items, label_marks
from casework.operators.refine import apply_refinement, worklist_frame
from casework.operators.roster import latest_roster, roster_status
from casework.plans.assign_stage import assign_ledger, public_ledger
from casework.sources import storage
from casework.sources.tables import LEDGER_COLUMNS, Inputs


def build_worklist(inputs: Inputs, ledger: DataFrame, cfg: Config) -> DataFrame:
    """Wide worklist on ``ledger``: open, assigned cases with their worklist activity."""
    return worklist_frame(inputs, ledger, latest_roster(inputs.roster), cfg)


def refine_ledger(inputs: Inputs, ledger: DataFrame, cfg: Config) -> DataFrame:
    """Refine stage: the ledger with revised phases and specialist overrides written back."""
    roster_now = latest_roster(inputs.roster)
    wide = worklist_frame(inputs, ledger, roster_now, cfg)
    return apply_refinement(ledger, wide, roster_now, cfg)


def worklist_risk(inputs: Inputs, wide: DataFrame, cfg: Config) -> DataFrame:
    """Risk level of each worklist case, from the labels of its customer's requests and cases."""
    keys = wide.select("customer_key").filter(F.col("customer_key").isNotNull())
    customers = keys.select(strip_zeros("customer_key").alias("customer"))
    return risk_level(
        wide, label_marks(contact_items(inputs.contacts, cfg, keys), "customer_key", cfg),
        label_marks(case_items(inputs.cases, inputs.processes, cfg, customers), "customer", cfg), cfg)


#: What the rules of the stage read of a workflow step.
STEP_FACTS = ("case_id", "type_id", "agent_id", "description", "started_at", "ended_at")


@dataclass
class Classification:
    """The classify stage's parts, kept so that queries can pick the part they report."""

    wide: DataFrame
    history: DataFrame
    status: DataFrame
    phases: DataFrame
    visible: DataFrame
    classified: DataFrame


def classify(inputs: Inputs, ledger: DataFrame, cfg: Config, folder: str | None = None) -> Classification:
    """Classify stage on ``ledger``: one row per visible worklist case with phase, SLA,
    business age, location, breach owner, digests, comment and risk.

    Per-case facts are computed for worklist cases only (activities, contacts and cases are
    semi-joined to the worklist's keys first), so the stage's work follows the worklist.
    The worklist is written once under ``folder`` (default: a fresh work folder) and every
    later step starts from that snapshot.
    """
    folder = folder or storage.new_run_dir(inputs.spark, "classify")
    roster_now = storage.materialize(latest_roster(inputs.roster), f"{folder}/roster_now")
    wide = storage.materialize(worklist_frame(inputs, ledger, roster_now, cfg), f"{folder}/worklist")
    # The steps of worklist cases and the history they make are each derived once, for all rules.
    acts = storage.materialize(
        inputs.activities.join(wide.select("case_id"), "case_id", "left_semi").select(*STEP_FACTS), f"{folder}/steps")
    status = roster_status(roster_now)
    history = storage.materialize(handler_history(acts, inputs.agents, roster_now, ledger, cfg), f"{folder}/history")
    shared = shared_cases(wide, history, roster_now)
    phases = final_phase(wide, history, shared, status)
    visible = hide_departing(wide, status, cfg)
    cases_v = inputs.cases.join(visible.select("case_id"), "case_id", "left_semi")
    location = case_location(cases_v, inputs.processes, inputs.form_values, acts, cfg)
    age = business_age(cases_v, cfg)
    breach = breach_owner(cases_v, acts, inputs.activity_types, inputs.teams, inputs.processes, cfg)
    # The placeholder stands for many customers, so their requests and cases tell nothing about a case.
    known = visible.select("customer_key").filter(F.col("customer_key") != cfg.unknown_text)
    cdig = contact_digest(inputs.contacts, cfg, only_keys=known)
    hdig = case_history_digest(inputs.cases, inputs.processes, cfg,
                               only_customers=known.select(strip_zeros("customer_key").alias("customer")))
    j = (
        attach_digests(visible, cdig, hdig)
        .drop("phase", "risk")
        .join(phases, "case_id", "left")
        .join(history.select("case_id", "last_handler", "handler_open", "last_handler_close", "assignee_last_close"),
              "case_id", "left")
        .join(location, "case_id", "left")
        .join(age, "case_id", "left")
        .join(breach, "case_id", "left")
        .join(worklist_risk(inputs, visible, cfg), "case_id", "left")
    )
    case_sla = deadline_status(F.col("case_deadline_at"), cfg)
    out_of_scope_home = F.when(case_sla == "OVERDUE", F.lit("YES"))
    classified = j.select(
        "case_id", "analyst", "customer_key", "customer_name", "plan",
        "risk", "phase", "analyst_replaced", "process", "complement", "state", "city",
        F.to_date("case_started_at").alias("case_started_date"), "case_deadline_at",
        F.col("started_at").alias("activity_started_at"), F.col("due_at").alias("activity_due_at"),
        case_sla.alias("case_sla"),
        deadline_status(F.col("due_at"), cfg).alias("activity_sla"),
        F.coalesce(F.col("breach_home"), out_of_scope_home).alias("breach_home"),
        "breach_team", "business_age", "backlog",
        F.coalesce(F.col("case_text_raw"), F.lit("")).alias("_raw_text"),
        comment_text(F.col("phase"), F.col("last_handler"), F.col("handler_open"), F.col("last_handler_close"),
                     F.col("assignee_last_close"), F.col("analyst_replaced"), F.col("started_at"),
                     F.col("contact_detail"), F.col("history_detail")).alias("comment"),
        "updated_at", "assigned_at",
    )
    classified = classified.withColumn("case_text", plain_text(F.col("_raw_text"))).drop("_raw_text")
    return Classification(wide, history, status, phases, visible, classified)


def classified_table(c: Classification) -> DataFrame:
    return c.classified.select(*CLASSIFIED_COLUMNS)


@dataclass
class DailyRun:
    """Folders and results of one daily run."""

    folder: str
    ledger_assigned: DataFrame
    ledger_refined: DataFrame
    ledger_final: DataFrame
    result: DataFrame


class StageFailed(RuntimeError):
    """A stage of the daily run failed; ledgers committed before it stay."""


def _commit(spark, path: str, make) -> DataFrame:
    if storage.committed(spark, path):
        return spark.read.parquet(path)
    return storage.write_snapshot(make(), path)


def daily_run(inputs: Inputs, cfg: Config, folder: str, n_files: int | None = None) -> DailyRun:
    """Assign, refine and classify on one clock, committing the ledger after each stage.

    ``folder`` holds ``ledger_assign``, ``ledger_refine``, ``ledger_risk`` and the result
    table ``classified`` (a snapshot table replaced whole, then compacted). Running again
    over the same folder restarts from the last committed ledger.
    """
    spark = inputs.spark
    for n in ("cases", "activities", "activity_types", "teams", "agents", "processes", "complements",
              "roster", "form_values", "customers", "contacts", "ledger"):
        inputs.table(n)
    stage = "assign"
    result_path = f"{folder}/classified"
    table = storage.SnapshotTable(spark, result_path)
    try:
        l1 = _commit(spark, f"{folder}/ledger_assign",
                     lambda: public_ledger(assign_ledger(inputs, cfg, store=f"{folder}/assign_passes")))
        stage = "refine"
        l2 = _commit(spark, f"{folder}/ledger_refine", lambda: refine_ledger(inputs, l1, cfg).select(*LEDGER_COLUMNS))
        stage = "classify"
        if table.current() is None:
            table.replace(classified_table(classify(inputs, l2, cfg, f"{folder}/classify_parts")))
        if len(table.versions()) < 2:
            storage.compact(spark, result_path, n_files)
        l3 = _commit(spark, f"{folder}/ledger_risk", lambda: apply_risk(l2, table.read()).select(*LEDGER_COLUMNS))
    except Exception as exc:
        raise StageFailed(f"daily run stopped in stage {stage}: {exc}") from exc
    return DailyRun(folder, l1, l2, l3, storage.SnapshotTable(spark, f"{folder}/classified").read())
