"""Jobs as functions of (spark, data_dir): each loads the input tables of one data folder,
runs one query of the routing pipeline on the run clock of ``cfg`` and returns its result.

Jobs that must persist something (a new ledger, the result table, an export) write it as a
new snapshot under the session's work folder (``spark.checkpoint.dir``) and return it read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.config import DEFAULT, Config
from casework.operators import activity as act
from casework.operators import (
    analytics, cases as case_ops, classify as cls, digests, forecast, model, quality, refine, report, trends)
from casework.operators import roster as roster_ops
from casework.operators.assign import (
    RoutingFacts,
    analyst_workload as workload_of,
    assign_current_holder as pass_current_holder,
    assign_new_round_robin as pass_round_robin,
    assign_returning as pass_returning,
    eligible_cases,
    plain_round_robin as plain_deal,
    reassign_departing as pass_reassign,
)
from casework.plans.assign_stage import CHANGED, assign_ledger, public_ledger
from casework.plans.backfill import backfill_ledger
from casework.plans.stages import (
    build_worklist as worklist_of,
    classified_table,
    classify,
    daily_run,
    refine_ledger,
    worklist_risk,
)
from casework.sources import storage
from casework.sources.tables import LEDGER_COLUMNS, Inputs


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def _roster_now(i: Inputs) -> DataFrame:
    return roster_ops.latest_roster(i.roster)


# ---- decoding and dimensions -------------------------------------------------------------

def open_cases(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Open and cancelled flags and sentinel-free end and cancellation times per case."""
    return case_ops.open_cases(_inputs(spark, data_dir).cases)


def latest_roster(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Rows of the newest whole roster load."""
    return _roster_now(_inputs(spark, data_dir))


def roster_status(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """One status per folded analyst and clean group of the newest roster."""
    return roster_ops.roster_status(_roster_now(_inputs(spark, data_dir)))


def agent_roster_match(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Which agents match a newest-roster analyst exactly, cleaned and folded."""
    i = _inputs(spark, data_dir)
    return roster_ops.agent_roster_match(i.agents, _roster_now(i))


def ledger_stale_rows(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Ledger rows of cases that are no longer open, with the reason."""
    i = _inputs(spark, data_dir)
    return case_ops.ledger_stale_rows(i.ledger, i.cases)


def input_quality_report(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Rows, NULLs, sentinel times, repeated rows and type check per input column."""
    return quality.input_quality_report(spark, data_dir)


def monthly_case_intake(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Cases started per header process and month, with cancelled and still-open counts."""
    i = _inputs(spark, data_dir)
    return case_ops.monthly_case_intake(i.cases, i.processes)


def repeat_customers(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Customers with more than one non-cancelled case, keys matched without leading zeros."""
    return case_ops.repeat_customers(_inputs(spark, data_dir).cases)


# ---- per-case picks -----------------------------------------------------------------------

def current_activity(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per case, the open activity now holding it."""
    i = _inputs(spark, data_dir)
    return act.current_activity(i.activities, i.activity_types, i.teams, i.agents, cfg).select(
        "case_id", "type_id", "agent_id", "agent", "team", "started_at", "is_home"
    )


def route_group(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per case with home-team work, its queue."""
    i = _inputs(spark, data_dir)
    return act.route_group(i.activities, i.activity_types, i.teams, i.processes, i.cases, i.complements, cfg)


def last_handler(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per case, the known agent who last closed real home-team work."""
    i = _inputs(spark, data_dir)
    return act.last_handler(i.activities, i.activity_types, i.teams, i.agents, cfg)


def handler_history(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per case, last handler on the roster, their last close and the assignee's last close."""
    i = _inputs(spark, data_dir)
    return act.handler_history(i.activities, i.agents, _roster_now(i), i.ledger, cfg).select(
        "case_id", "last_handler", "handler_open", "last_handler_close", "assignee_last_close"
    )


def last_handler_recent_steps(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The last handler's three most recent history steps per case."""
    i = _inputs(spark, data_dir)
    return act.last_handler_recent_steps(i.activities, i.agents, _roster_now(i), i.ledger, cfg)


# ---- assignment ---------------------------------------------------------------------------

def assign_cases(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whole assignment stage over the given ledger; returns the new ledger snapshot."""
    return public_ledger(assign_ledger(_inputs(spark, data_dir), cfg))


def finish_assignment(spark: SparkSession, data_dir: str, store: str, cfg: Config = DEFAULT) -> DataFrame:
    """Restarts the assignment stage from the passes already committed under ``store``."""
    return public_ledger(assign_ledger(_inputs(spark, data_dir), cfg, store=store))


def assign_returning(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Pass 1 alone on the given ledger."""
    i = _inputs(spark, data_dir)
    facts = RoutingFacts.derive(i, cfg)
    return pass_returning(facts, eligible_cases(facts, i.ledger), cfg)


def assign_current_holder(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Pass 2 on the given ledger, after the cases pass 1 would take."""
    i = _inputs(spark, data_dir)
    facts = RoutingFacts.derive(i, cfg)
    eligible = eligible_cases(facts, i.ledger)
    first = pass_returning(facts, eligible, cfg).select("case_id")
    return pass_current_holder(facts, eligible.join(first, "case_id", "left_anti"), cfg)


def analyst_workload(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Open-case load, group mean, group size and dealing position of each active slot."""
    i = _inputs(spark, data_dir)
    return workload_of(i.ledger, case_ops.open_case_ids(i.cases), _roster_now(i)).drop("spelling")


def assign_new_round_robin(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Pass 3 alone on the given ledger."""
    i = _inputs(spark, data_dir)
    facts = RoutingFacts.derive(i, cfg)
    return pass_round_robin(facts, eligible_cases(facts, i.ledger), i.ledger, cfg)


def reassign_departing(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Pass 4 alone on the given ledger."""
    i = _inputs(spark, data_dir)
    return pass_reassign(RoutingFacts.derive(i, cfg), i.ledger, cfg)


def plain_round_robin(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Plain deal of open routed cases over active analysts by name."""
    return plain_deal(RoutingFacts.derive(_inputs(spark, data_dir), cfg), cfg)


def _assigned(spark: SparkSession, data_dir: str, cfg: Config) -> tuple[Inputs, DataFrame]:
    i = _inputs(spark, data_dir)
    return i, assign_ledger(i, cfg)


def unassigned_open_cases(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Open home-team cases still without a ledger row after assignment, with why."""
    i, ledger = _assigned(spark, data_dir, cfg)
    facts = RoutingFacts.derive(i, cfg)
    cur = facts.current.filter(F.col("is_home")).select("case_id")
    left = facts.open_ids.join(cur, "case_id").join(ledger.select("case_id"), "case_id", "left_anti")
    j = left.join(facts.groups, "case_id", "left")
    reason = F.when(F.col("route_group").isNull(), "NO_ROUTE_GROUP").otherwise("NO_ACTIVE_ANALYST")
    return j.select("case_id", "route_group", reason.alias("reason"))


def assignment_origin_counts(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Counts of the new ledger's open cases by origin and phase, and how many this run wrote."""
    i, ledger = _assigned(spark, data_dir, cfg)
    open_rows = ledger.join(case_ops.open_case_ids(i.cases), "case_id", "left_semi")
    return open_rows.groupBy("origin", "phase").agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(F.col(CHANGED), 1)).alias("changed")
    )


# ---- refine -------------------------------------------------------------------------------

def specialist_override(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Cases that must go to the regulator specialist."""
    i = _inputs(spark, data_dir)
    return refine.specialist_override(i.cases, i.activities, i.activity_types, i.processes, _roster_now(i), cfg)


def assignee_history_flag(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whether each ledger assignee already closed real home-team work on the case."""
    i = _inputs(spark, data_dir)
    return refine.assignee_history_flag(i.ledger, i.activities, i.activity_types, i.teams, i.agents, cfg)


def party_details(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Customer name, plan and code-name label per case by its raw key."""
    i = _inputs(spark, data_dir)
    return refine.party_details(i.cases, i.customers)


def activity_sla(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Day-level service status of every activity."""
    return refine.activity_sla(_inputs(spark, data_dir).activities, cfg)


def customer_deadline(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Five-business-day customer deadline per activity start date, both variants."""
    return refine.customer_deadline(_inputs(spark, data_dir).activities, cfg)


def closing_note_clean(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Closing notes with the fixed markup tokens stripped."""
    return refine.closing_note_clean(_inputs(spark, data_dir).activities, cfg)


def case_amounts(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Money amounts per case from the optional amounts table (absent: all zero)."""
    i = _inputs(spark, data_dir)
    return refine.case_amounts(i.cases, i.amounts)


def member_details(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Kinship, member type, joining and leaving dates of each case's customer."""
    i = _inputs(spark, data_dir)
    return refine.member_details(i.cases, i.customers, cfg.unknown_text)


def build_worklist(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The worklist on the given ledger, also published as the temporary view ``worklist``."""
    i = _inputs(spark, data_dir)
    wl = refine.worklist(worklist_of(i, i.ledger, cfg))
    wl.createOrReplaceTempView("worklist")
    return wl


def revise_phase(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Old and revised phase and the revision note per worklist case."""
    i = _inputs(spark, data_dir)
    return worklist_of(i, i.ledger, cfg).select("case_id", "old_phase", "phase", "revision_note")


def apply_refinement(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The ledger with revised phases and overrides, written as a new snapshot."""
    i = _inputs(spark, data_dir)
    out = refine_ledger(i, i.ledger, cfg).select(*LEDGER_COLUMNS)
    return storage.write_snapshot(out, storage.new_run_dir(spark, "ledger-refine"))


def audit_stamps(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Local assignment and status stamps and the latest activity update per worklist case."""
    i = _inputs(spark, data_dir)
    wide = worklist_of(i, i.ledger, cfg)
    ids = wide.select("case_id")
    last = act.case_last_update(i.activities.join(ids, "case_id", "left_semi"))
    cols = cls.audit_columns(cfg)
    return wide.join(last, "case_id", "left").select(
        "case_id", cols["assigned_local"].alias("assigned_local"), cols["reference_local"].alias("reference_local"),
        "last_update",
    )


# ---- classify -----------------------------------------------------------------------------

def business_age(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Business days each case has been open and whether it is backlog."""
    return cls.business_age(_inputs(spark, data_dir).cases, cfg)


def business_calendar(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Every day that the cases span, with holidays and a running count of business days."""
    return cls.business_calendar(_inputs(spark, data_dir).cases, cfg)


def sla_status(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Deadline status of each case and of its current activity."""
    i = _inputs(spark, data_dir)
    cur = act.current_activity(i.activities, i.activity_types, i.teams, i.agents, cfg)
    return cls.sla_status(i.cases, cur, cfg)


def case_text_clean(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Plain text of each complaint."""
    return cls.case_text_clean(_inputs(spark, data_dir).cases)


def breach_owner(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Team charged with each in-scope deadline breach."""
    i = _inputs(spark, data_dir)
    return cls.breach_owner(i.cases, i.activities, i.activity_types, i.teams, i.processes, cfg)


def breach_by_team(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Breaches in scope per team, and how many are still open."""
    i = _inputs(spark, data_dir)
    b = cls.breach_owner(i.cases, i.activities, i.activity_types, i.teams, i.processes, cfg)
    return analytics.breach_by_team(b, i.cases)


def case_location(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """State and city of each case from its form fields."""
    i = _inputs(spark, data_dir)
    return cls.case_location(i.cases, i.processes, i.form_values, i.activities, cfg)


def contact_reason_labels(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Display labels of CRM reasons with request and spelling counts."""
    return digests.contact_reason_labels(_inputs(spark, data_dir).contacts, cfg)


def contact_digest(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """CRM request digests per customer key."""
    return digests.contact_digest(_inputs(spark, data_dir).contacts, cfg)


def case_history_digest(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Case-history digests per customer."""
    i = _inputs(spark, data_dir)
    return digests.case_history_digest(i.cases, i.processes, cfg)


def customer_key_match(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Each case's customer key resolved ignoring leading zeros."""
    i = _inputs(spark, data_dir)
    return digests.customer_key_match(i.cases, i.customers)


def _classification(spark: SparkSession, data_dir: str, cfg: Config):
    i = _inputs(spark, data_dir)
    return i, classify(i, i.ledger, cfg)


def shared_cases(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whether last handler and assignee share an active group of the case."""
    i = _inputs(spark, data_dir)
    roster_now = _roster_now(i)
    wide = worklist_of(i, i.ledger, cfg)
    acts = i.activities.join(wide.select("case_id"), "case_id", "left_semi")
    history = act.handler_history(acts, i.agents, roster_now, i.ledger, cfg)
    return cls.shared_cases(wide, history, roster_now)


def final_phase(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Final phase and analyst replaced per worklist case."""
    _, c = _classification(spark, data_dir, cfg)
    return c.phases


def hide_departing(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Worklist cases kept after hiding those whose assignee is leaving."""
    _, c = _classification(spark, data_dir, cfg)
    return c.visible.select("case_id", "analyst")


def risk_profile(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Risk level per worklist case."""
    i = _inputs(spark, data_dir)
    return worklist_risk(i, worklist_of(i, i.ledger, cfg), cfg)


def case_comment(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Analyst-facing comment per visible worklist case."""
    _, c = _classification(spark, data_dir, cfg)
    return c.classified.select("case_id", "phase", "comment")


def classify_cases(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whole classify stage on the given ledger: writes the risk back to a new ledger
    snapshot, replaces the result table whole, compacts it and returns it."""
    i, c = _classification(spark, data_dir, cfg)
    folder = storage.new_run_dir(spark, "classify")
    table = storage.SnapshotTable(spark, f"{folder}/classified")
    table.replace(classified_table(c))
    storage.compact(spark, f"{folder}/classified")
    result = table.read()
    storage.write_snapshot(cls.apply_risk(i.ledger, result).select(*LEDGER_COLUMNS), f"{folder}/ledger_risk")
    return result


def apply_risk(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The ledger with each classified case's risk, written as a new snapshot."""
    i, c = _classification(spark, data_dir, cfg)
    out = cls.apply_risk(i.ledger, classified_table(c)).select(*LEDGER_COLUMNS)
    return storage.write_snapshot(out, storage.new_run_dir(spark, "ledger-risk"))


def daily_routing_run(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT,
                      folder: str | None = None) -> DataFrame:
    """Assign, refine and classify on one clock, committing after each stage; the result
    table of the run. Given the folder of a run that failed, it continues that run."""
    run = daily_run(_inputs(spark, data_dir), cfg, folder or storage.new_run_dir(spark, "daily"))
    return run.result


def _group_summary(i: Inputs, c) -> DataFrame:
    result = classified_table(c)
    return analytics.group_backlog_summary(result, cls.apply_risk(i.ledger, result))


def group_backlog_summary(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Open assigned cases, backlog and overdue per ledger route group."""
    i, c = _classification(spark, data_dir, cfg)
    return _group_summary(i, c)


def analyst_sla_board(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Classified cases per assignee by deadline bucket and backlog."""
    _, c = _classification(spark, data_dir, cfg)
    return analytics.analyst_sla_board(classified_table(c))


# ---- report -------------------------------------------------------------------------------

def _with_family(spark: SparkSession, data_dir: str, cfg: Config):
    i, c = _classification(spark, data_dir, cfg)
    return i, report.report_family(classified_table(c), i.processes, cfg)


def report_family(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Report family of each classified case."""
    _, f = _with_family(spark, data_dir, cfg)
    return f.select("case_id", "process", "family")


def sla_scorecard(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per report family, distinct cases per deadline bucket, in display order."""
    _, f = _with_family(spark, data_dir, cfg)
    return report.sla_scorecard(f, cfg)


def sla_totals(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The scorecard's counts over all classified cases, as one row."""
    _, c = _classification(spark, data_dir, cfg)
    return report.sla_totals(classified_table(c))


def recipients(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Report recipients per audience with their addresses from the mail directory."""
    i, f = _with_family(spark, data_dir, cfg)
    return report.recipients(f, i.directory)


def report_export(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Writes the ordered export with a header and returns it read back from the file."""
    _, c = _classification(spark, data_dir, cfg)
    folder = storage.new_run_dir(spark, "export")
    result = storage.materialize(classified_table(c), f"{folder}/classified")
    report.write_export(report.export_rows(result, cfg), f"{folder}/export")
    return report.read_export(spark, f"{folder}/export")


def report_notification(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Whole report stage: export file, scorecard, totals and recipients in one row."""
    i, f = _with_family(spark, data_dir, cfg)
    folder = storage.new_run_dir(spark, "report")
    f = storage.materialize(f, f"{folder}/classified")
    path = f"{folder}/export"
    report.write_export(report.export_rows(f.drop("family"), cfg), path)
    return report.notification(path, report.sla_scorecard(f, cfg), report.sla_totals(f), report.recipients(f, i.directory))


# ---- other summaries ----------------------------------------------------------------------

def team_open_activity_sla(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Open steps per team by day-level deadline bucket."""
    i = _inputs(spark, data_dir)
    return analytics.team_open_activity_sla(i.activities, i.activity_types, i.teams, cfg)


def business_age_quantiles(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile business age of open cases per process."""
    i = _inputs(spark, data_dir)
    return analytics.business_age_quantiles(i.cases, i.processes, cfg)



def deadline_breach_model(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Breach probability of each open case, learned from closed cases of the same processes."""
    return model.deadline_breach_model(_inputs(spark, data_dir).cases)


def deadline_compliance(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Finished cases per process and month, by whether they met their deadline."""
    i = _inputs(spark, data_dir)
    return analytics.deadline_compliance(i.cases, i.processes, cfg)


def team_dwell_time(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Duration of closed steps per process and team."""
    i = _inputs(spark, data_dir)
    return analytics.team_dwell_time(i.cases, i.activities, i.activity_types, i.teams, i.processes)


def ledger_changes(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """What one daily run changes in the ledger."""
    i = _inputs(spark, data_dir)
    return analytics.ledger_changes(i.ledger, daily_run(i, cfg, storage.new_run_dir(spark, "daily")).ledger_final)


def backlog_trend(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Daily history of the queue per process."""
    i = _inputs(spark, data_dir)
    return trends.backlog_trend(i.cases, i.processes, cfg)


def intake_forecast(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """New cases that each process can expect on each of the next 14 days."""
    i = _inputs(spark, data_dir)
    return forecast.intake_forecast(i.cases, i.processes, cfg)


def step_handovers(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """How cases move between teams and how long they wait in between."""
    i = _inputs(spark, data_dir)
    return trends.step_handovers(i.cases, i.activities, i.activity_types, i.teams, i.processes)


def emerging_complaint_terms(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Words that recent complaints use markedly more often than earlier ones."""
    return trends.emerging_complaint_terms(_inputs(spark, data_dir).cases, cfg)


#: Local times of the runs that a lost ledger is rebuilt from.
BACKFILL_CLOCKS = tuple(f"2025-03-{day} 12:00:00" for day in ("06", "07", "10", "11", "12"))


def ledger_backfill(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT, clocks: tuple[str, ...] = BACKFILL_CLOCKS,
                    folder: str | None = None) -> DataFrame:
    """A lost ledger, rebuilt by replaying past assignment runs; given the folder of a rebuild that
    stopped, it continues that one."""
    return backfill_ledger(_inputs(spark, data_dir), cfg, clocks, folder or storage.new_run_dir(spark, "backfill"))
