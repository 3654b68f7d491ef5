"""Plan checks: the jobs run as native Spark expressions, without Python UDFs, cartesian
products or nested-loop joins, and the scans read only the columns they use."""

from __future__ import annotations

import pytest

from casework.plans import jobs

PURE_JOBS = [
    "open_cases", "latest_roster", "roster_status", "agent_roster_match", "ledger_stale_rows", "input_quality_report",
    "monthly_case_intake", "repeat_customers", "current_activity", "route_group", "last_handler", "handler_history",
    "last_handler_recent_steps", "assign_returning", "assign_current_holder", "analyst_workload",
    "assign_new_round_robin", "reassign_departing", "plain_round_robin", "specialist_override",
    "assignee_history_flag", "party_details", "activity_sla", "customer_deadline", "closing_note_clean",
    "case_amounts", "build_worklist", "revise_phase", "audit_stamps", "business_age", "sla_status", "case_text_clean",
    "breach_owner", "breach_by_team", "case_location", "contact_reason_labels", "contact_digest",
    "case_history_digest", "customer_key_match", "shared_cases", "risk_profile", "team_open_activity_sla",
    "business_age_quantiles", "intake_forecast",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_slow_paths(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_scan_prunes_columns(spark, small_dir):
    df = jobs.business_age(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<case_id:bigint,started_at:timestamp_ntz>" in plan
