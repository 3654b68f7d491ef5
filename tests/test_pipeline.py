"""The daily run commits after each stage and restarts to the same result; report laws;
percentile accuracy; the hiding switch."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from casework.config import DEFAULT
from casework.operators import analytics, report
from casework.operators.activity import handler_history
from casework.plans.backfill import backfill_ledger
from casework.plans.stages import StageFailed, classified_table, classify, daily_run
from casework.sources import storage
from casework.functions.times import business_days_between, today
from casework.operators.cases import case_flags
from casework.sources.tables import SCHEMAS, Inputs, SchemaError, check_schema


def _same_rows(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


RESULT_COLS = ["case_id", "analyst", "phase", "risk", "case_sla", "activity_sla", "business_age", "state", "city",
               "breach_home", "breach_team", "comment", "case_text"]


def test_daily_run_restarts_after_a_failed_stage(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="daily-")
    good = Inputs(spark, odd_dir)
    # A contacts table without its columns makes the classify stage fail after two commits.
    broken = good.with_table("contacts", spark.createDataFrame([(1,)], "customer_key_missing int"))
    with pytest.raises(StageFailed):
        daily_run(broken, DEFAULT, folder)
    assert storage.committed(spark, f"{folder}/ledger_assign")
    assert storage.committed(spark, f"{folder}/ledger_refine")
    assert not storage.committed(spark, f"{folder}/ledger_risk")
    resumed = daily_run(Inputs(spark, odd_dir), DEFAULT, folder)
    fresh = daily_run(Inputs(spark, odd_dir), DEFAULT, tempfile.mkdtemp(prefix="daily-"))
    assert _same_rows(resumed.result, fresh.result, RESULT_COLS)
    ledger_cols = ["case_id", "analyst", "route_group", "phase", "origin", "reason", "risk"]
    assert _same_rows(resumed.ledger_final, fresh.ledger_final, ledger_cols)
    assert len(resumed.result.inputFiles()) <= 8


def test_scorecard_sums_to_totals_and_totals_has_one_row(spark, small_dir):
    i = Inputs(spark, small_dir)
    c = classified_table(classify(i, i.ledger, DEFAULT))
    fam = report.report_family(c, i.processes, DEFAULT)
    card = report.sla_scorecard(fam, DEFAULT)
    sums = card.agg(*[F.sum(n).alias(n) for n in ("total", "on_time", "due_tomorrow", "due_today", "overdue")]).first()
    tot = report.sla_totals(c).collect()
    assert len(tot) == 1
    assert all(tot[0][n] == sums[n] for n in ("total", "on_time", "due_tomorrow", "due_today", "overdue"))
    positions = [r["position"] for r in card.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))
    empty = report.sla_totals(c.limit(0)).collect()
    assert len(empty) == 1 and all(v == 0 for v in empty[0])


def test_quantiles_are_within_one_percent_of_exact_rank(spark, mid_dir):
    i = Inputs(spark, mid_dir)
    q = {r["process_id"]: r for r in analytics.business_age_quantiles(i.cases, i.processes, DEFAULT).collect()}
    ages = i.cases.filter(case_flags()["is_open"]).select(
        "process_id", business_days_between(F.to_date("started_at"), today(DEFAULT), DEFAULT).alias("a")).collect()
    groups: dict[int, list[int]] = {}
    for r in ages:
        groups.setdefault(r["process_id"], []).append(r["a"])
    for pid, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert q[pid]["n_open"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = max(math.ceil(p * n), 1)
            slack = max(math.ceil(0.01 * n), 1)
            ranks = [k + 1 for k, v in enumerate(vals) if v == q[pid][col]]
            assert any(abs(rk - target) <= slack for rk in ranks), (pid, col)


def test_hiding_switch_off_keeps_every_worklist_case(spark, small_dir):
    i = Inputs(spark, small_dir)
    on = classify(i, i.ledger, DEFAULT)
    off = classify(i, i.ledger, DEFAULT.with_(hide_departing=False))
    assert off.visible.count() == on.wide.count()
    assert on.visible.count() <= off.visible.count()


def test_schema_errors_name_the_column(spark, small_dir):
    bad = spark.createDataFrame([(1,)], "case_id int")
    with pytest.raises(SchemaError, match="case_id"):
        check_schema(bad, "cases", SCHEMAS["cases"])


def test_open_steps_come_before_steps_without_an_end(spark):
    start = dt.datetime(2025, 3, 1, 9, 0)
    later, opened = start + dt.timedelta(days=1), dt.datetime(1900, 1, 1)
    steps = [(1, 5, 11, "WORK", start, None, opened), (1, 6, 12, "WORK", later, None, None),
             (2, 5, 11, "WORK", start, None, None), (2, 6, 12, "WORK", later, None, None)]
    activities = spark.createDataFrame([(*s, None, None) for s in steps], SCHEMAS["activities"])
    agents = spark.createDataFrame([(11, "Ana"), (12, "Bia")], SCHEMAS["agents"])
    roster = spark.createDataFrame([("G", "ANA", "ACTIVE", None), ("G", "BIA", "ACTIVE", None)], SCHEMAS["roster"])
    rows = handler_history(activities, agents, roster, spark.createDataFrame([], SCHEMAS["ledger"]), DEFAULT).collect()
    assert {r.case_id: (r.last_handler, r.handler_open) for r in rows} == {1: ("Ana", True), 2: ("Bia", False)}


def test_a_stopped_ledger_backfill_goes_on_to_the_same_ledger(spark, odd_dir):
    i, clocks = Inputs(spark, odd_dir), ("2025-02-20 12:00:00", "2025-03-10 12:00:00")
    folder = tempfile.mkdtemp(prefix="backfill-")
    first = backfill_ledger(i, DEFAULT, clocks[:1], folder)
    ledger = backfill_ledger(i, DEFAULT, clocks, folder)
    whole = backfill_ledger(i, DEFAULT, clocks, tempfile.mkdtemp(prefix="backfill-"))
    assert _same_rows(ledger, whole, ledger.columns)
    assert ledger.count() == ledger.select("case_id").distinct().count() > first.count() > 0
    # Cases that the first run assigned keep their time; later ones have the second run's.
    stamps = {str(r.assigned_at) for r in ledger.select("assigned_at").distinct().collect()}
    assert stamps == {"2025-02-20 15:00:00", "2025-03-10 15:00:00"}
    assert first.join(ledger, ["case_id", "assigned_at"], "left_anti").count() == 0
