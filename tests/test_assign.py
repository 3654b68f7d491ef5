"""Assignment stage: hand-built examples of the dealing rules and the laws of the stage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casework.config import DEFAULT
from casework.functions.relational import number_rows
from casework.functions.text import clean_name, fold_name
from casework.operators.assign import RoutingFacts, analyst_workload, assign_new_round_robin, reassign_departing
from casework.operators.cases import open_case_ids
from casework.operators.roster import latest_roster
from casework.plans.assign_stage import CHANGED, assign_ledger
from casework.sources.tables import SCHEMAS, Inputs

NOW = dt.datetime(2025, 3, 11, 9, 0, tzinfo=dt.timezone.utc)
OPEN = dt.datetime(1900, 1, 1)
T0 = dt.datetime(2025, 3, 1, 9, 0)


def _roster(spark, rows):
    return spark.createDataFrame([(g, a, s, NOW) for g, a, s in rows], SCHEMAS["roster"])


def _cases(spark, ids):
    return spark.createDataFrame(
        [(i, 1101, 1, "1", "X", "t", T0, None, OPEN, OPEN) for i in ids], SCHEMAS["cases"]
    )


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(c, a, g, p, o, NOW, NOW, None, None) for c, a, g, p, o in rows], SCHEMAS["ledger"]
    )


def test_round_robin_deals_in_load_order(spark):
    # Loads A=2, B=0, C=0; new cases 10-13 go B, C, A, B.
    roster = _roster(spark, [("G", "A", "ACTIVE"), ("G", "B", "ACTIVE"), ("G", "C", "ACTIVE"), ("G", "P", "PAUSED")])
    ledger = _ledger(spark, [(1, "A", "G", "NEW", "ROUND_ROBIN"), (2, "A", "G", "NEW", "ROUND_ROBIN")])
    cases = _cases(spark, [1, 2, 10, 11, 12, 13])
    facts = RoutingFacts(open_ids=open_case_ids(cases), current=None, groups=None, handlers=None, roster_now=roster)
    eligible = spark.createDataFrame([(i, "G", None) for i in (10, 11, 12, 13)],
                                     "case_id long, route_group string, current_agent string")
    out = {r["case_id"]: r for r in assign_new_round_robin(facts, eligible, ledger, DEFAULT).collect()}
    assert {k: v["analyst"] for k, v in out.items()} == {10: "B", 11: "C", 12: "A", 13: "B"}
    assert out[12]["reason"] is None
    assert "0.67" in out[10]["reason"] and "0.67" in out[13]["reason"]


def test_folded_group_matches_accents(spark):
    roster = _roster(spark, [("negociacao", "Ana", "ACTIVE")])
    ledger = _ledger(spark, [])
    cases = _cases(spark, [5])
    facts = RoutingFacts(open_ids=open_case_ids(cases), current=None, groups=None, handlers=None, roster_now=roster)
    eligible = spark.createDataFrame([(5, "NEGOCIAÇÃO", None)], "case_id long, route_group string, current_agent string")
    out = assign_new_round_robin(facts, eligible, ledger, DEFAULT).collect()
    assert [(r["analyst"], r["route_group"]) for r in out] == [("Ana", "NEGOCIAÇÃO")]


def test_reassign_deals_departing_cases_and_keeps_assignment_time(spark):
    # R owns 20-22 and must hand over; active loads A=3, B=1: 20 -> B, 21 -> A, 22 -> B.
    roster = _roster(spark, [("G", "R", "REASSIGN"), ("G", "A", "ACTIVE"), ("G", "B", "ACTIVE")])
    rows = [(20, "R", "G", "NEW", "ROUND_ROBIN"), (21, "R", "G", "NEW", "ROUND_ROBIN"), (22, "R", "G", "NEW", "ROUND_ROBIN")]
    rows += [(30 + i, "A", "G", "NEW", "ROUND_ROBIN") for i in range(3)] + [(40, "B", "G", "NEW", "ROUND_ROBIN")]
    ledger = _ledger(spark, rows)
    cases = _cases(spark, [20, 21, 22, 30, 31, 32, 40])
    current = spark.createDataFrame([(c, True) for c in (20, 21, 22)], "case_id long, is_home boolean")
    groups = spark.createDataFrame([(c, "G") for c in (20, 21, 22)], "case_id long, route_group string")
    facts = RoutingFacts(open_ids=open_case_ids(cases), current=current, groups=groups, handlers=None, roster_now=roster)
    out = {r["case_id"]: r for r in reassign_departing(facts, ledger, DEFAULT).collect()}
    assert {k: v["analyst"] for k, v in out.items()} == {20: "B", 21: "A", 22: "B"}
    assert all(v["assigned_at"] == NOW.replace(tzinfo=None) and v["previous_analyst"] == "R" for v in out.values())
    assert all(v["phase"] == "REASSIGNED" and v["origin"] == "REBALANCE" for v in out.values())


def test_numbering_matches_a_plain_window_and_splits_a_large_group(spark):
    # One far-off id must not squeeze the others into one range.
    rows = spark.range(20000).select((F.col("id") % 10 == 0).cast("string").alias("g"), F.col("id").alias("case_id"))
    rows = rows.union(spark.createDataFrame([("false", 10**15)], "g string, case_id long"))
    got = {(r.g, r.case_id): r.k for r in number_rows(rows, [F.col("case_id")], ["g"]).collect()}
    want = rows.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("case_id")))
    assert got == {(r.g, r.case_id): r.k for r in want.collect()}
    whole = number_rows(rows, [F.desc("case_id")], name="place", kind="long")
    assert whole.columns == ["g", "case_id", "place"]
    ids = [r.case_id for r in whole.orderBy("place").collect()]
    assert ids == sorted(ids, reverse=True)
    assert whole.agg(F.min("place"), F.max("place"), F.count_distinct("place")).first() == (1, 20001, 20001)
    ranges = rows.repartitionByRange(8, "g", "case_id").groupBy(F.spark_partition_id()).count()
    assert ranges.agg(F.max("count")).first()[0] < 5000


@pytest.fixture(scope="module")
def assigned(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    first = assign_ledger(inputs, DEFAULT)
    return inputs, first


def test_one_row_per_case(assigned):
    _, ledger = assigned
    assert ledger.count() == ledger.select("case_id").distinct().count()


def test_rerun_changes_nothing(spark, assigned):
    inputs, ledger = assigned
    again = assign_ledger(inputs, DEFAULT, ledger=ledger.drop(CHANGED))
    assert again.filter(F.col(CHANGED)).count() == 0
    assert again.count() == ledger.count()


def test_existing_rows_are_kept(assigned):
    inputs, ledger = assigned
    old = inputs.ledger
    unchanged = ledger.filter(~F.col(CHANGED)).drop(CHANGED)
    changed_ids = ledger.filter(F.col(CHANGED)).select("case_id")
    assert old.exceptAll(unchanged).join(changed_ids, "case_id", "left_anti").count() == 0


def test_paused_analysts_get_no_dealt_case(assigned):
    inputs, ledger = assigned
    roster_now = latest_roster(inputs.roster)
    paused_only = roster_now.groupBy(fold_name("route_group").alias("g"), clean_name("analyst").alias("a")).agg(
        F.max(F.col("status") == "ACTIVE").alias("active"))
    dealt = ledger.filter(F.col(CHANGED) & F.col("origin").isin("ROUND_ROBIN", "REBALANCE")).select(
        fold_name("route_group").alias("g"), clean_name("analyst").alias("a"))
    bad = dealt.join(paused_only.filter(~F.col("active")), ["g", "a"], "left_semi")
    assert bad.count() == 0


def test_new_deals_are_level_within_a_group(assigned):
    _, ledger = assigned
    per = ledger.filter(F.col(CHANGED) & (F.col("origin") == "ROUND_ROBIN")).groupBy(
        fold_name("route_group").alias("g"), F.col("analyst")).count()
    spread = per.groupBy("g").agg((F.max("count") - F.min("count")).alias("d")).collect()
    assert all(r["d"] <= 1 for r in spread)


def test_assignment_time_never_changes(assigned):
    inputs, ledger = assigned
    old = inputs.ledger.select("case_id", F.col("assigned_at").alias("old"))
    j = ledger.join(old, "case_id")
    assert j.filter(F.col("assigned_at") != F.col("old")).count() == 0


def test_workload_positions_are_dense(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    wl = analyst_workload(inputs.ledger, open_case_ids(inputs.cases), latest_roster(inputs.roster))
    for r in wl.groupBy("group_key").agg(F.max("position").alias("m"), F.max("group_size").alias("n"),
                                          F.count(F.lit(1)).alias("c")).collect():
        assert r["m"] == r["n"] == r["c"]
