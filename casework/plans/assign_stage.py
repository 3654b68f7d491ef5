"""The assignment stage as a log of committed changes.

Each pass reads the ledger as the earlier passes left it and writes only the rows that it inserts
or changes. The ledger itself is written once, at the end. A restarted run finds the changes of the
passes already committed and goes on from there, so it finishes to the same ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.relational import require_unique, update_matched
from casework.operators.assign import (
    RoutingFacts,
    as_ledger_rows,
    assign_current_holder,
    assign_new_round_robin,
    assign_returning,
    eligible_cases,
    reassign_departing,
)
from casework.sources import storage
from casework.sources.tables import LEDGER_COLUMNS, Inputs

PASSES = (1, 2, 3, 4)
CHANGED = "_changed"


def changes_of_pass(k: int, facts: RoutingFacts, ledger: DataFrame, cfg: Config) -> DataFrame:
    """The ledger rows that pass ``k`` inserts or, for the last one, changes."""
    if k == 4:
        moved = reassign_departing(facts, ledger, cfg)
        return update_matched(ledger.join(moved.select("case_id"), "case_id", "left_semi"), moved, "case_id",
                              ["analyst", "phase", "origin", "reason", "updated_at"])
    eligible = eligible_cases(facts, ledger)  # none of them has a ledger row
    if k == 1:
        return as_ledger_rows(assign_returning(facts, eligible, cfg))
    if k == 2:
        return as_ledger_rows(assign_current_holder(facts, eligible, cfg))
    return as_ledger_rows(assign_new_round_robin(facts, eligible, ledger, cfg))


def with_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """``ledger`` with the rows of ``changes`` in place of those of the same cases."""
    kept = ledger.join(changes.select("case_id"), "case_id", "left_anti")
    return kept.unionByName(changes.withColumn(CHANGED, F.lit(True)))


def assign_ledger(inputs: Inputs, cfg: Config, ledger: DataFrame | None = None,
                  passes=PASSES, store: str | None = None) -> DataFrame:
    """Runs the given passes in order over ``ledger`` (default: the input ledger).

    Returns the new ledger with a boolean ``_changed`` column marking rows this run inserted
    or updated. Each pass commits its changes under ``store/pass<k>`` (a fresh folder under
    the work folder by default); passes already committed there are skipped.
    """
    store = store or storage.new_run_dir(inputs.spark, "assign")
    facts = RoutingFacts.derive(inputs, cfg, f"{store}/facts").materialize(f"{store}/facts")
    base = ledger if ledger is not None else inputs.ledger
    flag = F.col(CHANGED) if CHANGED in base.columns else F.lit(False).alias(CHANGED)
    current = base.select(*LEDGER_COLUMNS, flag)
    for k in passes:
        path = f"{store}/pass{k}"
        if not storage.committed(inputs.spark, path):
            changes = changes_of_pass(k, facts, current.drop(CHANGED), cfg).select(*LEDGER_COLUMNS).persist()
            require_unique(changes, "case_id", f"pass {k}")
            storage.write_snapshot(changes, path)
            changes.unpersist()
        current = with_changes(current, inputs.spark.read.parquet(path))
    return storage.materialize(current, f"{store}/ledger-after-{passes[-1]}")


def public_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_COLUMNS)
