"""Rebuilds a lost ledger by replaying the assignment stage over past days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.times import SENTINEL_DATE, run_time
from casework.plans.assign_stage import assign_ledger, public_ledger
from casework.sources.tables import SCHEMAS, Inputs, empty_table


def inputs_as_of(inputs: Inputs, cfg: Config) -> Inputs:
    """The tables as they stood at the clock of ``cfg``: without later cases, steps and roster loads,
    and with everything still open that ended later. Tables without times are taken whole."""
    clock, still_open = (F.lit(t).cast("timestamp_ntz") for t in (cfg.clock_local, SENTINEL_DATE))

    def then(table: DataFrame, *ends: str) -> DataFrame:
        return table.filter(F.col("started_at") <= clock).withColumns(
            {c: F.when(F.col(c) > clock, still_open).otherwise(F.col(c)) for c in ends})

    return inputs.with_table("cases", then(inputs.cases, "ended_at", "cancelled_at")).with_table(
        "activities", then(inputs.activities, "ended_at")).with_table(
        "roster", inputs.roster.filter(F.col("loaded_at") <= run_time(cfg)))


def backfill_ledger(inputs: Inputs, cfg: Config, clocks: Sequence[str], folder: str) -> DataFrame:
    """The ledger after one assignment run per clock (local time, ascending), each on the ledger that the
    one before left, beginning with an empty one.

    Every run commits its ledger under ``folder``. Called again with the same folder, it goes on from the
    last committed one.
    """
    ledger = empty_table(inputs.spark, SCHEMAS["ledger"])
    for clock in clocks:
        at = cfg.with_(clock_local=clock)
        store = f"{folder}/{clock.replace(':', '').replace(' ', 'T')}"
        ledger = public_ledger(assign_ledger(inputs_as_of(inputs, at), at, ledger, store=store))
    return ledger
