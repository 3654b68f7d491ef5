"""Assignment stage: give each open home-team case an owner and record it in the ledger.

Four passes run in order, each on the ledger the previous pass left:

1. returning: back to the last handler when active or paused in the case's group;
2. current holder: to the agent holding the current activity when active or paused;
3. round robin: deal the rest over active analysts ordered by open-case load;
4. handover: move open cases of analysts marked 'REASSIGN' to active analysts.

Passes 1-3 insert rows (existing rows win); pass 4 updates matched rows only. Dealing
numbers cases inside a queue in parallel id ranges, so a large queue is not one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.relational import number_rows, slot_of
from casework.functions.text import clean_name, fold_name
from casework.functions.times import run_time
from casework.operators.activity import (
    case_activity_facts,
    current_from_facts,
    last_handler_from_facts,
    route_group_from_facts,
)
from casework.operators.cases import open_case_ids
from casework.operators.roster import active_slots, latest_roster
from casework.sources.storage import materialize
from casework.sources.tables import LEDGER_COLUMNS, Inputs, dim

PASS_COLUMNS = ["case_id", "route_group", "analyst", "phase", "origin", "reason", "assigned_at", "updated_at"]


@dataclass
class RoutingFacts:
    """Per-case facts every pass needs, derived once from the inputs."""

    open_ids: DataFrame
    current: DataFrame
    groups: DataFrame
    handlers: DataFrame
    roster_now: DataFrame

    @classmethod
    def derive(cls, inputs: Inputs, cfg: Config, folder: str | None = None) -> RoutingFacts:
        """Derives the facts; with ``folder``, the per-case activity facts are written there
        once (one aggregate over the activity log) and the picks read that snapshot."""
        facts = case_activity_facts(inputs.activities, inputs.activity_types, inputs.teams, inputs.processes,
                                    inputs.agents, cfg)
        if folder:
            facts = materialize(facts, f"{folder}/case_activity_facts")
        return cls(
            open_ids=open_case_ids(inputs.cases),
            current=current_from_facts(facts, cfg),
            groups=route_group_from_facts(facts, inputs.processes, inputs.cases, inputs.complements, cfg),
            handlers=last_handler_from_facts(facts),
            roster_now=latest_roster(inputs.roster),
        )

    def materialize(self, folder: str) -> RoutingFacts:
        """Writes the derived per-case facts once under ``folder`` so every pass scans them."""
        return RoutingFacts(
            open_ids=self.open_ids,
            current=self.current,
            groups=materialize(self.groups, f"{folder}/route_group"),
            handlers=self.handlers,
            roster_now=self.roster_now,
        )


def eligible_cases(facts: RoutingFacts, ledger: DataFrame) -> DataFrame:
    """Open cases whose current activity is home-team work, with a route group, and no
    ledger row yet."""
    cur = facts.current.filter(F.col("is_home")).select("case_id", F.col("agent").alias("current_agent"))
    return (
        facts.open_ids.join(cur, "case_id")
        .join(facts.groups.filter(F.col("route_group").isNotNull()), "case_id")
        .join(ledger.select("case_id"), "case_id", "left_anti")
    )


def _stamp(df: DataFrame, analyst: Column, phase: str, origin: str, reason: Column, cfg: Config) -> DataFrame:
    return df.select(
        "case_id", "route_group", analyst.alias("analyst"), F.lit(phase).alias("phase"),
        F.lit(origin).alias("origin"), reason.cast("string").alias("reason"),
        run_time(cfg).alias("assigned_at"), run_time(cfg).alias("updated_at"),
    )


def _available(roster_now: DataFrame) -> DataFrame:
    return roster_now.filter(
        F.col("status").isin("ACTIVE", "PAUSED") & F.col("analyst").isNotNull() & F.col("route_group").isNotNull()
    )


def assign_returning(facts: RoutingFacts, eligible: DataFrame, cfg: Config) -> DataFrame:
    """Pass 1: the last handler takes the case back when a newest-roster row has them
    'ACTIVE' or 'PAUSED' in exactly the case's group (exact name, no folding)."""
    pairs = _available(facts.roster_now).select(
        F.col("route_group").alias("_g"), F.col("analyst").alias("_a")
    ).distinct()
    c = eligible.join(facts.handlers.select("case_id", "handler"), "case_id")
    hit = c.join(dim(pairs), (F.col("route_group") == F.col("_g")) & (F.col("handler") == F.col("_a")), "left_semi")
    return _stamp(hit, F.col("handler"), "RETURN", "LAST_HANDLER", F.lit(None), cfg)


def assign_current_holder(facts: RoutingFacts, eligible: DataFrame, cfg: Config) -> DataFrame:
    """Pass 2: the agent holding the current activity takes the case when 'ACTIVE' or
    'PAUSED' in exactly the case's group (clean name match); the agents table's spelling is
    kept and the reason names the agent."""
    pairs = _available(facts.roster_now).select(
        F.col("route_group").alias("_g"), clean_name("analyst").alias("_a")
    ).distinct()
    c = eligible.filter(
        F.col("current_agent").isNotNull() & (clean_name("current_agent") != cfg.unknown_text)
    ).withColumn("_ck", clean_name("current_agent"))
    hit = c.join(dim(pairs), (F.col("route_group") == F.col("_g")) & (F.col("_ck") == F.col("_a")), "left_semi")
    reason = F.concat(F.lit("Kept with the agent holding its current activity: "), F.col("current_agent"))
    return _stamp(hit, F.col("current_agent"), "RETURN", "CURRENT_HOLDER", reason, cfg)


def analyst_workload(ledger: DataFrame, open_ids: DataFrame, roster_now: DataFrame) -> DataFrame:
    """Open-case load of each active analyst slot per folded group, with the group's mean
    load, size and each slot's dealing position (load, then name, ascending).

    Load counts ledger rows of open cases by folded group and clean analyst, whichever team
    holds the case now. The slot table is bounded by the roster, so its window is small.
    """
    slots = active_slots(roster_now)
    loads = ledger.join(open_ids, "case_id", "left_semi").groupBy(
        fold_name("route_group").alias("group_key"), clean_name("analyst").alias("analyst_key")
    ).agg(F.count(F.lit(1)).alias("load"))
    w = slots.join(loads, ["group_key", "analyst_key"], "left").withColumn(
        "load", F.coalesce(F.col("load"), F.lit(0)).cast("long")
    )
    grp = Window.partitionBy("group_key")
    order = Window.partitionBy("group_key").orderBy(F.col("load"), F.col("analyst_key"))
    return w.select(
        "group_key", "analyst_key", "load",
        F.avg("load").over(grp).alias("mean_load"),
        F.count(F.lit(1)).over(grp).cast("int").alias("group_size"),
        F.row_number().over(order).cast("int").alias("position"),
        "spelling",
    )


def _deal(cands: DataFrame, workload: DataFrame, cfg: Config) -> DataFrame:
    """Numbers candidates by case id inside their folded group and gives case k the slot at
    position (k - 1) mod size + 1. Groups without slots get no rows."""
    numbered = number_rows(cands, [F.col("case_id")], ["group_key"])
    sizes = workload.select("group_key", "group_size").distinct()
    with_pos = numbered.join(dim(sizes), "group_key").withColumn(
        "position", slot_of(F.col("k"), F.col("group_size"))
    )
    return with_pos.join(dim(workload.drop("group_size")), ["group_key", "position"])


def _mean_text(c: Column) -> Column:
    return F.round(c.cast("decimal(30,10)"), 2).cast("decimal(30,2)").cast("string")


def assign_new_round_robin(facts: RoutingFacts, eligible: DataFrame, ledger: DataFrame, cfg: Config) -> DataFrame:
    """Pass 3: deal remaining eligible cases over active analysts in load order, cycling by
    case id. Load sets only the order; this is not levelling. The reason states load and
    mean when the slot's load is below its group's mean."""
    wl = analyst_workload(ledger, facts.open_ids, facts.roster_now)
    cands = eligible.withColumn("group_key", fold_name("route_group"))
    dealt = _deal(cands, wl, cfg)
    reason = F.when(
        F.col("load") < F.col("mean_load"),
        F.concat(F.lit("Dealt while below the group mean: load "), F.col("load").cast("string"),
                 F.lit(" vs mean "), _mean_text(F.col("mean_load"))),
    )
    return _stamp(dealt, F.col("spelling"), "NEW", "ROUND_ROBIN", reason, cfg)


def reassign_departing(facts: RoutingFacts, ledger: DataFrame, cfg: Config) -> DataFrame:
    """Pass 4: open home-team cases owned by an analyst marked 'REASSIGN' in the ledger's
    group (whose folded group still equals the case's route group) are dealt over the
    active slots as in pass 3. A case dealt back to its owner is skipped but uses its slot.
    The new analyst is the slot's clean name; the first assignment time is kept."""
    leaving = facts.roster_now.filter(
        (F.col("status") == "REASSIGN") & F.col("analyst").isNotNull() & F.col("route_group").isNotNull()
    ).select(fold_name("route_group").alias("group_key"), clean_name("analyst").alias("_owner_key")).distinct()
    cur = facts.current.filter(F.col("is_home")).select("case_id")
    cands = (
        ledger.join(facts.open_ids, "case_id", "left_semi")
        .join(cur, "case_id", "left_semi")
        .join(facts.groups.select("case_id", F.col("route_group").alias("_case_group")), "case_id")
        .filter(fold_name("route_group") == fold_name("_case_group"))
        .withColumns({"group_key": fold_name("route_group"), "_owner_key": clean_name("analyst")})
        .join(dim(leaving), ["group_key", "_owner_key"], "left_semi")
    )
    wl = analyst_workload(ledger, facts.open_ids, facts.roster_now)
    dealt = _deal(
        cands.select("case_id", "group_key", "_owner_key",
                     F.col("analyst").alias("previous_analyst"), F.col("route_group"),
                     F.col("phase").alias("_old_phase"), F.col("origin").alias("_old_origin"),
                     "assigned_at"),
        wl, cfg,
    ).filter(F.col("analyst_key") != F.col("_owner_key"))

    def txt(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("NULL"))

    reason = F.concat(
        F.lit("Handed over from "), txt("previous_analyst"), F.lit(" (phase "), txt("_old_phase"),
        F.lit(", origin "), txt("_old_origin"), F.lit(", group "), txt("route_group"), F.lit(")"),
    )
    return dealt.select(
        "case_id", "route_group", F.col("analyst_key").alias("analyst"), "previous_analyst",
        F.lit("REASSIGNED").alias("phase"), F.lit("REBALANCE").alias("origin"), reason.alias("reason"),
        "assigned_at", run_time(cfg).alias("updated_at"),
    )


def as_ledger_rows(pass_rows: DataFrame) -> DataFrame:
    return pass_rows.select(*[c for c in PASS_COLUMNS], F.lit(None).cast("string").alias("risk")).select(*LEDGER_COLUMNS)


def plain_round_robin(facts: RoutingFacts, cfg: Config) -> DataFrame:
    """Plain deal of open routed cases over active analysts by name, ignoring load and the
    ledger: per exact group, case k (by id) gets analyst (k - 1) mod n + 1 in binary name
    order; NULL when the group has no active analyst."""
    cands = facts.open_ids.join(facts.groups.filter(F.col("route_group").isNotNull()), "case_id")
    numbered = number_rows(cands, [F.col("case_id")], ["route_group"])
    names = facts.roster_now.filter(
        (F.col("status") == "ACTIVE") & F.col("analyst").isNotNull() & F.col("route_group").isNotNull()
    ).select("route_group", "analyst").distinct()
    ranked = names.select(
        "route_group", "analyst",
        F.row_number().over(Window.partitionBy("route_group").orderBy("analyst")).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("route_group")).alias("n"),
    )
    sizes = ranked.select("route_group", "n").distinct()
    j = numbered.join(dim(sizes), "route_group", "left").withColumn(
        "position", slot_of(F.col("k"), F.coalesce(F.col("n"), F.lit(0)))
    )
    return j.join(dim(ranked.drop("n")), ["route_group", "position"], "left").select(
        "case_id", "route_group", "analyst"
    )


