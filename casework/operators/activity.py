"""Per-case picks over the activity log: current activity, route group, last handler,
handler history and the worklist activity.

Every pick is a grouped max/min over a struct of sort keys, so each task pre-reduces its
rows before the shuffle by case id. Dimensions are broadcast, so a hot agent holding a large
share of all rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.config import Config
from casework.functions.text import fold_name
from casework.functions.times import is_sentinel, is_set
from casework.sources.tables import dim


def step_types(activity_types: DataFrame, teams: DataFrame, processes: DataFrame | None = None) -> DataFrame:
    """Step types whose team exists, with team name and (when given) the type's process name."""
    t = activity_types.join(teams.select("team_id", "team"), "team_id")
    if processes is not None:
        t = t.join(processes.select("process_id", "process"), "process_id", "left")
    else:
        t = t.withColumn("process", F.lit(None).cast("string"))
    return t


def home_types(activity_types, teams, processes, cfg: Config) -> DataFrame:
    """Step types performed by the home team (exact team name)."""
    return step_types(activity_types, teams, processes).filter(F.col("team") == cfg.home_team)


def case_activity_facts(activities, activity_types, teams, processes, agents, cfg: Config) -> DataFrame:
    """Per case, from one grouped aggregate over the activity log: the current open step,
    the home-team process name that sorts first (NULL first) and the last handler.

    One shuffle of the activities serves all three picks; a query that reads only one of
    them gets the others pruned from the aggregate by the optimizer.
    """
    types = dim(step_types(activity_types, teams, processes).select("type_id", "team", "process"))
    a = activities.join(types, "type_id", "left")
    if agents is not None:
        a = a.join(dim(agents.select("agent_id", "agent", F.lit(True).alias("_known"))), "agent_id", "left")
    else:
        a = a.withColumns({"agent": F.lit(None).cast("string"), "_known": F.lit(None).cast("boolean")})
    home = F.coalesce(F.col("team") == cfg.home_team, F.lit(False))
    is_open = F.coalesce(is_sentinel("ended_at"), F.lit(False)) & F.col("team").isNotNull()
    handled = (
        is_set("ended_at") & F.col("description").isNotNull() & (F.col("description") != cfg.opening_step)
        & home & F.col("_known").isNotNull()
    )
    cur = F.struct(
        F.col("started_at").alias("started_at"), F.col("type_id").alias("type_id"), F.col("agent_id").alias("agent_id"),
        F.col("due_at").alias("due_at"), F.col("team").alias("team"), F.col("agent").alias("agent"),
    )
    last = F.struct(
        F.col("ended_at").alias("ended_at"), F.col("type_id").alias("type_id"), F.col("agent_id").alias("agent_id"),
        F.col("agent").alias("agent"),
    )
    agg = a.groupBy("case_id").agg(
        F.max(F.when(is_open, cur)).alias("cur"),
        F.max(home).alias("has_home"),
        F.max(F.when(home, F.col("process").isNull())).alias("_null_process"),
        F.min(F.when(home, F.col("process"))).alias("_min_process"),
        F.max(F.when(handled, last)).alias("last"),
    )
    return agg.select(
        "case_id", "cur", "has_home",
        F.when(F.col("has_home") & ~F.col("_null_process"), F.col("_min_process")).alias("home_process"),
        "last",
    )


def current_from_facts(facts: DataFrame, cfg: Config) -> DataFrame:
    return facts.filter(F.col("cur").isNotNull()).select(
        "case_id", "cur.type_id", "cur.agent_id", "cur.agent", "cur.team", "cur.started_at", "cur.due_at",
        F.coalesce(F.col("cur.team") == cfg.home_team, F.lit(False)).alias("is_home"),
    )


def route_group_from_facts(facts: DataFrame, processes, cases, complements, cfg: Config) -> DataFrame:
    """The routed process name when some process below the routed limit carries exactly it,
    else the case's complement name."""
    first = facts.filter(F.col("has_home")).select("case_id", F.col("home_process").alias("process"))
    routed = processes.filter(F.col("process_id") < cfg.routed_process_below).select(
        F.col("process").alias("_routed")
    ).distinct()
    comp = cases.select("case_id", "complement_id").join(
        dim(complements.select("complement_id", "complement")), "complement_id", "left"
    ).select("case_id", "complement")
    j = first.join(dim(routed), F.col("process") == F.col("_routed"), "left").join(comp, "case_id", "left")
    group = F.when(F.col("_routed").isNotNull(), F.col("process")).otherwise(F.col("complement"))
    return j.select("case_id", group.alias("route_group"))


def last_handler_from_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("last").isNotNull()).select(
        "case_id", "last.agent_id", F.col("last.agent").alias("handler"), "last.ended_at"
    )


def current_activity(activities, activity_types, teams, agents, cfg: Config) -> DataFrame:
    """Per case, the open activity now holding it.

    Open means an end time on the sentinel date (NULL is not open). The type and its team must
    exist; the agent need not. Latest start wins, then higher type, then higher agent with a
    NULL agent last. ``is_home`` is tested after the pick.
    """
    facts = case_activity_facts(activities, activity_types, teams, None, agents, cfg)
    return current_from_facts(facts, cfg)


def route_group(activities, activity_types, teams, processes, cases, complements, cfg: Config) -> DataFrame:
    """Per case with home-team work, the queue it belongs to.

    Over all home-team activities (open or closed), the type's process name that sorts first
    (NULL first). That name is the group when some routed process (id below the routed
    limit) carries exactly it; otherwise the case's complement name.
    """
    facts = case_activity_facts(activities, activity_types, teams, processes, None, cfg)
    return route_group_from_facts(facts, processes, cases, complements, cfg)


def last_handler(activities, activity_types, teams, agents, cfg: Config) -> DataFrame:
    """Per case, the known agent who last closed real home-team work: a closed, non-opening
    activity of a home-team type by an agent in the agents table. Latest end wins, then
    higher type, then higher agent."""
    facts = case_activity_facts(activities, activity_types, teams, None, agents, cfg)
    return last_handler_from_facts(facts)


def history_rows(activities, agents, roster_now, cfg: Config) -> DataFrame:
    """History steps: non-opening activities of any team, open or closed, by agents whose
    folded name is on the newest roster."""
    names = roster_now.filter(F.col("analyst").isNotNull()).select(fold_name("analyst").alias("_fk")).distinct()
    known = agents.filter(F.col("agent").isNotNull()).select("agent_id", "agent", fold_name("agent").alias("_fk"))
    on_roster = known.join(F.broadcast(names), "_fk", "left_semi")
    acts = activities.filter(F.col("description").isNotNull() & (F.col("description") != cfg.opening_step))
    return acts.join(dim(on_roster), "agent_id").withColumns({
        "is_closed": is_set("ended_at"),
        "is_open_step": F.coalesce(is_sentinel("ended_at"), F.lit(False)),
    })


def handler_history(activities, agents, roster_now, ledger, cfg: Config) -> DataFrame:
    """Per case with history: the last handler (closed steps by latest end, then open steps,
    then steps without an end; ties by start, type and agent descending), whether that step is open, the handler's
    latest close on the case, and the latest close by the ledger assignee (folded match).

    Two grouped passes: per (case, agent), then per case, so hot cases and agents are
    pre-reduced before each shuffle.
    """
    h = history_rows(activities, agents, roster_now, cfg)
    assignee = ledger.select("case_id", fold_name("analyst").alias("_ak"))
    h = h.join(assignee, "case_id", "left").withColumn("_mine", F.col("_fk") == F.col("_ak"))
    closed_end = F.when(F.col("is_closed"), F.col("ended_at"))
    order = F.struct(
        F.col("is_closed").alias("c"), closed_end.alias("e"), F.col("is_open_step").alias("o"),
        F.col("started_at").alias("s"), F.col("type_id").alias("t"), F.col("agent_id").alias("a"),
    )
    per_agent = h.groupBy("case_id", "agent_id", "agent").agg(
        F.max(order).alias("_best"),
        F.max(closed_end).alias("_agent_close"),
        F.max(F.when(F.col("_mine"), closed_end)).alias("_mine_close"),
        F.max(F.coalesce(F.col("_mine"), F.lit(False))).alias("_mine_any"),
    )
    per_case = per_agent.groupBy("case_id").agg(
        F.max(F.struct(
            F.col("_best").alias("k"), F.col("agent_id").alias("agent_id"), F.col("agent").alias("agent"),
            F.col("_agent_close").alias("close"),
        )).alias("_top"),
        F.max("_mine_close").alias("assignee_last_close"),
        F.max("_mine_any").alias("assignee_has_history"),
    )
    return per_case.select(
        "case_id",
        F.col("_top.agent").alias("last_handler"),
        F.col("_top.k.o").alias("handler_open"),
        F.col("_top.close").alias("last_handler_close"),
        "assignee_last_close",
        F.col("_top.agent_id").alias("last_handler_id"),
        "assignee_has_history",
    )


def last_handler_recent_steps(activities, agents, roster_now, ledger, cfg: Config) -> DataFrame:
    """The last handler's most recent history steps per case (start, type, end descending),
    exact duplicate rows once, ranked 1 to ``cfg.recent_steps``; an open step has no end."""
    hh = handler_history(activities, agents, roster_now, ledger, cfg).select(
        "case_id", F.col("last_handler_id").alias("agent_id")
    )
    h = history_rows(activities, agents, roster_now, cfg).join(hh, ["case_id", "agent_id"], "left_semi")
    steps = h.drop("agent", "_fk", "is_closed", "is_open_step").distinct()
    w = Window.partitionBy("case_id").orderBy(
        F.col("started_at").desc(), F.col("type_id").desc(), F.col("ended_at").desc()
    )
    ranked = steps.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cfg.recent_steps)
    return ranked.select(
        "case_id", F.col("rank").cast("int").alias("rank"), "type_id", "started_at",
        F.when(is_set("ended_at"), F.col("ended_at")).alias("ended_at"),
    )


def worklist_activity(activities, activity_types, teams, processes, cfg: Config) -> DataFrame:
    """Per case, the open home-team activity of an allowed process that the worklist shows:
    process name first (NULL first), then later start, higher type, higher agent.

    A row-number filter of 1 plans as a group limit that keeps each task's best row per case
    before the shuffle, so long note texts travel once per case.
    """
    types = dim(
        home_types(activity_types, teams, processes, cfg)
        .filter(F.col("process_id") < cfg.worklist_process_below)
        .select("type_id", "process", "team")
    )
    acts = activities.filter(is_sentinel("ended_at")).join(types, "type_id")
    w = Window.partitionBy("case_id").orderBy(
        F.col("process").asc_nulls_first(), F.col("started_at").desc_nulls_last(), F.col("type_id").desc_nulls_last(),
        F.col("agent_id").desc_nulls_last(),
    )
    return acts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "case_id", "type_id", "agent_id", "process", "team", "description", "started_at", "due_at", "ended_at",
        "closing_note", "updated_at",
    )


def case_last_update(activities: DataFrame) -> DataFrame:
    """Latest load stamp over all activities of each case."""
    return activities.groupBy("case_id").agg(F.max("updated_at").alias("last_update"))
