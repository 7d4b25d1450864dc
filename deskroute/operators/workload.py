"""Agent workload: loads, idle agents, capacity and the next pick.

Loads come from :mod:`deskroute.functions.ledger`. The pool-level report
(:func:`capacity_status`) is informational only; assignment always tests each
agent's own load against the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.ledger import (
    active_assignments,
    agent_loads,
    requests_in_state,
)
from deskroute.schemas import ASSIGNED


def agent_load(agents: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(agent_id, load)`` for every agent; zero when idle."""
    return agent_loads(agents, active_assignments(ledger))


def agents_under_cap(agents: DataFrame, ledger: DataFrame, cap: int) -> DataFrame:
    """Agents whose load is strictly below the cap, idle agents included."""
    return agent_load(agents, ledger).filter(F.col("load") < F.lit(cap))


def agent_utilization(agents: DataFrame, ledger: DataFrame, cap: int) -> DataFrame:
    """Each agent's load against the cap, flagging agents over it."""
    return agent_load(agents, ledger).select(
        "agent_id",
        "load",
        F.lit(cap).cast("long").alias("cap"),
        (F.col("load") / F.nullif(F.lit(cap), F.lit(0))).cast("double").alias("utilization"),
        (F.col("load") > F.lit(cap)).alias("over_cap"),
    )


def workload_totals(agents: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: distinct active requests (whatever their agent) and agent rows."""
    # One aggregation over both inputs, tagged by origin, gives both counts in one row.
    active = requests_in_state(ledger, ASSIGNED).select(F.lit(True).alias("_active"))
    pool = agents.select(F.lit(False).alias("_active"))
    return active.unionByName(pool).agg(
        F.count_if(F.col("_active")).alias("active"),
        F.count_if(~F.col("_active")).alias("agents"),
    )


def capacity_status(agents: DataFrame, ledger: DataFrame, cap: int) -> DataFrame:
    """Classify the pool by total active work; a report, never a gate."""
    totals = workload_totals(agents, ledger)
    per_agent = F.floor(F.try_divide(F.col("active"), F.col("agents")))
    return totals.select(
        "active",
        "agents",
        F.when(F.col("agents") == 0, "no agents")
        .when(F.col("agents") > F.col("active"), "free agents")
        .when(per_agent < F.lit(cap), "under cap")
        .otherwise("saturated")
        .alias("status"),
    )


def idle_agents(agents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Agents holding no active request, with their stored names.

    Active rows with a null agent are ignored rather than hiding everyone, as a
    ``NOT IN`` over them would.
    """
    busy = active_assignments(ledger).filter(F.col("agent_id").isNotNull())
    return agents.join(busy.select("agent_id"), "agent_id", "left_anti").select(
        "agent_id", "name"
    )


def agent_assignments(agents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every agent with each active request; agents without any get one null row.

    The active rows are filtered before the outer join, so idle agents survive.
    """
    active = active_assignments(ledger).filter(F.col("agent_id").isNotNull())
    return agents.select("agent_id").join(active, "agent_id", "left").select(
        "agent_id", "request_id"
    )


def first_idle_agent(agents: DataFrame, ledger: DataFrame, seed: int | None = None) -> DataFrame:
    """One idle agent: the lowest id, or with ``seed`` a pseudo-random but repeatable pick.

    The seeded order ranks idle agents by ``md5(seed:agent_id)``, so the same
    seed always picks the same agent while different seeds spread the picks.
    No row when nobody is idle.
    """
    idle = agent_load(agents, ledger).filter(F.col("load") == 0)
    if seed is None:
        key = F.struct(F.col("agent_id"))
    else:
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("agent_id").cast("string")))
        key = F.struct(digest, F.col("agent_id"))
    return (
        idle.agg(F.min_by("agent_id", key).alias("agent_id"))
        .filter(F.col("agent_id").isNotNull())
    )


def least_loaded_agent(agents: DataFrame, ledger: DataFrame, cap: int) -> DataFrame:
    """The agent with the lowest load under the cap (lowest id on ties), with its load."""
    best = agents_under_cap(agents, ledger, cap).agg(
        F.min(F.struct("load", "agent_id")).alias("best")
    )
    return best.filter(F.col("best").isNotNull()).select("best.agent_id", "best.load")


def pick_agent(agents: DataFrame, ledger: DataFrame, cap: int) -> DataFrame:
    """Next agent for one request: idle first, else least loaded under the cap, else null.

    Fails when there are no agents at all.
    """
    loads = agent_load(agents, ledger)
    picked = loads.agg(
        F.count(F.lit(1)).alias("_agents"),
        F.min(F.when(F.col("load") < F.lit(cap), F.struct("load", "agent_id"))).alias("_best"),
    )
    return picked.select(
        F.when(F.col("_agents") == 0, F.raise_error(F.lit("no agents to pick from")))
        .otherwise(F.col("_best.agent_id"))
        .cast("long")
        .alias("agent_id")
    )
