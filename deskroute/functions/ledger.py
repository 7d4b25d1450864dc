"""Reading the keyless assignment ledger.

The ledger has no key: pending rows repeat and a few assigned or finished rows
appear twice. Every job reads it through these views:

* a request's **state** is the highest ``state_id`` among its rows;
* its **reduced row** is the one with the highest state, then the lowest
  agent, then the earliest assignment time (nulls last at each step);
* an agent's **load** is the number of distinct requests in state 2 that
  carry its ``agent_id`` on a state-2 row.

All three are aggregations on ``request_id`` or ``agent_id``. Loads are combined
before they are shuffled, so a busy agent costs one row a task. A large ledger is
dealt out by request, to more tasks the more rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.joins import dealt_by
from deskroute.schemas import ASSIGNED, FINISHED, PENDING


def _by_request(ledger: DataFrame) -> DataFrame:
    """The rows of known requests; a large ledger is dealt out by request."""
    return dealt_by("request_id", ledger.filter(F.col("request_id").isNotNull()))[0]


def request_states(ledger: DataFrame) -> DataFrame:
    """``(request_id, state_id)``: the highest state of each request."""
    return (
        _by_request(ledger)
        .groupBy("request_id")
        .agg(F.max("state_id").alias("state_id"))
    )


def reduce_ledger(ledger: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per request: highest state, then lowest agent, then earliest time."""
    order = F.struct(
        F.col("state_id").isNull().cast("int"),
        (-F.col("state_id")),
        F.col("agent_id").isNull().cast("int"),
        F.col("agent_id"),
        F.col("assigned_at").isNull().cast("int"),
        F.col("assigned_at"),
    )
    aggs = [F.min_by(F.struct("agent_id", "state_id", "assigned_at"), order).alias("_r")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = (
        _by_request(ledger)
        .groupBy("request_id")
        .agg(*aggs)
        .select(
            "request_id",
            "_r.agent_id",
            "_r.state_id",
            "_r.assigned_at",
            *(["copies"] if with_copies else []),
        )
    )
    return out


def requests_in_state(ledger: DataFrame, state: int) -> DataFrame:
    """``request_id`` of every request whose state is ``state``."""
    return request_states(ledger).filter(F.col("state_id") == state).select("request_id")


def active_assignments(ledger: DataFrame) -> DataFrame:
    """Distinct ``(request_id, agent_id)`` of requests in state 2, from their state-2 rows."""
    active_ids = requests_in_state(ledger, ASSIGNED)
    return (
        ledger.filter(F.col("state_id") == ASSIGNED)
        .select("request_id", "agent_id")
        .join(active_ids, "request_id", "left_semi")
        .distinct()
    )


def loads_from_active(active: DataFrame) -> DataFrame:
    """``(agent_id, load)`` for agents holding at least one active request."""
    return (
        active.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.count(F.lit(1)).alias("load"))
    )


def agent_loads(agents: DataFrame, active: DataFrame) -> DataFrame:
    """``(agent_id, load)`` for every row of ``agents``; zero when idle.

    ``active`` holds distinct ``(request_id, agent_id)`` pairs of active work.
    """
    loads = loads_from_active(active)
    return (
        agents.select("agent_id")
        .join(loads, "agent_id", "left")
        .select("agent_id", F.coalesce("load", F.lit(0)).cast("long").alias("load"))
    )


def reduced_loads(reduced: DataFrame) -> DataFrame:
    """Active requests per agent in a reduced (one row per request) ledger."""
    return reduced.filter(F.col("state_id") == ASSIGNED).select("request_id", "agent_id")


__all__ = [
    "ASSIGNED",
    "FINISHED",
    "PENDING",
    "active_assignments",
    "agent_loads",
    "loads_from_active",
    "reduce_ledger",
    "reduced_loads",
    "request_states",
    "requests_in_state",
]
