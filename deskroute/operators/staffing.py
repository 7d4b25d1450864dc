"""Planning capacity: what another cap would do, and handing over departing agents' work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.clock import ts
from deskroute.functions.ledger import agent_loads, reduced_loads
from deskroute.functions.ranking import Ranked
from deskroute.operators.assignment import LEDGER_COLUMNS
from deskroute.operators.matching import assign_in_order, rank_queue
from deskroute.schemas import ASSIGNED, PENDING


def plan_caps(queue: Ranked, loads: DataFrame, caps: list[int]) -> DataFrame:
    """What a sweep of ``queue`` would do under each of ``caps``, without running any.

    Requests take slots in order of level, so their number and the histogram of
    loads tell how many are assigned and which agents end up full: those at or over
    the cap already, and one for each slot taken at the level just below it. The
    histogram has at most one row for each load up to the highest cap. Returns cap,
    assigned, waiting, oldest_waiting and full_agents.
    """
    top = max(caps)
    histogram = {
        load: n
        for load, n in loads.groupBy(F.least("load", F.lit(top)).alias("load")).agg(F.count("*")).collect()
    }

    def slots(cap: int) -> int:
        return sum(n * (cap - load) for load, n in histogram.items() if load < cap)

    rows = []
    for cap in caps:
        assigned = min(queue.total, slots(cap))
        open_agents = sum(n for load, n in histogram.items() if load < cap)
        filled = max(0, assigned - slots(cap - 1))
        full = sum(histogram.values()) - open_agents + min(filled, open_agents)
        rows.append((cap, assigned, queue.total - assigned, full))
    spark = loads.sparkSession
    plan = spark.createDataFrame(rows, "cap long, assigned long, waiting long, full_agents long")
    # The queue is in order of registration, so the first one left is the oldest.
    heads = queue.rows.filter(F.col("position").isin([assigned + 1 for _, assigned, _, _ in rows]))
    heads = heads.select((F.col("position") - 1).alias("assigned"), F.col("registered_at").alias("oldest_waiting"))
    return plan.join(heads, "assigned", "left").select("cap", "assigned", "waiting", "oldest_waiting", "full_agents")


def hand_over(
    reduced: DataFrame, requests: DataFrame, agents: DataFrame, departing: DataFrame, cap: int
) -> DataFrame:
    """Give the active requests of ``departing`` agents to the others under ``cap``, oldest first.

    Returns request_id, position, from_agent_id, agent_id, state_id and prior_load; a
    request that finds no room has no agent and state 1.
    """
    leaving = departing.select("agent_id").distinct()
    theirs = reduced.filter(F.col("state_id") == ASSIGNED).join(leaving, "agent_id", "left_semi")
    queue = rank_queue(
        theirs.select("request_id", F.col("agent_id").alias("from_agent_id")).join(
            requests.select("request_id", "registered_at"), "request_id", "left"
        )
    )
    staying = agents.select("agent_id").join(leaving, "agent_id", "left_anti")
    moved = assign_in_order(queue, agent_loads(staying, reduced_loads(reduced)), cap)
    return moved.select("request_id", "position", "from_agent_id", "agent_id", "state_id", "prior_load")


def after_hand_over(reduced: DataFrame, moved: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The ledger after :func:`hand_over`: moved requests are stamped, returned ones have no agent."""
    changes = moved.select(
        "request_id", F.col("agent_id").alias("_agent"), F.col("state_id").alias("_state")
    )
    took = F.col("_state") == ASSIGNED
    returned = F.col("_state") == PENDING
    return reduced.join(changes, "request_id", "left").select(
        "request_id",
        F.when(took | returned, F.col("_agent")).otherwise(F.col("agent_id")).alias("agent_id"),
        F.coalesce("_state", "state_id").alias("state_id"),
        F.when(took, ts(as_of)).when(~returned | returned.isNull(), F.col("assigned_at")).alias("assigned_at"),
    ).select(*LEDGER_COLUMNS)
