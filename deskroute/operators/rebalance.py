"""Proposing moves that bring agents over the cap back under it.

Agents can hold more active requests than the cap (the cap was lowered, or
work was assigned by hand). An agent over the cap gives up its excess, the
most recently assigned requests first; the moves then fill free slots of
agents under the cap exactly as new work would, least-loaded first. Nothing
is written: the result is a proposal an operator applies with a manual
assignment.

Picking each agent's newest requests needs a rank within the agent. A
window per agent would put an agent holding a large share of all active
work into one task, so the rank comes from one global rank over
``(agent, assigned_at desc, request_id)`` minus the agent's first position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.ranking import global_positions
from deskroute.operators.matching import assign_in_order


def excess_requests(active: DataFrame, loads: DataFrame, cap: int) -> DataFrame:
    """Each over-cap agent's newest active requests beyond the cap.

    ``active`` has ``(request_id, agent_id, assigned_at)``; returns those
    rows plus ``from_load``, the agent's load.
    """
    over = loads.filter(F.col("load") > F.lit(cap))
    rows = active.join(over, "agent_id")
    ranked = global_positions(
        rows,
        [
            F.col("agent_id").asc(),
            F.col("assigned_at").desc_nulls_last(),
            F.col("request_id").asc(),
        ],
        name="_pos",
    ).rows
    first = ranked.groupBy("agent_id").agg(F.min("_pos").alias("_first"))
    within = F.col("_pos") - F.col("_first") + 1
    return (
        ranked.join(first, "agent_id")
        .filter(within <= F.col("load") - F.lit(cap))
        .select("request_id", "agent_id", "assigned_at", F.col("load").alias("from_load"))
    )


def rebalance(active: DataFrame, loads: DataFrame, cap: int) -> DataFrame:
    """``request_id, from_agent, to_agent, to_prior_load`` for every excess request.

    Moves are offered oldest assignment first; ``to_agent`` is null when no
    agent under the cap has room left.
    """
    excess = excess_requests(active, loads, cap).withColumnRenamed("agent_id", "from_agent")
    queue = global_positions(
        excess, [F.col("assigned_at").asc_nulls_last(), F.col("request_id").asc()]
    )
    matched = assign_in_order(queue, loads, cap)
    return matched.select(
        "request_id",
        "from_agent",
        F.col("agent_id").alias("to_agent"),
        F.col("prior_load").alias("to_prior_load"),
    )
