"""Least-loaded assignment under a cap, as one set-based join.

The desk assigns requests one at a time: each goes to the agent with the
lowest current load below the cap (lowest id on ties), whose load then rises
by one. Done literally, every pick depends on the one before. But an agent
starting at load ``l`` is picked at level ``l``, then ``l + 1``, and so on up
to ``cap - 1``, and always taking the lowest ``(level, agent_id)`` merely
merges those lists. So the whole sequence of picks is the list of free
**slots** ``(level, agent_id)`` in sorted order, and the ``i``-th request in
queue order gets the ``i``-th slot. A slot's level is the agent's load just
before the pick.

Only levels that can be reached are expanded: for ``P`` requests the fill
level ``w`` is the lowest level at which the slots below it number at least
``P``, found from a histogram of loads, so at most ``P + agents`` slots exist
however large the cap is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.ranking import Ranked, global_positions, with_global_position
from deskroute.schemas import ASSIGNED, PENDING
from deskroute.session import cut_lineage


def fill_level(loads: DataFrame, cap: int, demand: int) -> int:
    """Lowest level ``w <= cap`` with ``sum(max(0, w - load)) >= demand``, else ``cap``.

    Only the histogram of loads below the cap comes to the driver: one row per
    distinct load, and ``d`` distinct loads need at least ``d * (d - 1) / 2``
    active requests, so it has at most ``min(cap, sqrt(2 * active) + 1)`` rows.
    """
    if demand <= 0 or cap <= 0:
        return 0
    hist = sorted(
        (r[0], r[1])
        for r in loads.filter(F.col("load") < cap)
        .groupBy("load")
        .agg(F.count(F.lit(1)))
        .collect()
    )
    agents = weighted = 0
    for i, (load, count) in enumerate(hist):
        agents += count
        weighted += count * load
        upper = hist[i + 1][0] if i + 1 < len(hist) else cap
        # Within (load, upper] the slots below level L number agents * L - weighted.
        level = -(-(demand + weighted) // agents)
        if level <= upper:
            return int(min(level, cap))
    return int(cap)


def free_slots(loads: DataFrame, cap: int, demand: int | None = None) -> DataFrame:
    """``(agent_id, level)``: one row per unit of free capacity that may be used."""
    limit = cap if demand is None else fill_level(loads, cap, demand)
    return loads.filter(F.col("load") < F.lit(limit)).select(
        "agent_id",
        F.explode(F.sequence(F.col("load"), F.lit(limit - 1).cast("long"))).alias("level"),
    )


def queue_order() -> list:
    """Queue order: registration time (nulls last), then request id."""
    return [F.col("registered_at").asc_nulls_last(), F.col("request_id").asc()]


def assign_in_order(
    queue: DataFrame | Ranked, loads: DataFrame, cap: int, demand: int | None = None
) -> DataFrame:
    """Give each queued request the slot with its rank; the rest stay pending.

    ``queue`` carries a dense ``position`` (1, 2, ...); ``loads`` has
    ``(agent_id, load)`` for every agent that may be chosen. Adds
    ``agent_id``, ``state_id`` and ``prior_load``.
    """
    if isinstance(queue, Ranked):
        demand = queue.total if demand is None else demand
        queue = queue.rows
    if demand is None:
        demand = queue.agg(F.max("position")).first()[0] or 0
    loads = cut_lineage(loads)
    slots = free_slots(loads, cap, demand)
    ranked = with_global_position(
        slots, [F.col("level").asc(), F.col("agent_id").asc()], name="position"
    ).select("position", "agent_id", F.col("level").alias("prior_load"))
    matched = queue.join(ranked, "position", "left")
    return matched.withColumn(
        "state_id",
        F.when(F.col("agent_id").isNotNull(), F.lit(ASSIGNED)).otherwise(F.lit(PENDING)).cast(
            "long"
        ),
    )


def rank_queue(candidates: DataFrame, order: list | None = None) -> Ranked:
    """Add the dense queue ``position`` to candidate requests; also returns their number."""
    return global_positions(candidates, order or queue_order(), name="position")
