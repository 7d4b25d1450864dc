"""A day of minute-by-minute backlog sweeps, computed without a loop over minutes.

At every tick (one per minute) the requests whose completion time has
passed finish, then the sweep gives the oldest waiting requests to the
least-loaded agents under the cap. Because nothing new joins the backlog,
the queue order is fixed and the sweeps simply consume it front to back.

Think of capacity as **units** ``(tick, level, agent)``: a unit appears when
an agent below the cap has room at a tick. While the backlog lasts, every
unit is filled the tick it appears, so an agent that had room is back at
the cap after each sweep, and its room at a later tick is exactly the
requests it finished then. Listing all units of the day in ``(tick, level,
agent)`` order and matching them by rank to the queue gives every sweep's
decisions at once.

A request given out during the day can itself finish later that day and
free a new unit. Those units depend on the matching, so the matching is
repeated with the finishes of the previous round's assignments until it no
longer changes. Every round is exact up to one tick later than the round
before (a request finishes at least one tick after it is assigned), so the
fixed point is reached within ``ticks + 1`` rounds; in practice a request
pending at the snapshot rarely finishes the same day and two or three rounds
suffice. Each round is a few aggregations, one per-agent running sum over at
most one row per (agent, tick), one distributed rank and one equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskroute.functions.clock import micros_between, ts
from deskroute.functions.ranking import with_global_position
from deskroute.operators.completions import first_finishes
from deskroute.schemas import ASSIGNED
from deskroute.session import cut_lineage

MINUTE_MICROS = 60_000_000


class UnsupportedBacklog(ValueError):
    """Some waiting request only becomes due after the first tick."""


def finish_ticks(completions: DataFrame, start: dt.datetime, ticks: int) -> DataFrame:
    """``(request_id, finish_tick)``: the first tick at or after each request's first finish."""
    elapsed = micros_between(ts(start), F.col("finished_at"))
    tick = F.greatest(F.lit(1), F.ceil(elapsed / F.lit(MINUTE_MICROS))).cast("long")
    return (
        first_finishes(completions)
        .select("request_id", tick.alias("finish_tick"))
        .filter(F.col("finish_tick") <= F.lit(ticks))
    )


def capacity_units(
    loads: DataFrame, finishes: DataFrame, cap: int
) -> DataFrame:
    """``(agent_id, tick, level)`` units of the day.

    ``loads`` holds each agent's active requests at the snapshot; ``finishes``
    has one row per ``(agent_id, tick)`` finish of an active request.
    """
    first = loads.select("agent_id", F.lit(1).cast("long").alias("tick"), F.lit(0).cast("long").alias("n"))
    per_tick = (
        finishes.select("agent_id", "tick", F.lit(1).cast("long").alias("n"))
        .unionByName(first)
        .groupBy("agent_id", "tick")
        .agg(F.sum("n").alias("done"))
        .join(loads, "agent_id")
    )
    before = Window.partitionBy("agent_id").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, -1
    )
    done_before = F.coalesce(F.sum("done").over(before), F.lit(0))
    still_held = F.col("load") - done_before
    pre = F.when(F.col("tick") == 1, still_held).otherwise(F.greatest(F.lit(cap), still_held))
    post = pre - F.col("done")
    return (
        per_tick.withColumn("_post", post)
        .filter(F.col("_post") < F.lit(cap))
        .select(
            "agent_id",
            "tick",
            F.explode(F.sequence(F.col("_post"), F.lit(cap - 1).cast("long"))).alias("level"),
        )
    )


def day_of_sweeps(
    queue: DataFrame,
    loads: DataFrame,
    active: DataFrame,
    finish: DataFrame,
    cap: int,
    ticks: int,
) -> DataFrame:
    """``(request_id, tick, agent_id, prior_load)`` for every request some sweep assigned.

    ``queue`` has the waiting requests with their dense ``position``;
    ``loads`` is ``(agent_id, load)`` at the snapshot; ``active`` the
    ``(request_id, agent_id)`` pairs behind those loads; ``finish`` the
    ``(request_id, finish_tick)`` of requests that finish during the day.
    """
    if cap <= 0:
        return queue.limit(0).select(
            "request_id",
            F.lit(None).cast("long").alias("tick"),
            F.lit(None).cast("long").alias("agent_id"),
            F.lit(None).cast("long").alias("prior_load"),
        )
    base_finishes = cut_lineage(
        active.join(finish, "request_id").select("agent_id", F.col("finish_tick").alias("tick"))
    )
    assigned = None
    for _ in range(ticks + 1):
        finishes = base_finishes
        if assigned is not None:
            later = assigned.join(finish, "request_id").select(
                "agent_id",
                F.greatest(F.col("finish_tick"), F.col("tick") + 1).alias("tick"),
            )
            finishes = finishes.unionByName(later.filter(F.col("tick") <= F.lit(ticks)))
        units = with_global_position(
            capacity_units(loads, finishes, cap),
            [F.col("tick").asc(), F.col("level").asc(), F.col("agent_id").asc()],
        )
        matched = cut_lineage(
            queue.select("request_id", "position")
            .join(units, "position")
            .select("request_id", "tick", "agent_id", F.col("level").alias("prior_load"))
        )
        if assigned is not None and _same(assigned, matched):
            return matched
        assigned = matched
    raise RuntimeError("minute sweeps did not settle")


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def active_pairs(reduced: DataFrame, agents: DataFrame) -> DataFrame:
    """Active requests of agents that exist: ``(request_id, agent_id)``."""
    return reduced.filter(F.col("state_id") == ASSIGNED).join(
        agents.select("agent_id"), "agent_id", "left_semi"
    ).select("request_id", "agent_id")
