"""Replays of the desk over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.functions.clock import micros_between, ts
from deskroute.functions.ledger import agent_loads, reduce_ledger
from deskroute.functions.params import read_cap_and_wait
from deskroute.operators import day_sweeps
from deskroute.operators.matching import rank_queue
from deskroute.plans.common import SNAPSHOT_AS_OF, desk
from deskroute.plans.sweep import split_unknown_clients, sweep_candidates
from deskroute.session import cut_lineage
from deskroute.sources.tables import Desk

MINUTES_PER_DAY = 1440
HOURS_PER_DAY = 24


def minute_sweeps(d: Desk, start: dt.datetime, ticks: int = MINUTES_PER_DAY) -> DataFrame:
    """Sweeps at ``start + 1 min``, ``start + 2 min``, ... with completions between them.

    Returns ``request_id, swept_at, agent_id, prior_load`` for every request
    some sweep assigned.
    """
    cap, wait = read_cap_and_wait(d.desk_parameters)
    reduced = cut_lineage(reduce_ledger(d.ledger))
    first_tick = start + dt.timedelta(minutes=1)
    last_tick = start + dt.timedelta(minutes=ticks)
    due_first = sweep_candidates(reduced, d.requests, first_tick, wait)
    due_last = sweep_candidates(reduced, d.requests, last_tick, wait)
    if due_last.count() != due_first.count():
        raise day_sweeps.UnsupportedBacklog(
            "some waiting requests only become due during the day; sweep them tick by tick"
        )
    ok, _isolated = split_unknown_clients(due_first, d.desk_clients)
    queue = rank_queue(ok).rows
    active = cut_lineage(day_sweeps.active_pairs(reduced, d.agents))
    loads = agent_loads(d.agents, active)
    finish = cut_lineage(day_sweeps.finish_ticks(d.completions, start, ticks))
    swept = day_sweeps.day_of_sweeps(queue, loads, active, finish, cap, ticks)
    return swept.select(
        "request_id",
        (ts(start) + F.make_dt_interval(mins=F.col("tick").cast("int"))).alias("swept_at"),
        "agent_id",
        "prior_load",
    )


def minute_sweeps_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each waiting request was swept during the day after the snapshot."""
    return minute_sweeps(desk(spark, tables_dir), SNAPSHOT_AS_OF)


def hourly_sweep_throughput(
    spark: SparkSession, d: Desk, start: dt.datetime, hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Per hour of minute sweeps: how many requests they assigned and what still waits.

    Hour ``h`` holds the sweeps at ``start + 60h + 1`` to ``start + 60(h + 1)``
    minutes. ``still_waiting`` counts processable requests not yet assigned
    after the hour's last sweep; ``isolated`` counts those held back by an
    unknown client (the same at every sweep, as no intake runs in between).
    Every hour has a row, zero when nothing was assigned. The running total
    is a window over one row per hour, so its size is fixed by ``hours``.
    """
    swept = minute_sweeps(d, start, hours * 60)
    _cap, wait = read_cap_and_wait(d.desk_parameters)
    due = sweep_candidates(reduce_ledger(d.ledger), d.requests, start + dt.timedelta(minutes=1), wait)
    ok, isolated = split_unknown_clients(due, d.desk_clients)
    waiting, unknown = ok.count(), isolated.count()
    minute = F.floor(micros_between(ts(start), F.col("swept_at")) / F.lit(day_sweeps.MINUTE_MICROS))
    per_hour = swept.groupBy(F.floor((minute - 1) / 60).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("assigned")
    )
    spine = spark.range(hours).select(F.col("id").alias("hour"))
    counted = spine.join(per_hour, "hour", "left").fillna(0, ["assigned"])
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        (ts(start) + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
        F.col("assigned").cast("long").alias("assigned"),
        (F.lit(waiting) - F.sum("assigned").over(so_far)).cast("long").alias("still_waiting"),
        F.lit(unknown).cast("long").alias("isolated"),
    )


def sweep_throughput_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly assignments and remaining backlog over the day after the snapshot."""
    return hourly_sweep_throughput(spark, desk(spark, tables_dir), SNAPSHOT_AS_OF)
