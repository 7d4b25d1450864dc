"""When agents at or over the cap should drop under it again.

Each active request is expected to finish once its agent's mean handling time
has passed since it was assigned (the desk-wide mean for agents without
finished history, the full mean for a request with no assignment time). An
agent with load ``l`` gets under cap ``c`` after ``l - c + 1`` finishes, so its
expected wait is the ``(l - c + 1)``-th smallest remaining time among its
active requests. That order statistic comes from one global rank over
``(agent, remaining, request)``: an agent holding a large share of the active
work is still spread over many tasks, and no agent's requests are gathered
into one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.clock import micros_between, ts
from deskroute.functions.ranking import with_global_position


def backlog_forecast(
    stamped: DataFrame,
    loads: DataFrame,
    history: DataFrame,
    cap: int,
    as_of: dt.datetime,
) -> DataFrame:
    """``agent_id, load, cap, finishes_needed, handling_seconds, expected_seconds``.

    ``stamped`` holds the active ``(request_id, agent_id, assigned_at)``,
    ``loads`` one ``(agent_id, load)`` per agent and ``history`` one
    ``(agent_id, finished, avg_handling_seconds)`` per agent with finished work.
    Only agents not under the cap are reported; ``expected_seconds`` is null
    when no handling time is known or the cap cannot be reached.
    """
    pooled = history.agg(
        F.try_divide(
            F.sum(F.col("finished") * F.col("avg_handling_seconds")), F.sum("finished")
        )
    ).first()[0]
    busy = loads.filter(F.col("load") >= F.lit(cap)).select(
        "agent_id",
        F.col("load").cast("long").alias("load"),
        (F.col("load") - F.lit(cap) + 1).cast("long").alias("finishes_needed"),
    )
    handling = busy.join(
        history.select("agent_id", "avg_handling_seconds"), "agent_id", "left"
    ).select(
        "agent_id",
        "load",
        "finishes_needed",
        F.coalesce(F.col("avg_handling_seconds"), F.lit(pooled).cast("double")).alias(
            "handling_seconds"
        ),
    )
    age = F.coalesce(
        micros_between(F.col("assigned_at"), ts(as_of)) / F.lit(1_000_000.0), F.lit(0.0)
    )
    remaining = stamped.join(
        handling.select("agent_id", "handling_seconds"), "agent_id"
    ).select(
        "request_id",
        "agent_id",
        F.greatest(F.lit(0.0), F.col("handling_seconds") - age).alias("remaining"),
    )
    ranked = with_global_position(
        remaining,
        [F.col("agent_id").asc(), F.col("remaining").asc_nulls_last(), F.col("request_id").asc()],
        "_pos",
    )
    first = ranked.groupBy("agent_id").agg(F.min("_pos").alias("_first"))
    picked = (
        ranked.join(first, "agent_id")
        .join(handling.select("agent_id", "finishes_needed"), "agent_id")
        .filter(F.col("_pos") - F.col("_first") + 1 == F.col("finishes_needed"))
        .select("agent_id", F.col("remaining").alias("expected_seconds"))
    )
    return handling.join(picked, "agent_id", "left").select(
        "agent_id",
        "load",
        F.lit(cap).cast("long").alias("cap"),
        "finishes_needed",
        "handling_seconds",
        "expected_seconds",
    )
