"""Completion events: first finishes, anomalies and throughput.

The completion feed is delivered at least once: identical copies of an event
share its ``event_id``, and a request may be finished by several events. A
request's **first finish** is its event with the earliest ``finished_at``
(smallest ``event_id`` on ties). All of it is hash aggregation on
``event_id`` or ``request_id`` with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.clock import micros_between
from deskroute.schemas import ASSIGNED


def distinct_events(completions: DataFrame) -> DataFrame:
    """One row per ``event_id``; its copies are identical."""
    return completions.groupBy("event_id").agg(
        *[F.any_value(c).alias(c) for c in ("request_id", "agent_id", "finished_at", "received_at")]
    )


def first_finishes(completions: DataFrame) -> DataFrame:
    """``(request_id, event_id, agent_id, finished_at)`` of each request's first finish."""
    first = (
        completions.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.min_by(
                F.struct("event_id", "agent_id", "finished_at"),
                F.struct("finished_at", "event_id"),
            ).alias("_f")
        )
    )
    return first.select(
        "request_id", "_f.event_id", "_f.agent_id", "_f.finished_at"
    )


def agent_daily_throughput(completions: DataFrame) -> DataFrame:
    """Requests each agent finished per day, credited at the first finish."""
    return (
        first_finishes(completions)
        .filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id", F.to_date("finished_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("finished"))
    )


def handling_time_by_agent(reduced: DataFrame, completions: DataFrame) -> DataFrame:
    """Per agent: requests active at the snapshot that later finished, and mean handling time."""
    finishes = first_finishes(completions).select("request_id", "finished_at")
    micros = micros_between(F.col("assigned_at"), F.col("finished_at"))
    return (
        reduced.filter((F.col("state_id") == ASSIGNED) & F.col("assigned_at").isNotNull())
        .join(finishes, "request_id", "inner")
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("finished"),
            F.avg(micros / F.lit(1_000_000.0)).alias("avg_handling_seconds"),
        )
    )


def completion_anomalies(
    completions: DataFrame, reduced: DataFrame, intake: DataFrame
) -> DataFrame:
    """Events that do not fit the ledger, with the first reason that applies.

    Reasons in order: no request, unknown request (in neither ledger nor
    intake), repeat (not the request's first finish), not active, agent mismatch.
    """
    events = distinct_events(completions)
    firsts = first_finishes(events).select("request_id", F.col("event_id").alias("_first_event"))
    in_ledger = reduced.select(
        "request_id",
        F.col("state_id").alias("_state"),
        F.col("agent_id").alias("_agent"),
        F.lit(True).alias("_in_ledger"),
    )
    in_intake = intake.select("request_id").distinct().withColumn("_in_intake", F.lit(True))
    joined = (
        events.join(in_ledger, "request_id", "left")
        .join(in_intake, "request_id", "left")
        .join(firsts, "request_id", "left")
    )
    reason = (
        F.when(F.col("request_id").isNull(), "no request")
        .when(F.col("_in_ledger").isNull() & F.col("_in_intake").isNull(), "unknown request")
        .when(F.col("event_id") != F.col("_first_event"), "repeat")
        .when(F.col("_in_ledger") & ~F.col("_state").eqNullSafe(F.lit(ASSIGNED)), "not active")
        .when(
            F.col("_in_ledger")
            & (F.col("_state") == ASSIGNED)
            & F.col("agent_id").isNotNull()
            & ~F.col("agent_id").eqNullSafe(F.col("_agent")),
            "agent mismatch",
        )
    )
    return (
        joined.select("event_id", "request_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
