"""Finishing requests and giving their capacity to the backlog.

Completion events mark requests finished; each request that newly finished
frees one unit of its agent's capacity, and :func:`backfill` offers those
units to the oldest pending requests, one attempt per newly finished
request, with no wait threshold. Every step writes a new ledger snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.functions.ledger import agent_loads, reduce_ledger, reduced_loads
from deskroute.functions.params import read_cap
from deskroute.operators import completions as ops
from deskroute.operators.assignment import apply_assignments, complete_requests as complete
from deskroute.operators.assignment import ledger_diff
from deskroute.operators.matching import assign_in_order, rank_queue
from deskroute.plans.common import SNAPSHOT_AS_OF, desk, run_id, store_for
from deskroute.schemas import FINISHED, PENDING
from deskroute.session import cut_lineage
from deskroute.sources.tables import Desk


def newly_finished(before: DataFrame, after: DataFrame) -> DataFrame:
    """Requests that are finished in ``after`` but were not in ``before``."""
    was = before.select("request_id", F.col("state_id").alias("_was"))
    return (
        after.filter(F.col("state_id") == FINISHED)
        .join(was, "request_id", "left")
        .filter(~F.col("_was").eqNullSafe(F.lit(FINISHED)))
        .select("request_id")
    )


def backfill(
    after: DataFrame, requests: DataFrame, agents: DataFrame, cap: int, k: int
) -> DataFrame:
    """Offer ``k`` freed units to the ``k`` oldest pending requests of ``after``.

    The queue orders by registration time (nulls and unregistered ids last),
    then id. Returns ``request_id, position, agent_id, state_id, prior_load``.
    """
    pending = (
        after.filter(F.col("state_id") == PENDING)
        .select("request_id")
        .join(requests.select("request_id", "registered_at"), "request_id", "left")
    )
    queue = rank_queue(pending).rows.filter(F.col("position") <= F.lit(k))
    loads = agent_loads(agents, reduced_loads(after))
    return assign_in_order(queue, loads, cap, demand=k).select(
        "request_id", "position", "agent_id", "state_id", "prior_load"
    )


@dataclass
class Completion:
    after: DataFrame
    backfills: DataFrame
    ledger: DataFrame


def complete_and_backfill_run(
    spark: SparkSession,
    d: Desk,
    completions: DataFrame,
    as_of: dt.datetime,
    store=None,
    run: str | None = None,
    ledger: DataFrame | None = None,
) -> Completion:
    """Apply completions, then backfill; publishes the resulting snapshot when given a store."""
    cap = read_cap(d.desk_parameters)
    before = cut_lineage(reduce_ledger(d.ledger if ledger is None else ledger))
    after = cut_lineage(complete(before, completions))
    k = newly_finished(before, after).count()
    filled = cut_lineage(backfill(after, d.requests, d.agents, cap, k))
    assigned = filled.filter(F.col("agent_id").isNotNull()).select("request_id", "agent_id")
    snapshot = apply_assignments(after, assigned, as_of)
    if store is not None:
        store.publish("ledger", snapshot, run or run_id("complete", as_of))
    return Completion(after, filled, snapshot)


# -- queries -------------------------------------------------------------------


def complete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the completion feed to the ledger snapshot and publish the result."""
    d = desk(spark, tables_dir)
    after = complete(reduce_ledger(d.ledger), d.completions)
    store = store_for(spark, tables_dir, "complete_requests")
    store.publish("ledger", after, run_id("complete", SNAPSHOT_AS_OF))
    return store.read_latest("ledger")


def complete_and_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every completion, then give freed capacity to the oldest pending requests."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "complete_and_backfill")
    return complete_and_backfill_run(spark, d, d.completions, SNAPSHOT_AS_OF, store).backfills


def ledger_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose state changes when the completion feed is applied."""
    d = desk(spark, tables_dir)
    before = reduce_ledger(d.ledger)
    return ledger_diff(before, complete(before, d.completions))


def completion_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion events that do not fit the ledger, with a reason."""
    d = desk(spark, tables_dir)
    return ops.completion_anomalies(d.completions, reduce_ledger(d.ledger), d.intake)


def agent_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests each agent finished per day, from the completion feed."""
    return ops.agent_daily_throughput(desk(spark, tables_dir).completions)


def handling_time_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long agents took to finish the requests active at the snapshot."""
    d = desk(spark, tables_dir)
    return ops.handling_time_by_agent(reduce_ledger(d.ledger), d.completions)
