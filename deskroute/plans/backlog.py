"""Ledger and backlog queries at the snapshot time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.functions.clock import seconds_between, ts
from deskroute.functions.ledger import reduce_ledger
from deskroute.functions.params import read_parameters, WAIT_MINUTES
from deskroute.operators import queue as ops
from deskroute.plans.common import SNAPSHOT_AS_OF, desk, run_id, store_for
from deskroute.schemas import ASSIGNED
from deskroute.sources import tables


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ledger row as it is, repeats included."""
    return tables.scan_ledger(spark, tables_dir)


def ledger_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows in the active state, as stored."""
    return ops.filter_by_state(tables.scan_ledger(spark, tables_dir), ASSIGNED)


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request (most advanced state) with the number of stored copies.

    The collapsed ledger is also published as a new snapshot.
    """
    d = desk(spark, tables_dir)
    collapsed = reduce_ledger(d.ledger, with_copies=True)
    store = store_for(spark, tables_dir, "ledger_dedup")
    store.publish("ledger", collapsed.drop("copies"), run_id("dedup", SNAPSHOT_AS_OF))
    return collapsed


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered pending requests with their registration time."""
    d = desk(spark, tables_dir)
    return ops.pending_requests(d.ledger, d.requests)


def overdue_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests that waited longer than the threshold at the snapshot."""
    d = desk(spark, tables_dir)
    wait = read_parameters(d.desk_parameters, {"wait_minutes": WAIT_MINUTES})["wait_minutes"]
    return ops.overdue_requests(d.ledger, d.requests, SNAPSHOT_AS_OF, wait)


def fifo_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests oldest first, with their place in the queue."""
    d = desk(spark, tables_dir)
    return ops.fifo_queue(d.ledger, d.requests)


def isolate_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending requests split into processable and held back, with reasons."""
    d = desk(spark, tables_dir)
    return ops.isolate_failures(d.ledger, d.requests, d.desk_clients)


def backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending backlog bucketed by age at the snapshot."""
    d = desk(spark, tables_dir)
    return ops.backlog_aging(d.ledger, d.requests, SNAPSHOT_AS_OF)


def pending_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending backlog per client with the oldest pending registration."""
    d = desk(spark, tables_dir)
    return ops.pending_by_client(d.ledger, d.requests)


def stale_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active requests assigned more than a week before the snapshot."""
    d = desk(spark, tables_dir)
    as_of = ts(SNAPSHOT_AS_OF)
    reduced = reduce_ledger(d.ledger)
    return reduced.filter(
        (F.col("state_id") == ASSIGNED)
        & (F.col("assigned_at") < as_of - F.make_dt_interval(days=F.lit(7)))
    ).select(
        "request_id",
        "agent_id",
        "assigned_at",
        F.floor(seconds_between(F.col("assigned_at"), as_of) / F.lit(86_400))
        .cast("long")
        .alias("days_open"),
    )
