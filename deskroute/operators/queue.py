"""The pending backlog: which requests wait, for how long, and in what order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.functions.clock import micros_between, seconds_between, ts
from deskroute.functions.joins import flag_known
from deskroute.functions.ledger import requests_in_state
from deskroute.operators.matching import rank_queue
from deskroute.schemas import PENDING


def filter_by_state(ledger: DataFrame, state: int) -> DataFrame:
    """Ledger rows in ``state`` exactly as stored, repeats kept."""
    return ledger.filter(F.col("state_id") == F.lit(state))


def pending_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Pending request ids that are registered, with their registration time."""
    pending = requests_in_state(ledger, PENDING)
    return requests.select("request_id", "registered_at").join(pending, "request_id", "left_semi")


def overdue_requests(
    ledger: DataFrame, requests: DataFrame, as_of: dt.datetime, wait_minutes: int
) -> DataFrame:
    """Pending requests registered strictly before ``as_of - wait``; null times never qualify."""
    cutoff = ts(as_of) - F.make_dt_interval(mins=F.lit(wait_minutes))
    return (
        pending_requests(ledger, requests)
        .filter(F.col("registered_at") < cutoff)
        .withColumn("waited_seconds", seconds_between(F.col("registered_at"), ts(as_of)))
    )


def fifo_queue(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Pending requests oldest first, with their place in the queue."""
    return rank_queue(pending_requests(ledger, requests)).rows.select(
        "request_id", "registered_at", "position"
    )


def isolate_failures(ledger: DataFrame, requests: DataFrame, clients: DataFrame) -> DataFrame:
    """Pending requests that cannot be processed, with the first reason that applies.

    Reasons in order: not registered, unknown client, no registration time.
    """
    pending = requests_in_state(ledger, PENDING)
    joined = flag_known(
        pending.join(
            requests.select("request_id", "client_id", "registered_at").withColumn(
                "_registered", F.lit(True)
            ),
            "request_id",
            "left",
        ),
        "client_id",
        clients,
        "_known",
    )
    reason = (
        F.when(F.col("_registered").isNull(), "not registered")
        .when(~F.col("_known"), "unknown client")
        .when(F.col("registered_at").isNull(), "no registration time")
    )
    return joined.select(
        "request_id", reason.isNull().alias("ok"), reason.alias("reason")
    )


AGE_BUCKETS = (
    ("<1h", 0),
    ("1h-1d", 3600),
    ("1d-7d", 86_400),
    ("7d-30d", 7 * 86_400),
    (">=30d", 30 * 86_400),
)


def backlog_aging(ledger: DataFrame, requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Pending requests bucketed by age at ``as_of`` (lower bounds inclusive)."""
    age = micros_between(F.col("registered_at"), ts(as_of))
    bucket = None
    for label, lower in reversed(AGE_BUCKETS):
        cond = age >= F.lit(lower * 1_000_000)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    # The first bucket also takes ages below zero (registered after as_of).
    bucket = bucket.otherwise(AGE_BUCKETS[0][0])
    return (
        pending_requests(ledger, requests)
        .filter(F.col("registered_at").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("requests"), F.min("registered_at").alias("oldest"))
    )


def pending_by_client(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Pending backlog per client (null is its own group) and its oldest request."""
    pending = requests_in_state(ledger, PENDING)
    return (
        requests.select("request_id", "client_id", "registered_at")
        .join(pending, "request_id", "left_semi")
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("pending"), F.min("registered_at").alias("oldest"))
    )


def already_pending(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each decision, whether its request already has a pending ledger row."""
    pending_rows = ledger.filter(F.col("state_id") == PENDING).select("request_id").distinct()
    flagged = pending_rows.withColumn("pending", F.lit(True))
    return (
        decisions.select("request_id")
        .join(flagged, "request_id", "left")
        .select("request_id", F.coalesce("pending", F.lit(False)).alias("pending"))
    )
