"""Registering the intake feed continuously, and counting it per hour.

Each micro-batch is judged exactly as the batch landing job judges a feed,
after removing ids already decided by an earlier micro-batch, so a later
batch never changes an earlier outcome. Rows received at the last instant seen so
far wait for the next micro-batch, since it may bring more of that instant, and
resends of one instant that differ are a conflict. Every write of a batch is keyed by
the batch id: a batch replayed after a failure finds its writes committed
and skips them, and the stream's checkpoint makes a restart resume where it
stopped without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.clock import ts
from deskroute.functions.joins import keys_present
from deskroute.operators import intake as ops
from deskroute.schemas import INTAKE, PRODUCT_REQUESTS, REQUESTS, SUPPORT_REQUESTS
from deskroute.session import cut_lineage
from deskroute.sources.store import DeskStore
from deskroute.sources.tables import Desk

OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

_CLOSED = "-closed"  # sorts after its micro-batch and before the next one

HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def batch_run_id(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def undecided(store: DeskStore, rows: DataFrame, batch: str) -> DataFrame:
    """Rows whose request id no other micro-batch than ``batch`` has decided.

    A replayed batch may have written its outcomes before it failed.
    """
    earlier = store.read_all("intake_outcomes", OUTCOMES, without=batch)
    decided = keys_present(earlier, rows, "request_id")
    return rows.join(decided, "request_id", "left_anti")


def _held(store: DeskStore, batch: str) -> DataFrame:
    """The rows that waited when ``batch`` began; a replay finds the same."""
    earlier = [run for run in store.committed_runs("held_intake") if run < batch]
    if not earlier:
        return store.spark.createDataFrame([], INTAKE)
    return store.read_run("held_intake", max(earlier), INTAKE)


def register_batch(store: DeskStore, d: Desk, rows: DataFrame, batch_id: int) -> None:
    """Judge, quarantine and register the intake rows whose instant has passed; hold the others."""
    rid = batch_run_id(batch_id)
    if rid in store.committed_runs("intake_outcomes"):
        return
    rows = cut_lineage(rows.select(*INTAKE.names).unionByName(_held(store, rid)))
    newest = rows.agg(F.max("received_at")).first()[0]
    waits = F.coalesce(F.col("received_at") == ts(newest), F.lit(False)) if newest else F.lit(False)
    store.append("held_intake", rows.filter(waits), rid)
    _register(store, d, rows.filter(~waits), rid)


def close_feed(store: DeskStore, d: Desk) -> None:
    """Register the rows still held, once nothing more of their instant can come."""
    runs = store.committed_runs("held_intake")
    if not runs or max(runs).endswith(_CLOSED):
        return
    rid = max(runs) + _CLOSED
    _register(store, d, _held(store, rid), rid)
    store.append("held_intake", store.spark.createDataFrame([], INTAKE), rid)


def _register(store: DeskStore, d: Desk, rows: DataFrame, rid: str) -> None:
    fresh = undecided(store, rows, rid)
    judged = ops.judged_submissions(
        fresh, d.requests, d.desk_clients, d.product_types, d.support_types, d.products
    ).cache()
    rejected = ops.quarantine(judged)
    accepted = ops.accepted(judged)
    store.append("quarantine", ops.quarantined_rows(fresh, rejected), rid)
    store.append("requests", accepted.select(*REQUESTS.names), rid)
    store.append(
        "product_requests", ops.product_registrations(accepted).select(*PRODUCT_REQUESTS.names), rid
    )
    store.append(
        "support_requests", ops.support_registrations(accepted).select(*SUPPORT_REQUESTS.names), rid
    )
    registered = F.col("reason").isNull()
    outcomes = judged.select(
        "request_id",
        F.when(registered, "registered").otherwise("rejected").alias("status"),
        "reason",
        F.when(registered, F.col("kind_clean")).alias("kind"),
        "received_at",
    )
    store.append("intake_outcomes", outcomes, rid)
    judged.unpersist()


def start_registration(
    spark: SparkSession,
    stream: DataFrame,
    d: Desk,
    store: DeskStore,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the registration stream; returns the running query.

    Call :func:`close_feed` after the last row of a feed that ends.
    """
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch_id: register_batch(store, d, rows, batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def registration_outcomes(store: DeskStore) -> DataFrame:
    """One row per decided request id: status, reason and kind."""
    return store.read_all("intake_outcomes", OUTCOMES).select(
        "request_id", "status", "reason", "kind"
    )


# -- hourly counts -------------------------------------------------------------


def hourly_updates(stream: DataFrame) -> DataFrame:
    """Running copies per (registration hour, request id), kept in the state store.

    There is no watermark: a row counts in its hour however late it lands.
    """
    return (
        stream.filter(F.col("registered_at").isNotNull())
        .groupBy(F.window("registered_at", "1 hour").alias("w"), "request_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.col("w.start").alias("window_start"), "request_id", "copies")
    )


def start_hourly_counts(stream: DataFrame, store: DeskStore, checkpoint: str, available_now=True):
    """Append each micro-batch's updated counts to an update log in the store."""

    def write(updates: DataFrame, batch_id: int) -> None:
        store.append(
            "hourly_updates",
            updates.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*HOURLY.names),
            batch_run_id(batch_id),
        )

    writer = (
        hourly_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_counts(store: DeskStore) -> DataFrame:
    """Rows and distinct submissions per registration hour, from the latest updates."""
    latest = (
        store.read_all("hourly_updates", HOURLY)
        .groupBy("window_start", "request_id")
        .agg(F.max_by("copies", "batch_id").alias("copies"))
    )
    return latest.groupBy("window_start").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("submissions"),
    )
