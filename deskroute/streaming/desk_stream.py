"""The desk as streams: completions, arrivals and the periodic sweep.

Capacity is global state (every decision depends on every agent), so it is
not kept in a keyed state store. The ledger snapshot itself is the state:
each micro-batch reads the newest published ledger, applies its events and
publishes the next version under the batch's id. A replayed batch finds its
version committed and changes nothing; the stream checkpoint resumes after
the last completed batch.

Within one micro-batch of the combined feed, completions (with backfill) run
first, then arrivals are registered and assigned, and finally completions
are applied once more so that a request finished in the same batch as it
arrived is not lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.clock import ts
from deskroute.functions.ledger import agent_loads, reduce_ledger, reduced_loads
from deskroute.functions.params import read_cap
from deskroute.operators import intake as intake_ops
from deskroute.operators.assignment import apply_assignments, complete_requests
from deskroute.operators.matching import assign_in_order, rank_queue
from deskroute.plans.completion import complete_and_backfill_run
from deskroute.plans.common import SharedDesk, run_id
from deskroute.plans.sweep import list_runs, run_sweep
from deskroute.schemas import COMPLETIONS, INTAKE, LEDGER, PRODUCT_REQUESTS, REQUESTS, SUPPORT_REQUESTS
from deskroute.session import cut_lineage
from deskroute.sources.store import DeskStore
from deskroute.sources.tables import Desk
from deskroute.streaming.intake_stream import OUTCOMES, batch_run_id, undecided

COMPLETED = T.StructType([T.StructField("request_id", T.LongType())])

BACKFILLS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("state_id", T.LongType()),
        T.StructField("prior_load", T.LongType()),
    ]
)


def current_ledger(store: DeskStore, d: Desk) -> DataFrame:
    """The newest published ledger, or the registered snapshot reduced."""
    latest = store.read_latest("ledger", LEDGER)
    return latest if latest is not None else reduce_ledger(d.ledger)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- agent loads as completions stream in ---------------------------------------


def record_completions(store: DeskStore, events: DataFrame, batch_id: int) -> None:
    """Append the distinct request ids named in one micro-batch of completions."""
    ids = events.filter(F.col("request_id").isNotNull()).select("request_id").distinct()
    store.append("completed", ids, batch_run_id(batch_id))


def start_load_tracking(stream: DataFrame, store: DeskStore, checkpoint: str, available_now=True):
    writer = stream.writeStream.foreachBatch(
        lambda events, batch_id: record_completions(store, events, batch_id)
    )
    return _run(writer, checkpoint, available_now)


def loads_after_completions(store: DeskStore, d: Desk) -> DataFrame:
    """Each agent's active requests once every recorded completion is applied."""
    completed = store.read_all("completed", COMPLETED).distinct()
    after = complete_requests(reduce_ledger(d.ledger), completed)
    return agent_loads(d.agents, reduced_loads(after))


# -- completions with backfill ----------------------------------------------------


def backfill_batch(store: DeskStore, d: Desk, events: DataFrame, batch_id: int) -> None:
    """Finish the batch's requests and backfill the freed capacity."""
    rid = batch_run_id(batch_id)
    if rid in store.committed_runs("ledger"):
        return
    events = cut_lineage(events.select(*COMPLETIONS.names))
    as_of = events.agg(F.max("received_at")).first()[0] or dt.datetime(1970, 1, 1)
    result = complete_and_backfill_run(
        store.spark, d, events, as_of, ledger=current_ledger(store, d)
    )
    store.append(
        "backfills",
        result.backfills.select(F.lit(batch_id).cast("long").alias("batch_id"), *BACKFILLS.names[1:]),
        rid,
    )
    store.publish("ledger", result.ledger, rid)


def start_complete_and_backfill(stream, d: Desk, store: DeskStore, checkpoint: str, available_now=True):
    writer = stream.writeStream.foreachBatch(
        lambda events, batch_id: backfill_batch(store, d, events, batch_id)
    )
    return _run(writer, checkpoint, available_now)


# -- arrivals and completions together ---------------------------------------------

EVENT_COLUMNS = ["event"] + INTAKE.names + ["event_id", "finished_at", "completion_agent_id"]


def desk_events(intake_stream: DataFrame, completion_stream: DataFrame) -> DataFrame:
    """One stream of arrivals and completions with a common schema."""
    arrivals = intake_stream.select(
        F.lit("arrival").alias("event"),
        *INTAKE.names,
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.lit(None).cast("long").alias("completion_agent_id"),
    )
    finishes = completion_stream.select(
        F.lit("finish").alias("event"),
        "request_id",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in INTAKE.fields[1:-1]],
        "received_at",
        "event_id",
        "finished_at",
        F.col("agent_id").alias("completion_agent_id"),
    )
    return arrivals.unionByName(finishes)


def assign_batch(store: DeskStore, d: Desk, events: DataFrame, batch_id: int) -> None:
    """Completions with backfill, then arrivals, then late-matching completions."""
    rid = batch_run_id(batch_id)
    if rid in store.committed_runs("ledger"):
        return
    cap = read_cap(d.desk_parameters)
    events = cut_lineage(events.select(*EVENT_COLUMNS))
    finishes = events.filter(F.col("event") == "finish").select(
        "event_id",
        "request_id",
        F.col("completion_agent_id").alias("agent_id"),
        "finished_at",
        "received_at",
    )
    arrivals = events.filter(F.col("event") == "arrival").select(*INTAKE.names)
    as_of = events.agg(F.max("received_at")).first()[0] or dt.datetime(1970, 1, 1)

    # Freed capacity goes to the oldest request, registered before the stream or in it.
    registered_so_far = d.requests.unionByName(store.read_all("requests", REQUESTS, without=rid))
    finished = complete_and_backfill_run(
        store.spark,
        d.with_tables(requests=registered_so_far),
        finishes,
        as_of,
        ledger=current_ledger(store, d),
    )
    ledger = cut_lineage(finished.ledger)

    fresh = undecided(store, arrivals, rid)
    judged = cut_lineage(
        intake_ops.judged_submissions(
            fresh, d.requests, d.desk_clients, d.product_types, d.support_types, d.products
        )
    )
    accepted = intake_ops.accepted(judged)
    loads = agent_loads(d.agents, reduced_loads(ledger))
    assigned = cut_lineage(assign_in_order(rank_queue(accepted), loads, cap))
    decisions = assigned.select("request_id", "agent_id", F.col("registered_at").alias("assigned_at"))
    after_arrivals = apply_assignments(ledger, decisions)
    final = complete_requests(after_arrivals, finishes)

    store.append("quarantine", intake_ops.quarantined_rows(fresh, intake_ops.quarantine(judged)), rid)
    store.append("requests", accepted.select(*REQUESTS.names), rid)
    store.append(
        "product_requests",
        intake_ops.product_registrations(accepted).select(*PRODUCT_REQUESTS.names),
        rid,
    )
    store.append(
        "support_requests",
        intake_ops.support_registrations(accepted).select(*SUPPORT_REQUESTS.names),
        rid,
    )
    registered = F.col("reason").isNull()
    store.append(
        "intake_outcomes",
        judged.select(
            "request_id",
            F.when(registered, "registered").otherwise("rejected").alias("status"),
            "reason",
            F.when(registered, F.col("kind_clean")).alias("kind"),
            "received_at",
        ).select(*OUTCOMES.names),
        rid,
    )
    store.publish("ledger", final, rid)


def start_assignment(events: DataFrame, d: Desk, store: DeskStore, checkpoint: str, available_now=True):
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: assign_batch(store, d, batch, batch_id)
    )
    return _run(writer, checkpoint, available_now)


# -- the periodic sweep --------------------------------------------------------------


SWEEP_JOB = "periodic_sweep"


def sweep_tick(shared: SharedDesk, ticks: DataFrame, batch_id: int) -> None:
    """Apply the completions that have come in since the last sweep, then sweep the backlog.

    The desk and its settings are read afresh. Completions count from the instant
    they were received, so a repeated tick sees the same ones.
    """
    now = ticks.agg(F.max("tick")).first()[0]
    if now is None:
        return
    d, store = shared.tables(), shared.store
    run = run_id(SWEEP_JOB, now)
    if run in store.committed_runs("ledger"):
        return
    swept = list_runs(store, SWEEP_JOB).where("status = 'succeeded'").agg(F.max("as_of")).first()[0]
    arrived = d.completions.where(F.col("received_at") <= ts(now))
    if swept is not None:
        arrived = arrived.where(F.col("received_at") > ts(swept))
    ledger = cut_lineage(complete_requests(reduce_ledger(d.ledger), arrived))
    run_sweep(store.spark, d, store, now, ledger=ledger, job_name=SWEEP_JOB, run=run)


def start_periodic_sweep(ticks: DataFrame, shared: SharedDesk, checkpoint: str, every_minutes: int | None = None):
    """Sweep on every heartbeat: each ``every_minutes`` until stopped, or once for the next tick."""
    writer = ticks.writeStream.foreachBatch(lambda batch, batch_id: sweep_tick(shared, batch, batch_id))
    if every_minutes:
        writer = writer.trigger(processingTime=f"{every_minutes} minutes")
    return _run(writer, checkpoint, available_now=not every_minutes)
