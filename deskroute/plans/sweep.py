"""The backlog sweep: assign waiting requests oldest first to the least-loaded agents.

One run reads the settings afresh, takes every pending request registered
more than ``wait`` minutes before ``as_of`` (or all of them when the wait is
switched off), holds back those whose client is unknown, ranks the rest by
registration time and id, and matches them to free agent capacity with
:func:`deskroute.operators.matching.assign_in_order`. The run then

* appends its decisions to the decision log, tagged with the run,
* publishes the next ledger snapshot (swept rows in state 2, stamped
  ``as_of``; everything else unchanged),
* records the run with its counts, also when it fails.

Running it again with no freed capacity changes nothing. It is also a
scheduled entry point::

    python -m deskroute.plans.sweep --tables DIR --as-of 2025-07-01T00:00:00
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskroute.functions.joins import flag_known
from deskroute.functions.ledger import reduce_ledger, requests_in_state
from deskroute.functions.params import WAIT_MINUTES, read_cap_and_wait, read_parameters
from deskroute.operators.assignment import apply_assignments
from deskroute.operators.matching import assign_in_order, rank_queue
from deskroute.functions.clock import ts
from deskroute.operators.staffing import plan_caps
from deskroute.operators.workload import agent_load
from deskroute.plans.common import SNAPSHOT_AS_OF, desk, run_id, shared_desk, store_for
from deskroute.schemas import LEDGER, PENDING
from deskroute.sources.store import DeskStore
from deskroute.sources.tables import Desk

DECISION_COLUMNS = ("request_id", "position", "agent_id", "state_id", "prior_load", "reason")

DECISION_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("agent_id", T.LongType()),
        T.StructField("state_id", T.LongType()),
        T.StructField("prior_load", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("candidates", T.LongType()),
        T.StructField("assigned", T.LongType()),
        T.StructField("pending", T.LongType()),
        T.StructField("isolated", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempt", T.LongType()),
    ]
)


def sweep_candidates(
    ledger: DataFrame,
    requests: DataFrame,
    as_of: dt.datetime,
    wait_minutes: int | None,
) -> DataFrame:
    """Pending registered requests the sweep may take.

    With a wait, only those registered strictly before ``as_of - wait``; with
    ``wait_minutes=None`` every pending request, a null time included.
    """
    pending = requests_in_state(ledger, PENDING)
    cands = requests.select("request_id", "client_id", "registered_at").join(
        pending, "request_id", "left_semi"
    )
    if wait_minutes is not None:
        cutoff = ts(as_of) - F.make_dt_interval(mins=F.lit(wait_minutes))
        cands = cands.filter(F.col("registered_at") < cutoff)
    return cands


def split_unknown_clients(cands: DataFrame, clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(processable, isolated)``: a null or unknown client holds a request back."""
    tagged = flag_known(cands, "client_id", clients, "_known")
    ok = tagged.filter(F.col("_known")).drop("_known")
    isolated = tagged.filter(~F.col("_known")).select(
        "request_id",
        F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("long").alias("agent_id"),
        F.lit(PENDING).cast("long").alias("state_id"),
        F.lit(None).cast("long").alias("prior_load"),
        F.lit("unknown client").alias("reason"),
    )
    return ok, isolated


def sweep_decisions(
    d: Desk,
    as_of: dt.datetime,
    cap: int,
    wait_minutes: int | None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """One row per candidate: position, agent, state, prior load and reason."""
    ledger = d.ledger if ledger is None else ledger
    cands = sweep_candidates(ledger, d.requests, as_of, wait_minutes)
    ok, isolated = split_unknown_clients(cands, d.desk_clients)
    queue = rank_queue(ok)
    matched = assign_in_order(queue, agent_load(d.agents, ledger), cap)
    return matched.select(
        "request_id",
        "position",
        "agent_id",
        "state_id",
        "prior_load",
        F.lit(None).cast("string").alias("reason"),
    ).unionByName(isolated)


def with_messages(decisions: DataFrame) -> DataFrame:
    """Add ``outcome`` and a readable ``message`` (never null) to sweep decisions."""
    outcome = (
        F.when(F.col("reason").isNotNull(), "isolated")
        .when(F.col("agent_id").isNotNull(), "assigned")
        .otherwise("pending")
    )
    request = F.col("request_id").cast("string")
    message = (
        F.when(
            F.col("reason").isNotNull(),
            F.concat_ws("", F.lit("request "), request, F.lit(" held back: "), F.col("reason")),
        )
        .when(
            F.col("agent_id").isNotNull(),
            F.concat_ws(
                "",
                F.lit("request "),
                request,
                F.lit(" assigned to agent "),
                F.col("agent_id").cast("string"),
                F.lit(" with prior load "),
                F.col("prior_load").cast("string"),
            ),
        )
        .otherwise(
            F.concat_ws("", F.lit("request "), request, F.lit(" left pending: no agent under the cap"))
        )
    )
    return decisions.withColumn("outcome", outcome).withColumn("message", message)


def next_ledger(reduced: DataFrame, decisions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The snapshot after a sweep: assigned decisions become state 2 at ``as_of``."""
    assigned = decisions.filter(F.col("agent_id").isNotNull()).select("request_id", "agent_id")
    return apply_assignments(reduced, assigned, as_of)


@dataclass
class SweepRun:
    run_id: str
    decisions: DataFrame
    ledger: DataFrame


def recorded_runs(store: DeskStore) -> dict[str, int]:
    """The runs on record and how often each was attempted."""
    attempts: dict[str, int] = {}
    for record in store.committed_runs("runs"):
        run, _, number = record.rpartition("~")
        attempts[run] = max(attempts.get(run, 0), int(number))
    return attempts


def _new_run(store: DeskStore, name: str) -> str:
    """``name``, numbered if runs of that name are on record."""
    taken = recorded_runs(store)
    again = (f"{name}-{n}" for n in range(2, len(taken) + 3))
    return next(x for x in (name, *again) if x not in taken)


def list_runs(store: DeskStore, job_name: str) -> DataFrame:
    """The recorded runs of one job, each with its last outcome; starts none."""
    last = F.max_by(F.struct(*RUNS.names), "attempt").alias("last")
    runs = store.read_all("runs", RUNS).where(F.col("job_name") == job_name)
    return runs.groupBy("run_id").agg(last).select("last.*")


def run_sweep(
    spark: SparkSession,
    d: Desk,
    store: DeskStore,
    as_of: dt.datetime,
    overdue_only: bool = True,
    job_name: str = "backlog_sweep",
    ledger: DataFrame | None = None,
    run: str | None = None,
) -> SweepRun:
    """One sweep with all its writes; see the module docstring.

    ``run`` names the run where a replay must find its own writes again, as in a
    stream. Otherwise every call is a run of its own and decides afresh. Every
    attempt is recorded when it ends; one that fails, for whatever reason, with its
    error. What a failed attempt has written is taken up when the run is repeated.
    """
    rid = run or _new_run(store, run_id(job_name, as_of))
    attempt = recorded_runs(store).get(rid, 0) + 1
    try:
        decisions, counts = _sweep(d, store, as_of, overdue_only, ledger, rid)
    except Exception as error:
        outcome = ("failed", 0, 0, 0, 0, str(error).splitlines()[0] if str(error) else type(error).__name__)
        _record_run(store, job_name, rid, as_of, attempt, outcome)
        raise
    _record_run(store, job_name, rid, as_of, attempt, ("succeeded", *counts, None))
    return SweepRun(rid, decisions, store.read_latest("ledger", LEDGER))


def _record_run(
    store: DeskStore, job_name: str, rid: str, as_of: dt.datetime, attempt: int, outcome: tuple
) -> None:
    row = store.spark.createDataFrame([(job_name, rid, as_of, *outcome, attempt)], RUNS)
    store.append("runs", row, f"{rid}~{attempt}")


def _sweep(
    d: Desk, store: DeskStore, as_of: dt.datetime, overdue_only: bool, ledger: DataFrame | None, rid: str
) -> tuple[DataFrame, tuple[int, ...]]:
    """Decide, log the decisions and publish the ledger; returns decisions and their counts."""
    cap, wait = read_cap_and_wait(d.desk_parameters)
    ledger = d.ledger if ledger is None else ledger
    decisions = sweep_decisions(d, as_of, cap, wait if overdue_only else None, ledger)
    log = with_messages(decisions).select(F.lit(rid).alias("run_id"), *DECISION_LOG.names[1:])
    store.append("decision_log", log, rid)
    logged = store.read_run("decision_log", rid, DECISION_LOG)
    snapshot = next_ledger(reduce_ledger(ledger), logged, as_of)
    store.publish("ledger", snapshot, rid)
    counts = logged.agg(
        F.count(F.lit(1)),
        *[F.count_if(F.col("outcome") == outcome) for outcome in ("assigned", "pending", "isolated")],
    ).first()
    return logged.select(*DECISION_COLUMNS), tuple(counts)


# -- queries -------------------------------------------------------------------


def sweep_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep the overdue backlog at the snapshot time; returns the decisions."""
    d = desk(spark, tables_dir)
    run = run_sweep(spark, d, store_for(spark, tables_dir, "sweep_backlog"), SNAPSHOT_AS_OF)
    return run.decisions


def sweep_all_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mass-assign every pending request by hand, the wait switched off."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "sweep_all_pending")
    run = run_sweep(spark, d, store, SNAPSHOT_AS_OF, overdue_only=False, job_name="manual_sweep")
    return run.decisions


def decision_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision log of the sweep at the snapshot time."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "decision_log")
    run = run_sweep(spark, d, store, SNAPSHOT_AS_OF)
    return store.read_run("decision_log", run.run_id, DECISION_LOG).select(
        "request_id", "agent_id", "prior_load", "outcome", "message"
    )


def publish_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the swept ledger as a new version and read the newest version back."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "publish_snapshot")
    run = run_sweep(spark, d, store, SNAPSHOT_AS_OF)
    return run.ledger


def plan_cap(spark: SparkSession, tables_dir: str, caps: range = range(1, 11)) -> DataFrame:
    """What the sweep at the snapshot would do under each possible cap; nothing is written."""
    d = desk(spark, tables_dir)
    wait = read_parameters(d.desk_parameters, {"wait_minutes": WAIT_MINUTES})["wait_minutes"]
    ok, _ = split_unknown_clients(sweep_candidates(d.ledger, d.requests, SNAPSHOT_AS_OF, wait), d.desk_clients)
    return plan_caps(rank_queue(ok), agent_load(d.agents, d.ledger), list(caps))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one backlog sweep.")
    parser.add_argument("--tables", required=True, help="folder with the desk tables")
    parser.add_argument("--as-of", required=True, help="sweep clock, e.g. 2025-07-01T00:00:00")
    parser.add_argument("--all-pending", action="store_true", help="switch the wait off")
    args = parser.parse_args(argv)
    from deskroute.session import build_session

    spark = build_session()
    as_of = dt.datetime.fromisoformat(args.as_of)
    shared = shared_desk(spark, args.tables, per_application=False)
    d = shared.tables()
    # Requests that reached the stored ledger by other ways since are taken in.
    stored = desk(spark, args.tables).ledger
    ledger = d.ledger.unionByName(stored.join(d.ledger.select("request_id"), "request_id", "left_anti"))
    run = run_sweep(spark, d, shared.store, as_of, overdue_only=not args.all_pending, ledger=ledger)
    print(run.run_id)


if __name__ == "__main__":
    main()
