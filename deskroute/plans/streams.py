"""Stream queries: each runs its Structured Streaming job over the feeds in a
tables folder until every landed file is processed, then reads the result.

Streams keep their checkpoints beside the published tables of the job, so a
rerun resumes from the last completed micro-batch instead of starting over. The
query functions do so within one Spark application. As scheduled jobs, streams
also go on where an earlier application stopped::

    python -m deskroute.plans.streams --tables DIR register
    python -m deskroute.plans.streams --tables DIR loads
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from deskroute.functions.params import SWEEP_EVERY_MINUTES, read_parameters
from deskroute.plans.common import SNAPSHOT_AS_OF, desk, shared_desk, store_for
from deskroute.plans.sweep import list_runs, recorded_runs
from deskroute.sources.store import DeskStore
from deskroute.streaming import desk_stream, intake_stream
from deskroute.streaming.sources import feed_stream, heartbeat


def _checkpoint(store: DeskStore, name: str) -> str:
    return f"{store.root}/_checkpoints/{name}"


def _feed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    # A pattern, since a stream reads a single file only where one is matched.
    return feed_stream(spark, f"{tables_dir}/{table}.parque[t]", table)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def hourly_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake rows and distinct submissions per registration hour, late rows included."""
    store = store_for(spark, tables_dir, "hourly_intake_counts")
    _drain(
        intake_stream.start_hourly_counts(
            _feed(spark, tables_dir, "intake"), store, _checkpoint(store, "hourly")
        )
    )
    return intake_stream.hourly_counts(store)


def stream_register_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every submitted request id, registered or rejected, as the feed lands."""
    store = store_for(spark, tables_dir, "stream_register_intake")
    register_landed(spark, tables_dir, store)
    intake_stream.close_feed(store, desk(spark, tables_dir))
    return intake_stream.registration_outcomes(store)


def register_landed(spark: SparkSession, tables_dir: str, store: DeskStore) -> None:
    """Register what has landed since the last call; the newest instant waits for the next one."""
    feed, d = _feed(spark, tables_dir, "intake"), desk(spark, tables_dir)
    _drain(intake_stream.start_registration(spark, feed, d, store, _checkpoint(store, "register")))


def stream_agent_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent's active load after the completion stream is applied."""
    return loads_so_far(spark, tables_dir, store_for(spark, tables_dir, "stream_agent_load"))


def loads_so_far(spark: SparkSession, tables_dir: str, store: DeskStore) -> DataFrame:
    """Take in the completions that have landed since the last call; returns the loads."""
    feed = _feed(spark, tables_dir, "completions")
    _drain(desk_stream.start_load_tracking(feed, store, _checkpoint(store, "loads")))
    return desk_stream.loads_after_completions(store, desk(spark, tables_dir))


def stream_complete_and_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill decisions made as completion events stream in."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "stream_complete_and_backfill")
    _drain(
        desk_stream.start_complete_and_backfill(
            _feed(spark, tables_dir, "completions"), d, store, _checkpoint(store, "backfill")
        )
    )
    return store.read_all("backfills", desk_stream.BACKFILLS)


def stream_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after arrivals and completions stream in, assigned as they land."""
    d = desk(spark, tables_dir)
    store = store_for(spark, tables_dir, "stream_assign")
    events = desk_stream.desk_events(
        _feed(spark, tables_dir, "intake"), _feed(spark, tables_dir, "completions")
    )
    _drain(desk_stream.start_assignment(events, d, store, _checkpoint(store, "assign")))
    return desk_stream.current_ledger(store, d)


def periodic_sweep(spark: SparkSession, tables_dir: str, ticks: int = 3) -> DataFrame:
    """The first ``ticks`` sweeps of the heartbeat from the snapshot on, one run each.

    Between two ticks, completions that have come in free capacity. Each start
    handles the next tick and stops; the checkpoint carries the stream on, as it would
    across a restart. :func:`deskroute.streaming.desk_stream.start_periodic_sweep` with
    an interval runs without end.
    """
    shared = shared_desk(spark, tables_dir, "periodic_sweep")
    every = read_parameters(shared.tables().desk_parameters, {"every": SWEEP_EVERY_MINUTES})["every"]
    for _ in range(ticks - len(recorded_runs(shared.store))):
        beat = heartbeat(spark, SNAPSHOT_AS_OF, every)
        _drain(desk_stream.start_periodic_sweep(beat, shared, _checkpoint(shared.store, "heartbeat")))
    return list_runs(shared.store, desk_stream.SWEEP_JOB)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Take in what has landed since the last run.")
    parser.add_argument("--tables", required=True, help="folder with the desk tables")
    parser.add_argument("job", choices=["register", "loads"])
    args = parser.parse_args(argv)
    from deskroute.session import build_session

    spark = build_session()
    store = store_for(spark, args.tables, f"stream-{args.job}", per_application=False)
    if args.job == "register":
        register_landed(spark, args.tables, store)
    else:
        store.publish("agent_loads", loads_so_far(spark, args.tables, store), f"loads-{len(store.committed_runs('agent_loads')) + 1}")


if __name__ == "__main__":
    main()
