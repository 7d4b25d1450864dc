"""The desk's walkthrough: two agents, cap 2, five requests, one finish, one sweep."""

from __future__ import annotations

import datetime as dt

from desk_builder import at, write_desk
from deskroute.functions.ledger import reduce_ledger
from deskroute.operators.assignment import complete_requests
from deskroute.plans import completion, sweep
from deskroute.plans.common import desk, shared_desk, store_for
from deskroute.sources.store import DeskStore


def _ledger(df):
    return sorted((r["request_id"], r["agent_id"], r["state_id"]) for r in df.collect())


def _base(spark, ledger_rows):
    return write_desk(
        spark,
        {
            "desk_clients": [(i, f"client {i}") for i in range(1, 6)],
            "agents": [(1, "agent one"), (2, "agent two")],
            "products": [(i, i, f"product {i}", None) for i in range(1, 4)],
            "requests": [(i, i, None, at(i)) for i in range(1, 6)],
            "product_requests": [(1, 1), (2, 2), (3, 3), (4, 1), (5, 1)],
            "ledger": ledger_rows,
        },
    )


def test_finish_then_sweep_takes_only_request_five(spark, store_dir):
    ledger = [
        (1, 1, 2, at(1)),
        (2, 2, 2, at(2)),
        (3, 1, 2, at(3)),
        (4, 2, 2, at(4)),
        (5, None, 1, None),
    ]
    folder = _base(spark, ledger)
    d = desk(spark, folder)
    done = spark.createDataFrame([(1, 1, 1, at(60), at(61))], d.completions.schema)
    store = DeskStore(spark, f"{store_dir}/scenario")
    after_finish = complete_requests(reduce_ledger(d.ledger), done)
    assert _ledger(after_finish) == [(1, 1, 3), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, None, 1)]
    run = sweep.run_sweep(spark, d, store, dt.datetime(2024, 1, 1, 9, 5), ledger=after_finish)
    assert _ledger(run.ledger) == [(1, 1, 3), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, 1, 2)]
    # Rows 1 to 4 keep their assignment times; only request 5 is stamped.
    times = {r["request_id"]: r["assigned_at"] for r in run.ledger.collect()}
    assert times[3] == at(3) and times[5] == dt.datetime(2024, 1, 1, 9, 5)


def test_finish_with_backfill_assigns_at_once(spark, store_dir):
    ledger = [
        (1, 1, 2, at(1)),
        (2, 2, 2, at(2)),
        (3, 1, 2, at(3)),
        (4, 2, 2, at(4)),
        (5, None, 1, None),
    ]
    folder = _base(spark, ledger)
    d = desk(spark, folder)
    done = spark.createDataFrame([(1, 1, 1, at(60), at(61))], d.completions.schema)
    result = completion.complete_and_backfill_run(spark, d, done, dt.datetime(2024, 1, 1, 9, 1))
    rows = [(r["request_id"], r["agent_id"], r["state_id"]) for r in result.backfills.collect()]
    assert rows == [(5, 1, 2)]
    assert _ledger(result.ledger) == [(1, 1, 3), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, 1, 2)]


def test_second_sweep_without_freed_capacity_changes_nothing(spark, store_dir):
    ledger = [(1, 1, 2, at(1)), (2, 2, 2, at(2)), (3, 1, 2, at(3)), (4, 2, 2, at(4)), (5, None, 1, None)]
    folder = _base(spark, ledger)
    d = desk(spark, folder)
    store = store_for(spark, folder, "repeat")
    first = sweep.run_sweep(spark, d, store, dt.datetime(2024, 1, 1, 9, 5))
    second = sweep.run_sweep(
        spark, d, store, dt.datetime(2024, 1, 1, 9, 6), ledger=first.ledger
    )
    assert _ledger(first.ledger) == _ledger(second.ledger)
    assert [r["state_id"] for r in second.decisions.collect()] == [1]


def test_scheduled_sweeps_continue_from_the_previous_run(spark, store_dir, capsys):
    ledger = [(1, 1, 2, at(1)), (2, 2, 2, at(2)), (3, None, 1, None), (4, None, 1, None), (5, None, 1, None)]
    folder = _base(spark, ledger)
    sweep.main(["--tables", folder, "--as-of", "2024-01-01T09:05:00"])
    sweep.main(["--tables", folder, "--as-of", "2024-01-01T09:06:00"])
    runs = capsys.readouterr().out.split()
    assert runs == ["backlog_sweep-20240101T090500", "backlog_sweep-20240101T090600"]
    store = shared_desk(spark, folder, per_application=False).store
    latest = _ledger(store.read_latest("ledger"))
    # Cap 2: the first run fills both agents' second slot; the second finds no room.
    assert latest == [(1, 1, 2), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, None, 1)]
    assert len(store.committed_runs("ledger")) == 2
