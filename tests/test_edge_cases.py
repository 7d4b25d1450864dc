"""Edge cases of the assignment rules, each on a desk built for it."""

from __future__ import annotations

import datetime as dt

import pytest

from desk_builder import at, write_desk
from deskroute.functions.params import BadParameter
from deskroute.plans import backlog, integrity, sweep
from deskroute.plans.common import desk, store_for

SWEEP_AT = dt.datetime(2024, 1, 1, 10, 0, 0)


def _loaded_desk(spark, loads, cap=2, pending=(), params=None, clients=None, extra=None):
    """Agents 1..n with the given loads; ``pending`` are (request_id, seconds) pairs."""
    ledger, requests = [], []
    rid = 1000
    for agent, load in enumerate(loads, start=1):
        for _ in range(load):
            rid += 1
            requests.append((rid, 1, None, at(0)))
            ledger.append((rid, agent, 2, at(0)))
    for request_id, seconds in pending:
        requests.append((request_id, 1, None, at(seconds) if seconds is not None else None))
        ledger.append((request_id, None, 1, None))
    tables = {
        "agents": [(a, f"agent {a}") for a in range(1, len(loads) + 1)],
        "desk_clients": clients if clients is not None else [(1, "client one")],
        "requests": requests,
        "ledger": ledger,
    }
    tables.update(extra or {})
    return write_desk(spark, tables, params or (("1", str(cap)), ("2", "1")))


def _sweep(spark, folder, as_of=SWEEP_AT, **kw):
    d = desk(spark, folder)
    run = sweep.run_sweep(spark, d, store_for(spark, folder, "edge"), as_of, **kw)
    return sorted(
        (r["request_id"], r["agent_id"], r["state_id"], r["reason"]) for r in run.decisions.collect()
    )


def test_saturated_sweep_keeps_one_pending_row(spark, store_dir):
    folder = _loaded_desk(spark, [2, 2], cap=2, pending=[(1, 1)])
    d = desk(spark, folder)
    store = store_for(spark, folder, "saturated")
    first = sweep.run_sweep(spark, d, store, SWEEP_AT)
    second = sweep.run_sweep(spark, d, store, SWEEP_AT + dt.timedelta(minutes=1), ledger=first.ledger)
    rows = [r for r in second.ledger.collect() if r["request_id"] == 1]
    assert [(r["agent_id"], r["state_id"]) for r in rows] == [(None, 1)]


@pytest.mark.parametrize("cap", [2, 3])
def test_idle_agent_counts_as_load_zero(spark, store_dir, cap):
    folder = _loaded_desk(spark, [0, 2], cap=cap, pending=[(1, 1)])
    assert _sweep(spark, folder) == [(1, 1, 2, None)]


def test_cap_is_per_agent_not_pool_average(spark, store_dir):
    folder = _loaded_desk(spark, [1, 5], cap=2, pending=[(1, 1)])
    assert _sweep(spark, folder) == [(1, 1, 2, None)]


def test_wait_threshold_is_strict(spark, store_dir):
    # Waits of 59, 60 and 61 seconds at the sweep; threshold one minute.
    as_of = at(100)
    folder = _loaded_desk(spark, [0, 0], cap=5, pending=[(1, 41), (2, 40), (3, 39)])
    assert _sweep(spark, folder, as_of=as_of) == [(3, 1, 2, None)]


def test_ties_go_lowest_request_to_lowest_agent(spark, store_dir):
    folder = _loaded_desk(spark, [0, 0], cap=1, pending=[(7, 5), (3, 5)])
    assert _sweep(spark, folder) == [(3, 1, 2, None), (7, 2, 2, None)]


def test_unknown_client_is_isolated_and_next_is_assigned(spark, store_dir):
    folder = _loaded_desk(spark, [0], cap=2, pending=[(1, 1), (2, 2)])
    d = desk(spark, folder)
    requests = d.requests.collect()
    rows = [(r["request_id"], 99 if r["request_id"] == 1 else r["client_id"], r["note"], r["registered_at"]) for r in requests]
    folder2 = write_desk(
        spark,
        {
            "agents": [(1, "agent 1")],
            "desk_clients": [(1, "client one")],
            "requests": rows,
            "ledger": [(r[0], None, 1, None) for r in rows],
        },
    )
    assert _sweep(spark, folder2) == [(1, None, 1, "unknown client"), (2, 1, 2, None)]


@pytest.mark.parametrize("value", [None, "abc", " 2.5 "])
def test_bad_cap_fails_and_writes_nothing(spark, store_dir, value):
    params = (("2", "1"),) if value is None else (("1", value), ("2", "1"))
    folder = _loaded_desk(spark, [0], pending=[(1, 1)], params=params)
    d = desk(spark, folder)
    store = store_for(spark, folder, "bad")
    with pytest.raises(BadParameter):
        sweep.run_sweep(spark, d, store, SWEEP_AT)
    assert store.latest_path("ledger") is None


def test_padded_cap_is_read(spark, store_dir):
    folder = _loaded_desk(spark, [0], pending=[(1, 1)], params=(("1", " 3 "), ("2", "1")))
    row = integrity.get_parameters(spark, folder).collect()[0]
    assert (row["cap"], row["wait_minutes"]) == (3, 1)


def test_null_registration_time_queues_last(spark, store_dir):
    folder = _loaded_desk(spark, [0], pending=[(1, None), (2, 5), (3, 1)])
    got = [(r["request_id"], r["position"]) for r in backlog.fifo_queue(spark, folder).collect()]
    assert sorted(got) == [(1, 3), (2, 2), (3, 1)]


def test_overdue_never_takes_null_times(spark, store_dir):
    folder = _loaded_desk(spark, [0], pending=[(1, None), (2, 5)])
    got = _sweep(spark, folder)
    assert got == [(2, 1, 2, None)]
    manual = sorted(
        (r["request_id"], r["state_id"])
        for r in sweep.run_sweep(
            spark, desk(spark, folder), store_for(spark, folder, "manual"), SWEEP_AT,
            overdue_only=False, job_name="manual",
        ).decisions.collect()
    )
    assert manual == [(1, 2), (2, 2)]


def test_seeded_idle_pick_is_repeatable_and_idle(spark, store_dir):
    from deskroute.operators.workload import first_idle_agent

    folder = _loaded_desk(spark, [0, 1, 0, 0, 2, 0], cap=3)
    d = desk(spark, folder)
    lowest = first_idle_agent(d.agents, d.ledger).collect()[0]["agent_id"]
    assert lowest == 1
    picks = {first_idle_agent(d.agents, d.ledger, seed=s).collect()[0]["agent_id"] for s in range(12)}
    assert picks <= {1, 3, 4, 6} and len(picks) > 1
    again = first_idle_agent(d.agents, d.ledger, seed=5).collect()[0]["agent_id"]
    assert again == first_idle_agent(d.agents, d.ledger, seed=5).collect()[0]["agent_id"]
