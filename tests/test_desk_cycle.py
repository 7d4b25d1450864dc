"""Jobs that share one desk: each sees what the others changed, and repeating one changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from desk_builder import at, write_desk
from deskroute.operators.matching import rank_queue
from deskroute.operators.staffing import plan_caps
from deskroute.operators.workload import agent_load
from deskroute.plans import sweep
from deskroute.plans.common import desk, shared_desk
from deskroute.schemas import DESK_PARAMETERS
from deskroute.streaming import desk_stream

SWEEP_AT = dt.datetime(2024, 1, 1, 12)


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture
def folder(spark):
    """One agent at the cap, one request waiting, a feed with a third request and one finish."""
    return write_desk(
        spark,
        {
            "desk_clients": [(1, "client")],
            "agents": [(7, "agent")],
            "products": [(1, 1, "product", None)],
            "requests": [(i, 1, None, at(i)) for i in (1, 2, 3)],
            "ledger": [(1, 7, 2, at(1)), (2, 7, 2, at(2)), (3, None, 1, None)],
            "intake": [(4, "product", 1, 1, None, None, None, at(40), at(41)),
                       (5, "product", 1, 1, None, None, None, at(50), at(51))],
            "completions": [(1, 1, 7, at(60), at(61)), (2, 4, 7, at(90), at(3600))],
        },
    )


def _cap(spark, value):
    return spark.createDataFrame([(1, "cap", value)], DESK_PARAMETERS)


def test_capacity_freed_between_two_ticks_is_used(spark, store_dir, folder):
    shared = shared_desk(spark, folder)
    found = []
    for batch, seconds in enumerate((30, 90, 150)):
        # The first request is finished 61 s after the start; the wait is one minute.
        beat = spark.createDataFrame([(at(seconds),)], "tick timestamp_ntz")
        desk_stream.sweep_tick(shared, beat, batch)
        desk_stream.sweep_tick(shared, beat, batch)
        found.append(_rows(shared.tables().ledger, "request_id", "state_id"))
    assert found == [[(1, 2), (2, 2), (3, 1)], [(1, 3), (2, 2), (3, 2)], [(1, 3), (2, 2), (3, 2)]]
    runs = sweep.list_runs(shared.store, desk_stream.SWEEP_JOB)
    assert _rows(runs, "as_of", "assigned") == [(at(30), 0), (at(90), 1), (at(150), 0)]


def test_caps_are_planned_as_separate_sweeps_would_run(spark, store_dir):
    # Made-up loads 0, 1, 1, 4 and twelve waiting requests.
    held = [(1, 2), (2, 3), *((i, 4) for i in range(3, 7))]
    waiting = range(10, 22)
    folder = write_desk(spark, {
        "desk_clients": [(1, "client")],
        "agents": [(a, "agent") for a in (1, 2, 3, 4)],
        "requests": [(i, 1, None, at(i)) for i in (*range(1, 7), *waiting)],
        "ledger": [(r, a, 2, at(r)) for r, a in held] + [(r, None, 1, None) for r in waiting],
    })
    d = desk(spark, folder)
    queue = rank_queue(sweep.sweep_candidates(d.ledger, d.requests, SWEEP_AT, 1))
    planned = plan_caps(queue, agent_load(d.agents, d.ledger), list(range(1, 7))).orderBy("cap").collect()
    assert [r["cap"] for r in planned] == list(range(1, 7))
    for row in planned:
        decided = sweep.sweep_decisions(d, SWEEP_AT, row["cap"], 1).collect()
        loads = {1: 0, 2: 1, 3: 1, 4: 4}
        left = [at(r["request_id"]) for r in decided if r["agent_id"] is None]
        for r in decided:
            if r["agent_id"] is not None:
                loads[r["agent_id"]] += 1
        assert tuple(row)[1:] == (
            len(decided) - len(left), len(left), min(left, default=None), sum(n >= row["cap"] for n in loads.values()),
        )
