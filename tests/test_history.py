"""Loads and caps at each assignment against a plain loop, and sweeps taken back."""

from __future__ import annotations

import random

import pytest

from desk_builder import at
from deskroute.functions.ledger import reduce_ledger
from deskroute.operators.assignment import take_back
from deskroute.operators.history import audit_caps, peak_loads

HELD = "request_id long, agent_id long, assigned_at timestamp_ntz, finished_at timestamp_ntz"
CAPS = "valid_from timestamp_ntz, value long"


def test_loads_equal_a_loop_with_one_busy_agent(spark):
    draw = random.Random(5)
    held = []
    for request in range(600):
        agent = 1 if request % 3 == 0 else draw.randrange(2, 40)
        start = draw.randrange(100)
        end = None if draw.random() < 0.2 else start + draw.randrange(1, 30)
        held.append((request, agent, at(start), None if end is None else at(end)))
    caps = [(None, 2), (at(20), 5), (at(60), 3)]
    want = {}
    for request, agent, start, _ in held:
        load = sum(
            a == agent and (s, r) <= (start, request) and (e is None or e > start) for r, a, s, e in held
        )
        cap = [value for since, value in caps if since is None or since <= start][-1]
        want[request] = (agent, start, cap, load, load > cap)
    audited = audit_caps(spark.createDataFrame(held, HELD), spark.createDataFrame(caps, CAPS)).cache()
    assert {r[0]: tuple(r[1:]) for r in audited.collect()} == want
    peaks = {r[0]: (r[1], r[2]) for r in peak_loads(audited).collect()}
    for agent in {a for _, a, *_ in held}:
        loads = [(-load, start) for a, start, _, load, _ in want.values() if a == agent]
        assert peaks[agent] == (-min(loads)[0], min(loads)[1])


@pytest.mark.parametrize("caps, cap", [([], None), ([(at(5), 1)], None), ([(at(4), 1)], 1)])
def test_odd_assignments_and_caps(spark, caps, cap):
    held = [(1, None, at(1), None), (2, 1, None, None), (3, 1, at(4), at(4)), (4, 1, at(5), None)]
    audited = audit_caps(spark.createDataFrame(held, HELD), spark.createDataFrame(caps, CAPS))
    rows = {r["request_id"]: (r["load"], r["cap"]) for r in audited.collect()}
    assert rows == {3: (1, cap), 4: (1, 1 if caps else None)}


def test_only_untouched_assignments_are_taken_back(spark, store_dir):
    ledger = [(1, 7, 2, at(9)), (2, 7, 3, at(9)), (3, 8, 2, at(9)), (4, 7, 2, at(10)), (5, None, 1, None)]
    reduced = spark.createDataFrame(ledger, "request_id long, agent_id long, state_id long, assigned_at timestamp_ntz")
    given = spark.createDataFrame([(i, 7) for i in (1, 2, 3, 4)], "request_id long, agent_id long")
    found = {tuple(r) for r in take_back(reduced, given, at(9)).collect()}
    assert found == {(1, None, 1, None), *ledger[1:]}
