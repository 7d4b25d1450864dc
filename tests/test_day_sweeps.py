"""A day of minute sweeps equals the tick-by-tick loop, chains of same-day finishes included."""

from __future__ import annotations

import datetime as dt
import os
import random

from brute_force import minute_sweeps as brute
from table_folders import data_root
from desk_builder import write_desk
from deskroute.plans import simulation
from deskroute.plans.common import SNAPSHOT_AS_OF, desk

START = dt.datetime(2024, 1, 2, 0, 0, 0)


def _compare(spark, folder, start, ticks):
    d = desk(spark, folder)
    got = {
        r["request_id"]: (r["swept_at"], r["agent_id"], r["prior_load"])
        for r in simulation.minute_sweeps(d, start, ticks).collect()
    }
    want = brute(
        d.ledger.collect(), d.requests.collect(), d.desk_clients.collect(), d.agents.collect(),
        d.completions.collect(), 2, 1, start, ticks,
    )
    assert got == want
    return got


def test_chained_same_day_finishes(spark, store_dir):
    rng = random.Random(7)
    agents = [(a, f"agent {a}") for a in range(1, 5)]
    ledger, requests, completions = [], [], []
    rid = 0
    # Active work: one agent over the cap, one idle, two at the cap.
    for agent, load in ((1, 4), (2, 0), (3, 2), (4, 1)):
        for _ in range(load):
            rid += 1
            requests.append((rid, 1, None, START - dt.timedelta(days=2)))
            ledger.append((rid, agent, 2, START - dt.timedelta(days=1)))
            if rng.random() < 0.8:
                completions.append((1000 + rid, rid, agent, START + dt.timedelta(minutes=rng.randint(1, 50)), START))
    # A backlog in which most requests also finish early in the day.
    for i in range(30):
        rid += 1
        requests.append((rid, 1 if i % 9 else 2, None, START - dt.timedelta(hours=1, seconds=i % 4)))
        ledger.append((rid, None, 1, None))
        ledger.append((rid, None, 1, None))
        if rng.random() < 0.7:
            when = START + dt.timedelta(minutes=rng.randint(0, 40), seconds=rng.randint(0, 59))
            completions.append((1000 + rid, rid, None, when, when))
    folder = write_desk(
        spark,
        {
            "agents": agents,
            "desk_clients": [(1, "client")],
            "requests": requests,
            "ledger": ledger,
            "completions": completions,
        },
    )
    got = _compare(spark, folder, START, 60)
    assert len(got) > 10


def test_matches_loop_on_dirty_tables(spark, store_dir):
    _compare(spark, os.path.join(data_root(), "odd"), SNAPSHOT_AS_OF, 1440)


def test_hourly_throughput_matches_loop(spark, store_dir):
    rng = random.Random(5)
    agents = [(a, f"agent {a}") for a in range(1, 4)]
    ledger, requests, completions = [], [], []
    rid = 0
    for agent, load in ((1, 2), (2, 2), (3, 1)):
        for _ in range(load):
            rid += 1
            requests.append((rid, 1, None, START - dt.timedelta(days=1)))
            ledger.append((rid, agent, 2, START - dt.timedelta(hours=3)))
            completions.append((900 + rid, rid, agent, START + dt.timedelta(minutes=rng.randint(1, 170)), START))
    known = unknown = 0
    for i in range(20):
        rid += 1
        client = 2 if i % 7 == 3 else 1
        known += client == 1
        unknown += client == 2
        requests.append((rid, client, None, START - dt.timedelta(hours=1, seconds=i)))
        ledger.append((rid, None, 1, None))
        if rng.random() < 0.6:
            when = START + dt.timedelta(minutes=rng.randint(5, 170))
            completions.append((900 + rid, rid, None, when, when))
    folder = write_desk(
        spark,
        {
            "agents": agents,
            "desk_clients": [(1, "client")],
            "requests": requests,
            "ledger": ledger,
            "completions": completions,
        },
    )
    d = desk(spark, folder)
    swept = _compare(spark, folder, START, 180)
    per_hour = [0, 0, 0]
    for swept_at, _agent, _prior in swept.values():
        per_hour[((swept_at - START) // dt.timedelta(minutes=1) - 1) // 60] += 1
    rows = sorted(simulation.hourly_sweep_throughput(spark, d, START, 3).collect())
    assert [r["hour_start"] for r in rows] == [START + dt.timedelta(hours=h) for h in range(3)]
    assert [r["assigned"] for r in rows] == per_hour
    waiting = known
    for r, assigned in zip(rows, per_hour):
        waiting -= assigned
        assert r["still_waiting"] == waiting
        assert r["isolated"] == unknown
    assert sum(per_hour) > 0 and waiting >= 0
