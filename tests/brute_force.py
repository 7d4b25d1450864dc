"""Plain-Python simulations of the desk's rules, one event at a time, for tests."""

from __future__ import annotations

import datetime as dt
import math


def minute_sweeps(ledger, requests, clients, agents, completions, cap, wait, start, ticks):
    """Tick by tick: finish due active requests, then sweep the overdue backlog."""
    rows = {}
    for rid, agent, state, at in ledger:
        if rid is None:
            continue
        key = (
            state is None,
            -(state or 0),
            agent is None,
            agent or 0,
            at is None,
            at or dt.datetime.min,
        )
        if rid not in rows or key < rows[rid][0]:
            rows[rid] = (key, [agent, state, at])
    state = {rid: v[1] for rid, v in rows.items()}
    reg = {r[0]: r for r in requests}
    known = {c[0] for c in clients}
    agent_ids = sorted(a[0] for a in agents)
    first = {}
    for event_id, rid, _agent, finished, _recv in completions:
        if rid is None:
            continue
        if rid not in first or (finished, event_id) < first[rid]:
            first[rid] = (finished, event_id)
    out = {}
    for i in range(1, ticks + 1):
        t = start + dt.timedelta(minutes=i)
        for rid, (agent, st, at) in state.items():
            if st == 2 and rid in first and first[rid][0] <= t:
                state[rid][1] = 3
        loads = {a: 0 for a in agent_ids}
        for rid, (agent, st, at) in state.items():
            if st == 2 and agent in loads:
                loads[agent] += 1
        cands = []
        for rid, (agent, st, at) in state.items():
            r = reg.get(rid)
            if st != 1 or r is None or r[3] is None:
                continue
            if r[3] < t - dt.timedelta(minutes=wait) and r[1] in known:
                cands.append((r[3], rid))
        for _, rid in sorted(cands):
            open_agents = [(load, a) for a, load in loads.items() if load < cap]
            if not open_agents:
                break
            load, a = min(open_agents)
            loads[a] += 1
            state[rid] = [a, 2, t]
            out[rid] = (t, a, load)
    return out


def ceil_minutes(delta: dt.timedelta) -> int:
    return math.ceil(delta.total_seconds() / 60)
