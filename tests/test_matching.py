"""Slot matching equals the one-at-a-time least-loaded loop it replaces."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from deskroute.operators.matching import assign_in_order, fill_level


def sequential(loads: dict[int, int], cap: int, queue: list[int]):
    """The desk's own rule, one request at a time: lowest load under cap, lowest id."""
    current = dict(loads)
    out = {}
    for request in queue:
        open_agents = [(load, agent) for agent, load in current.items() if load < cap]
        if not open_agents:
            out[request] = (None, None)
            continue
        load, agent = min(open_agents)
        out[request] = (agent, load)
        current[agent] = load + 1
    return out


def matched(spark, loads: dict[int, int], cap: int, queue: list[int]):
    q = spark.createDataFrame(
        [(r, i + 1) for i, r in enumerate(queue)], "request_id long, position long"
    )
    l = spark.createDataFrame(list(loads.items()), "agent_id long, load long")
    rows = assign_in_order(q, l, cap).collect()
    return {r["request_id"]: (r["agent_id"], r["prior_load"]) for r in rows}


cases = st.tuples(
    st.dictionaries(st.integers(1, 9), st.integers(0, 6), max_size=5),
    st.integers(0, 6),
    st.integers(0, 12),
)


@settings(max_examples=25, deadline=None)
@given(cases)
def test_slots_equal_sequential_loop(spark, case):
    loads, cap, n = case
    queue = list(range(100, 100 + n))
    assert matched(spark, loads, cap, queue) == sequential(loads, cap, queue)


def test_fill_level_is_lowest_sufficient_level(spark):
    loads = {1: 0, 2: 2, 3: 5}
    df = spark.createDataFrame(list(loads.items()), "agent_id long, load long")

    def below(w):
        return sum(max(0, w - load) for load in loads.values())

    for cap in (0, 1, 3, 6, 10):
        for demand in range(0, 15):
            got = fill_level(df, cap, demand)
            want = next((w for w in range(0, cap + 1) if below(w) >= demand), cap)
            if demand == 0 or cap == 0:
                want = 0
            assert got == want, (cap, demand, got, want)


def test_example_from_the_design(spark):
    # Loads a=0 and b=2 with cap 3: five requests go to a, a, a, b, then wait.
    got = matched(spark, {1: 0, 2: 2}, 3, [11, 12, 13, 14, 15])
    assert got == {11: (1, 0), 12: (1, 1), 13: (1, 2), 14: (2, 2), 15: (None, None)}
