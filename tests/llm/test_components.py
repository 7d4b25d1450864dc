"""Connected components against a plain search, whole and split over many tasks."""

from __future__ import annotations

import random

import pytest

from deskroute.llm.components import connected_components


def _expected(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


@pytest.mark.parametrize("task_edges", [1 << 20, 40])
def test_components_of_chains_stars_and_random_edges(spark, task_edges):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)] + [(499, 530)]
    loose = [(draw.randrange(1000, 1300), draw.randrange(1000, 1300)) for _ in range(150)]
    edges = [*chain, *star, *loose, *loose[:20], (7, 7), (None, 8), (-5, 2**62)]
    draw.shuffle(edges)
    table = spark.createDataFrame(edges, "a long, b long").repartition(8)
    found = {r["node"]: r["component"] for r in connected_components(table, task_edges).collect()}
    assert found == _expected(edges)
    assert connected_components(table.where("false")).count() == 0
