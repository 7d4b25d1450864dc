"""Connected components of a graph held as a table of edges.

Each task first reduces its own edges to a forest, every node pointing at the smallest
one it is connected to; tasks take about ``TASK_EDGES`` edges each. What still
connects the forests of different tasks is settled by alternating the "large star" and
"small star" steps of Kiveris et al. (2014): each step moves neighbours towards the smallest
node they know of, until every node points straight at the smallest node of its
component. A node with very many neighbours only ever takes part in a partial
aggregation and in an equi-join, which adaptive execution can split. Each round is
cut with a reliable checkpoint, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.session import cut_lineage

TASK_EDGES = 1 << 20


def smallest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some edges, and the smallest node it is connected to."""
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        after = root.copy()
        for end in (left, right):
            np.minimum.at(after, root[end], least)
        after = after[after]
        if (after == root).all():
            return nodes, nodes[root]
        root = after


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches]
    if columns:
        nodes, roots = smallest_connected(*(np.concatenate(c) for c in zip(*columns)))
        own = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(roots[own])], ["node", "other"])


def _pull(edges: DataFrame) -> DataFrame:
    """``edges`` (node, other) with ``least``: the node's smallest neighbour or itself."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def _is_settled(pairs: DataFrame) -> bool:
    """Whether every node points at one other node only, which points at none."""
    ends = pairs.select("node", F.lit(1).alias("points"), F.lit(0).alias("pointed_at")).union(
        pairs.select("other", F.lit(0), F.lit(1))
    )
    both = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("pointed_at").alias("pointed_at"))
    return both.where("points > 1 or (points > 0 and pointed_at > 0)").isEmpty()


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node it can reach.

    Returns (node, component), one row for each node that has an edge to another
    one; loops, repeated edges and nulls are ignored. No edges give no rows.
    """
    links = cut_lineage(edges.select("a", "b").where("a <> b"))
    tasks = links.count() // task_edges + 1
    pairs = cut_lineage(links.coalesce(tasks).mapInArrow(_forest, "node long, other long"))
    while tasks > 1 and not _is_settled(pairs):
        both = pairs.union(pairs.select("other", "node"))
        large = _pull(both).where("other > node").selectExpr("other AS node", "least AS other")
        pulled = _pull(large.distinct())
        small = pulled.where("other <> least").selectExpr("other AS node", "least AS other")
        own = pulled.selectExpr("node", "least AS other")
        pairs = cut_lineage(small.union(own).distinct())
    return pairs.selectExpr("node", "other AS component").union(
        pairs.selectExpr("other AS node", "other AS component").distinct()
    )
