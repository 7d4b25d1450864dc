"""Groupings and joins of large tables get more tasks the more rows there are."""

from __future__ import annotations

import pytest

from deskroute.functions import joins, ledger
from deskroute.operators import integrity


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(joins, "LARGE_ROWS", 1)
    monkeypatch.setattr(joins, "TASK_ROWS", 100)


def test_orphans_of_a_large_parent_are_found_in_many_tasks(spark, every_table_is_large):
    tables = {
        "ledger": spark.range(3000).selectExpr("IF(id % 7 = 0, NULL, id % 2000) AS request_id"),
        "requests": spark.range(1990).selectExpr("IF(id = 5, NULL, id) AS request_id"),
    }
    orphans = integrity.orphan_values(tables.get, "ledger", "request_id", "requests", "request_id")
    held = [i % 2000 for i in range(3000) if i % 7]
    expected = {i: held.count(i) for i in held if i >= 1990 or i == 5}
    assert {r["value"]: r["orphan_rows"] for r in orphans.collect()} == expected
    assert orphans.rdd.getNumPartitions() > 20


def test_a_large_ledger_is_reduced_in_many_tasks(spark, every_table_is_large):
    rows = spark.range(4000).selectExpr(
        "IF(id = 9, NULL, id % 2500) AS request_id", "id AS agent_id", "1 + id DIV 2500 AS state_id",
        "CAST(NULL AS timestamp_ntz) AS assigned_at",
    )
    expected = {i: (i + 2500, 2) if i < 1500 else (i, 1) for i in range(2500)}
    reduced = ledger.reduce_ledger(rows)
    assert {r["request_id"]: (r["agent_id"], r["state_id"]) for r in reduced.collect()} == expected
    states = ledger.request_states(rows)
    assert {r["request_id"]: r["state_id"] for r in states.collect()} == {i: s for i, (_, s) in expected.items()}
    assert min(reduced.rdd.getNumPartitions(), states.rdd.getNumPartitions()) > 30
