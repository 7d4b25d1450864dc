"""Comparing a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import math
import os


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def rows_of(df) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in row) for row in df.collect()),
        key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r),
    )


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')"
            )
    result = con.execute(sql).fetchall()
    return sorted(
        (tuple(_norm(v) for v in row) for row in result),
        key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r),
    )


def assert_same_rows(df, sql: str, tables_dir: str, tolerance: float = 1e-6):
    got = rows_of(df)
    want = duckdb_rows(sql, tables_dir)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(a - b) <= tolerance * max(
                    1.0, abs(b)
                ), (g, w)
            else:
                assert a == b, (g, w)
