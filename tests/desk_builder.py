"""Small desks built row by row for tests; every table gets its declared schema."""

from __future__ import annotations

import datetime as dt
import tempfile

from deskroute import schemas

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_desk(spark, tables: dict[str, list[tuple]], params=(("1", "2"), ("2", "1"))) -> str:
    """Write a desk to a fresh folder; tables not given are empty."""
    folder = tempfile.mkdtemp(prefix="deskroute-desk-")
    rows = dict(tables)
    rows.setdefault(
        "desk_parameters", [(int(i), f"setting {i}", v) for i, v in params]
    )
    rows.setdefault("product_types", [(1, "build"), (2, "change"), (3, "advice")])
    rows.setdefault("support_types", [(1, "hosting"), (2, "defect"), (3, "billing")])
    for name, schema in schemas.DESK_TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
