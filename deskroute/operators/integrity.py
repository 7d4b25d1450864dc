"""Integrity checks over the desk tables.

The tables carry declared keys, references and text limits (see
:mod:`deskroute.schemas`) but nothing enforces them on bulk data, so these
checks report offending values with a reason instead of rejecting rows one
at a time. Each check is one aggregation per table: grouping by the key or
reference combines map-side, so a hot value costs one partial count per
task, never a skewed shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute import schemas
from deskroute.functions import joins
from deskroute.functions.text import utf8_bytes

STATES_PARENT = "states"
STATE_IDS = (schemas.PENDING, schemas.ASSIGNED, schemas.FINISHED)

Loader = Callable[[str], DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; the null key forms its own group."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))


def check_primary_keys(load: Loader) -> DataFrame:
    """Null or repeated keys: ``table_name, key_value, reason, row_count``."""
    parts = []
    for table, key in schemas.PRIMARY_KEYS:
        counts = key_counts(load(table), key)
        parts.append(
            counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"),
                "key_value",
                F.when(F.col("key_value").isNull(), "null key")
                .otherwise("repeated key")
                .alias("reason"),
                "row_count",
            )
        )
    return _union(parts)


def _parent_keys(load: Loader, parent: str, parent_key: str) -> DataFrame:
    if parent == STATES_PARENT:
        spark = load("ledger").sparkSession
        return spark.createDataFrame([(s,) for s in STATE_IDS], "value long")
    return load(parent).select(F.col(parent_key).alias("value"))


def orphan_values(load: Loader, child: str, column: str, parent: str, parent_key: str) -> DataFrame:
    """``(value, orphan_rows)`` of non-null references with no parent row.

    References to a small table are few values, counted before they travel. Those to a
    large one are dealt out together with its keys.
    """
    values = load(child).select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    parents = _parent_keys(load, parent, parent_key)
    if parents.count() >= joins.LARGE_ROWS:
        values, parents = joins.dealt_by("value", values, parents)
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("orphan_rows"))
    return counts.join(parents.distinct(), "value", "left_anti")


def check_foreign_keys(load: Loader) -> DataFrame:
    """References to missing rows: ``table_name, column_name, value, orphan_rows``."""
    parts = [
        orphan_values(load, child, column, parent, parent_key).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "value",
            "orphan_rows",
        )
        for child, column, parent, parent_key in schemas.FOREIGN_KEYS
    ]
    return _union(parts)


def check_lengths(load: Loader) -> DataFrame:
    """Stored text over its byte limit: ``table_name, column_name, key_value, byte_length``."""
    parts = []
    for table, column, limit in schemas.LENGTH_LIMITS:
        df = load(table)
        key = df.columns[0]
        parts.append(
            df.filter(utf8_bytes(F.col(column)) > F.lit(limit)).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).cast("long").alias("key_value"),
                utf8_bytes(F.col(column)).cast("long").alias("byte_length"),
            )
        )
    return _union(parts)


def _row(table: str, column: str, check: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def integrity_report(load: Loader) -> DataFrame:
    """Violation counts for every key, reference and limit; zero counts included.

    Each keyed table is aggregated once: grouping by the key yields the null
    and repeated key counts, and the over-limit text counts ride along in the
    same aggregation. References need one anti join each.
    """
    limits: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in schemas.LENGTH_LIMITS:
        limits.setdefault(table, []).append((column, limit))
    parts = []
    for table, key in schemas.PRIMARY_KEYS:
        checks = limits.pop(table, [])
        long_counts = [
            F.count_if(utf8_bytes(F.col(column)) > F.lit(limit)).alias(f"_long_{column}")
            for column, limit in checks
        ]
        per_key = (
            load(table)
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"), *long_counts)
        )
        totals = per_key.agg(
            F.sum(F.when(F.col("key_value").isNull(), F.col("row_count"))).alias("_null"),
            F.sum(
                F.when(F.col("key_value").isNotNull() & (F.col("row_count") > 1), F.col("row_count"))
            ).alias("_repeated"),
            *[F.sum(f"_long_{column}").alias(f"_long_{column}") for column, _ in checks],
        )
        checks_of_table = [
            (key, "null key", "_null"),
            (key, "repeated key", "_repeated"),
            *[(column, "too long", f"_long_{column}") for column, _ in checks],
        ]
        rows = F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(check).alias("check"),
                    F.coalesce(F.col(source), F.lit(0)).cast("long").alias("violations"),
                )
                for column, check, source in checks_of_table
            ]
        )
        parts.append(
            totals.select(F.lit(table).alias("table_name"), F.inline(rows)).select(
                "table_name", "column_name", "check", "violations"
            )
        )
    for child, column, parent, parent_key in schemas.FOREIGN_KEYS:
        orphans = orphan_values(load, child, column, parent, parent_key).agg(
            F.sum("orphan_rows").alias("violations")
        )
        parts.append(_row(child, column, "orphan", orphans))
    for table, checks in limits.items():
        for column, limit in checks:
            long_values = load(table).agg(
                F.count_if(utf8_bytes(F.col(column)) > F.lit(limit)).alias("violations")
            )
            parts.append(_row(table, column, "too long", long_values))
    return _union(parts)
