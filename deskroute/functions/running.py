"""Running totals and values in force, also where one key holds most of the rows.

A window over each key's rows would put a busy key into one task. Instead the rows
are range-partitioned by key and order, so that such a key spreads over many
partitions. Each partition runs over its own rows and starts from what the
partitions before it carry over: one row per key and partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskroute.session import cut_lineage, shuffle_partitions

_PART, _WITHIN, _BEFORE = "_running_part", "_running_within", "_running_before"


def _carried(
    rows: DataFrame, group: list[str], order: list[str], value: str, over_rows: Callable[[str], Column], whole: Column
) -> DataFrame:
    """``rows`` with what ``over_rows`` gives up to each row of its partition, and before that partition.

    ``whole`` is the same over all rows of a key in a partition.
    """
    parted = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *group, *order)
    # Written, since a partition computed again could get other bounds.
    parted = cut_lineage(parted.withColumn(_PART, F.spark_partition_id()))
    so_far = Window.partitionBy(_PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = parted.groupBy(_PART, *group).agg(whole.alias(value))
    starts = ends.select(_PART, *group, over_rows(value).over(earlier).alias(_BEFORE))
    return parted.withColumn(_WITHIN, over_rows(value).over(so_far)).join(starts, [_PART, *group])


def running_sum(rows: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to this one.

    ``group`` columns hold no nulls, and ``order`` is unique within a group.
    """
    out = _carried(rows, group, order, value, F.sum, F.sum(value))
    total = F.coalesce(_BEFORE, F.lit(0)) + F.coalesce(_WITHIN, F.lit(0))
    return out.withColumn(name, total).drop(_PART, _WITHIN, _BEFORE)


def value_in_force(rows: DataFrame, at: str, changes: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the value of the last change at or before ``rows[at]``.

    ``changes`` has valid_from, unique, and value; a null valid_from holds from the
    beginning. Rows before the first change, or without a time, get the value that
    holds from the beginning, or null.
    """
    both = rows.withColumns({"_at": F.col(at), "_row": F.lit(1)}).unionByName(
        changes.select(F.col("valid_from").alias("_at"), F.lit(0).alias("_row"), F.col("value").alias("_value")),
        allowMissingColumns=True,
    )
    last = F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct("_at", "_row")))
    out = _carried(both, [], ["_at", "_row"], "_value", lambda c: F.last(c, ignorenulls=True), last)
    in_force = out.where(F.col("_row") == 1).withColumn(name, F.coalesce(_WITHIN, _BEFORE))
    return in_force.select(*rows.columns, name)
