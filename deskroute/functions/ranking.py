"""Dense 1-based positions in a global sort order, without a single-task window.

``row_number()`` over a window with no partition pulls every row into one
task. Instead the rows are range-partitioned on the full sort key (the sort
key must be unique, so a hot timestamp is still split across partitions),
sorted within each partition and tagged with the partition number and the
row's index inside it. That tagging is frozen by a reliable checkpoint in the
cluster's shared checkpoint folder, so a recomputed task can never renumber
rows. The per-partition row counts (one row per partition, so bounded by the
partition count) come back to the driver, which turns them into offsets; the
offsets return as a small broadcast table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskroute.session import shared_root, shuffle_partitions

_PART, _ROW, _START = "_rank_part", "_rank_row", "_rank_start"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


@dataclass
class Ranked:
    rows: DataFrame
    total: int


def global_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> Ranked:
    """Add ``name``: 1, 2, ... in the order given by ``order`` (a unique key)."""
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id().cast("long"))
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(_PART).agg(F.count(F.lit(1))).collect()
    )
    starts = [0, *accumulate(c for _, c in counts)]
    total = starts[-1]
    offsets = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)],
        f"{_PART} long, {_START} long",
    )
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), _ROW_BITS)
    rows = (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_START) + local + 1).cast("long"))
        .drop(_PART, _ROW, _START)
    )
    return Ranked(rows, total)


def with_global_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """:func:`global_positions` without the total."""
    return global_positions(df, order, name, partitions).rows
