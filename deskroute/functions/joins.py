"""Joins and groupings that measure a table before they choose how to move it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.session import shuffle_partitions

# Largest key set shipped to every task; above it the join shuffles instead.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows of a large table that one task gets; a table of fewer than LARGE_ROWS stays as it is.
TASK_ROWS, LARGE_ROWS = 250_000, 1_000_000


def dealt_by(key: str, *tables: DataFrame) -> list[DataFrame]:
    """Large ``tables`` dealt out by ``key``, to more partitions the more rows there are.

    Adaptive execution merges partitions by their compressed size. Columns of ids take
    so few bytes that a task would get many million rows to group or join, and more
    of them as the tables grow. A number of partitions that is asked for stays.
    """
    rows = max(table.count() for table in tables)
    if rows < LARGE_ROWS:
        return [*tables]
    partitions = max(shuffle_partitions(tables[0].sparkSession), rows // TASK_ROWS + 1)
    return [table.repartition(partitions, key) for table in tables]


def keys_present(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``keys`` that also occur in ``table``.

    ``keys`` is typically one micro-batch: it is counted first and broadcast
    only below :data:`BROADCAST_ROW_LIMIT`, so the large side is scanned
    (one column, pruned) rather than shuffled. Beyond the limit both sides
    are shuffled on the key.
    """
    distinct_keys = keys.select(key).distinct()
    if distinct_keys.count() <= BROADCAST_ROW_LIMIT:
        distinct_keys = F.broadcast(distinct_keys)
    return table.select(key).join(distinct_keys, key, "left_semi").distinct()


# A key holding at least this share of a table's rows is treated as hot.
HOT_KEY_SHARE = 0.01


def flag_known(rows: DataFrame, key: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``rows[key]`` occurs in ``parent_keys[key]``.

    One key may hold a large share of ``rows`` (a corporate client files a
    tenth of all requests). Hot keys are found with a frequent-items sketch,
    which returns at most about ``1 / HOT_KEY_SHARE`` candidates. Rows of a
    hot key are salted over as many buckets as there are shuffle partitions
    and only those few parent keys are replicated once per bucket, so the
    single shuffle join stays balanced. Rows without a key match nothing and are
    spread the same way; other rows keep salt 0.
    """
    spark = rows.sparkSession
    salts = shuffle_partitions(spark)
    parents = parent_keys.select(key).distinct()
    hot = rows.select(key).filter(F.col(key).isNotNull()).stat.freqItems([key], HOT_KEY_SHARE)
    hot_keys = F.broadcast(
        hot.select(F.explode(f"{key}_freqItems").alias(key)).distinct().withColumn("_hot", F.lit(True))
    )
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0)).cast("long")
    )
    parent_salts = (
        parents.join(hot_keys, key, "left")
        .select(
            key,
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ).alias("_salt"),
        )
        .withColumn("_salt", F.col("_salt").cast("long"))
        .withColumn(flag, F.lit(True))
    )
    return (
        salted.join(parent_salts, [key, "_salt"], "left")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
        .drop("_hot", "_salt")
    )
