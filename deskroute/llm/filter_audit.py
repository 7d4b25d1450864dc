"""What each filter of a corpus removes, in every order the filters could run.

A filter that runs late finds little left to remove, so its count alone says
little about its worth. This audit judges every document by every filter once,
counts documents by the set of filters they fail, and derives all orders from
those few counts.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY = "copy"  # the key under which the duplicate filter is listed
_CELL = ("part", "failed", "good", "toxic")


def _count_cells(judged: DataFrame, copy_bit: int) -> DataFrame:
    """Documents by part, failed filters and labels, copies of a smaller doc_id marked.

    Copies are combined before they meet: a text in a third of all rows sends
    one row for each cell and task.
    """
    groups = judged.groupBy("content", *_CELL).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("smallest")
    )
    if not copy_bit:
        return groups.groupBy(*_CELL).agg(F.sum("n").alias("n"))
    order = Window.partitionBy("content").orderBy(F.col("smallest").asc_nulls_last(), *_CELL)
    first = (F.row_number().over(order) == 1).cast("long")
    marked = groups.withColumn("first", first)
    passing = marked.where("first = 1").select(*_CELL, F.lit(1).cast("long").alias("n"))
    copies = marked.select(
        "part", F.col("failed").bitwiseOR(F.lit(copy_bit)).alias("failed"), "good", "toxic",
        (F.col("n") - F.col("first")).alias("n"),
    )
    return passing.union(copies).groupBy(*_CELL).agg(F.sum("n").alias("n"))


def audit_filters(
    docs: DataFrame, labels: DataFrame, part: Column, filters: dict[str, Column | str]
) -> DataFrame:
    """Count what every filter removes at every step of every order of ``filters``.

    ``docs`` needs ``doc_id`` and ``text``; ``filters`` maps a one-letter name to
    the condition under which a document fails (null passes), or to ``COPY`` for
    texts identical to that of a smaller doc_id. ``labels`` has doc_id, quality
    and toxic; a document is good or toxic if any of its label rows says 1.

    Returns, for each value of ``part`` (null: empty string), order and step:
    kept, removed, redundant (fail this filter, removed before), unique_fails (fail
    this filter only), good_lost, toxic_lost and shapley (what the filter
    removes, summed over all orders). Rows without a doc_id have no labels. Of
    equal texts exactly one row is no copy, also where a doc_id repeats; a null
    doc_id ranks last. No documents give no rows.
    """
    names = list(filters)
    bits = {name: 1 << i for i, name in enumerate(names)}
    copy_bit = sum(bits[n] for n, f in filters.items() if isinstance(f, str) and f == COPY)
    failed = F.lit(0)
    for name, condition in filters.items():
        if bits[name] != copy_bit:
            failed = failed + F.when(condition, bits[name]).otherwise(0)
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    judged = docs.select(
        "doc_id",
        F.coalesce(part, F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"),
        failed.alias("failed"),
    ).join(marks, "doc_id", "left")
    cells = _count_cells(judged.fillna(0, ["good", "toxic"]), copy_bit)

    # Each filter after each set of earlier ones: 5 filters have 80 such pairs.
    pairs = [
        (sum(bits[b] for b in before), bits[name])
        for name in names
        for size in range(len(names))
        for before in combinations([n for n in names if n != name], size)
    ]
    literal = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in pairs])
    each = cells.select("*", F.explode(literal).alias("at")).select(*cells.columns, "at.*")
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    left = F.col("failed").bitwiseAND(F.col("before")) == 0

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = each.groupBy("part", "before", "filter").agg(
        count(left & ~fails).alias("kept"),
        count(left & fails).alias("removed"),
        count(~left & fails).alias("redundant"),
        count(F.col("failed") == F.col("filter")).alias("unique_fails"),
        count(left & fails & (F.col("good") == 1)).alias("good_lost"),
        count(left & fails & (F.col("toxic") == 1)).alias("toxic_lost"),
    )
    steps = [
        ("".join(order), i + 1, sum(bits[n] for n in order[:i]), bits[name])
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    everywhere = Window.partitionBy("part", "filter")
    return (
        counts.join(F.broadcast(steps), ["before", "filter"])
        .withColumn("shapley", F.sum("removed").over(everywhere))
        .select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
            "good_lost", "toxic_lost", "shapley",
        )
    )
