"""A key for every row of a table, so that equal rows can be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.session import cut_lineage

ROW = "row_key"


def free_name(docs: DataFrame, wanted: str = ROW) -> str:
    """``wanted``, or with underscores after it what no column of ``docs`` is called."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_row_keys(docs: DataFrame, name: str = ROW) -> DataFrame:
    """``docs`` with a long in ``name`` that differs between rows and never changes.

    Rows read straight from files are known by their file and their place in it.
    Any other table is numbered and written first, as its rows could come in
    another order when they are computed again.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        return docs.withColumn(name, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return cut_lineage(docs.withColumn(name, F.monotonically_increasing_id()))


def with_row_places(docs: DataFrame, name: str) -> DataFrame:
    """Like :func:`with_row_keys`, but neighbouring rows get neighbouring longs, which pack well.

    Rows of different files may share a long once in some 100 million pairs of
    files; together with a document's id it is as good as unique.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        file = F.shiftleft(F.xxhash64("_metadata.file_path"), 36)
        return docs.withColumn(name, file + F.col("_metadata.row_index"))
    return cut_lineage(docs.withColumn(name, F.monotonically_increasing_id()))
