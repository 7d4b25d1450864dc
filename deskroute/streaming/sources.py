"""Streaming sources for the desk: landing feeds and a sweep heartbeat.

Feeds are folders of Parquet files that grow as files land; each stream is
read with the feed's declared schema, never inferred. The heartbeat is the
``rate-micro-batch`` source, which emits one row per micro-batch whose
timestamp advances by exactly the sweep interval, so sweeps run even when no
event arrives and a replayed batch sees the same clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute import schemas
from deskroute.functions.clock import ts


def feed_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream one feed (``intake`` or ``completions``) from a Parquet file or a folder of them."""
    reader = spark.readStream.schema(schemas.DESK_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def heartbeat(spark: SparkSession, start: dt.datetime, every_minutes: int) -> DataFrame:
    """One tick per micro-batch: ``tick`` = start, start + every, ... (no zone)."""
    start_ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("advanceMillisPerBatch", every_minutes * 60_000)
        .option("startTimestamp", start_ms)
        .load()
    )
    elapsed_seconds = (F.unix_millis("timestamp") - F.lit(start_ms)) / F.lit(1000)
    return ticks.select(
        (ts(start) + F.make_dt_interval(secs=elapsed_seconds)).alias("tick")
    )
