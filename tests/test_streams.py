"""Streams equal their batch results for any micro-batch split, and survive restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of
from desk_builder import at, write_desk
from table_folders import data_root
from deskroute.plans import streams
from deskroute.plans.common import desk, store_for
from deskroute.schemas import DESK_TABLES
from deskroute.sources.store import DeskStore
from deskroute.streaming import desk_stream, intake_stream
from deskroute.streaming.sources import feed_stream


def _split_feed(spark, tables_dir: str, table: str, order: str, pieces: int) -> str:
    """Copy a feed into ``pieces`` files in arrival order, as it would land."""
    folder = tempfile.mkdtemp(prefix=f"landing-{table}-")
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    ranked = rows.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order, "request_id")))
    for piece in range(1, pieces + 1):
        part = ranked.filter(F.col("_piece") == piece).drop("_piece")
        part.coalesce(1).write.parquet(f"{folder}/part-{piece:03d}")
    return folder


def _stream(spark, folder: str, table: str):
    return feed_stream(spark, f"{folder}/*", table, max_files_per_trigger=1)


def test_resends_of_one_instant_conflict_across_micro_batches(spark, store_dir):
    folder = write_desk(spark, {"desk_clients": [(1, "client")]})
    d = desk(spark, folder)
    store = DeskStore(spark, tempfile.mkdtemp(prefix="stream-store-"))

    def land(batch, *rows):
        feed = [(i, "product", 1, 1, None, None, note, at(0), at(second)) for i, note, second in rows]
        intake_stream.register_batch(store, d, spark.createDataFrame(feed, DESK_TABLES["intake"]), batch)

    land(0, (1, "a", 5), (2, "a", 9), (3, "a", 9))
    assert [r[0] for r in intake_stream.registration_outcomes(store).collect()] == [1]
    for _ in range(2):  # the second time as a replay
        land(1, (2, "b", 9), (3, "a", 9), (1, "b", 9), (4, "a", 12))
    land(2)  # an empty micro-batch keeps what waits
    for _ in range(2):
        intake_stream.close_feed(store, d)
    land(3, (4, "b", 13), (5, "a", 13))
    intake_stream.close_feed(store, d)
    assert {(r[0], r[2]) for r in intake_stream.registration_outcomes(store).collect()} == {
        (1, None), (2, "conflicting resend"), (3, None), (4, None), (5, None)
    }
    assert store.read_all("requests", d.requests.schema).count() == 4


def test_replayed_batch_and_restart_change_nothing(spark, store_dir):
    tables_dir = os.path.join(data_root(), "odd")
    d = desk(spark, tables_dir)
    landing = _split_feed(spark, tables_dir, "completions", "received_at", 4)
    store = DeskStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    checkpoint = f"{store.root}/_cp"
    stream = feed_stream(spark, f"{landing}/*", "completions", max_files_per_trigger=1)
    desk_stream.start_load_tracking(stream, store, checkpoint).awaitTermination()
    first = rows_of(desk_stream.loads_after_completions(store, d))
    # A restart finds nothing new; a replayed batch is skipped by its id.
    desk_stream.start_load_tracking(stream, store, checkpoint).awaitTermination()
    again = spark.read.parquet(f"{landing}/part-001")
    desk_stream.record_completions(store, again, 0)
    assert rows_of(desk_stream.loads_after_completions(store, d)) == first
    assert len(store.committed_runs("completed")) == 4
    batch = rows_of(streams.stream_agent_load(spark, tables_dir))
    assert first == batch


def test_hourly_counts_equal_batch_counts(spark, store_dir):
    tables_dir = os.path.join(data_root(), "odd")
    landing = _split_feed(spark, tables_dir, "intake", "received_at", 5)
    store = DeskStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    intake_stream.start_hourly_counts(
        _stream(spark, landing, "intake"), store, f"{store.root}/_cp"
    ).awaitTermination()
    raw = spark.read.parquet(f"{tables_dir}/intake.parquet").filter("registered_at IS NOT NULL")
    batch = raw.groupBy(F.date_trunc("hour", "registered_at").cast("timestamp_ntz").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("submissions")
    )
    assert rows_of(intake_stream.hourly_counts(store)) == rows_of(batch)


def test_scheduled_registration_goes_on_where_it_stopped(spark, store_dir):
    folder = write_desk(
        spark,
        {"desk_clients": [(1, "client")],
         "intake": [(i, "product", 1, 1, None, None, None, at(0), at(i)) for i in (1, 2, 3)],
         "completions": [(1, 1, 7, at(9), at(9))]},
    )
    store = store_for(spark, folder, "stream-register", per_application=False)
    for _ in range(2):
        streams.main(["--tables", folder, "register"])
        assert {r[0] for r in intake_stream.registration_outcomes(store).collect()} == {1, 2}
    more = [(4, "product", 1, 1, None, None, None, at(0), at(9))]
    spark.createDataFrame(more, DESK_TABLES["intake"]).write.mode("append").parquet(f"{folder}/intake.parquet")
    streams.main(["--tables", folder, "register"])
    assert {r[0] for r in intake_stream.registration_outcomes(store).collect()} == {1, 2, 3}
    streams.main(["--tables", folder, "loads"])


def test_a_feed_in_a_folder_gives_the_same_as_in_one_file(spark, store_dir):
    import shutil

    tables_dir = os.path.join(data_root(), "sf0.001")
    parts = tempfile.mkdtemp(prefix="feed-parts-") + "/tables"
    os.mkdir(parts)  # a folder of its own: the given one may be read-only
    for table in set(DESK_TABLES) - {"intake"}:
        shutil.copyfile(f"{tables_dir}/{table}.parquet", f"{parts}/{table}.parquet")
    spark.read.parquet(f"{tables_dir}/intake.parquet").repartition(3).write.parquet(
        f"{parts}/intake.parquet"
    )
    whole = rows_of(streams.stream_register_intake(spark, tables_dir))
    assert len(whole) > 0
    assert rows_of(streams.stream_register_intake(spark, parts)) == whole


def test_replay_after_a_failed_ledger_write_assigns_every_arrival(spark, store_dir, monkeypatch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    d = desk(spark, tables_dir)
    store = DeskStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    events = desk_stream.desk_events(d.intake, d.completions.limit(0))
    publish = DeskStore.publish

    def fail_on_ledger(self, table, *args, **kwargs):
        if table == "ledger":
            raise OSError("the store is away")
        return publish(self, table, *args, **kwargs)

    monkeypatch.setattr(DeskStore, "publish", fail_on_ledger)
    with pytest.raises(OSError):
        desk_stream.assign_batch(store, d, events, 0)
    monkeypatch.setattr(DeskStore, "publish", publish)
    desk_stream.assign_batch(store, d, events, 0)
    accepted = store.read_all("requests", d.requests.schema).select("request_id")
    ledger = desk_stream.current_ledger(store, d)
    assert accepted.count() > 0
    assert accepted.join(ledger, "request_id", "left_anti").count() == 0
