"""Integrity checks, text cleaning, parameters and the versioned store."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from desk_builder import at, write_desk
from deskroute.functions.params import set_parameters, with_defaults
from deskroute.functions.text import clean_name
from deskroute.plans import integrity
from deskroute.sources.store import DeskStore


def test_key_reference_and_length_checks_report_offenders(spark):
    # The accented name is made up: 51 copies of a two-byte letter is 102 bytes.
    long_name = "í" * 51
    folder = write_desk(
        spark,
        {
            "desk_clients": [(1, "ana"), (1, "ana"), (None, "nobody"), (2, long_name)],
            "requests": [(10, 1, None, at(0)), (11, 7, None, at(0)), (12, None, None, at(0))],
        },
    )
    pk = {(r["table_name"], r["key_value"], r["reason"], r["row_count"]) for r in
          integrity.check_primary_keys(spark, folder).collect()}
    assert ("desk_clients", 1, "repeated key", 2) in pk
    assert ("desk_clients", None, "null key", 1) in pk
    fk = {(r["table_name"], r["column_name"], r["value"]) for r in
          integrity.check_foreign_keys(spark, folder).collect()}
    assert fk == {("requests", "client_id", 7)}
    lengths = [(r["key_value"], r["byte_length"]) for r in integrity.check_lengths(spark, folder).collect()]
    assert lengths == [(2, 102)]


def test_clean_name_laws(spark):
    composed = "José  María"
    decomposed = unicodedata.normalize("NFD", "  José María ")
    df = spark.createDataFrame([(composed,), (decomposed,), ("   ",), (None,)], "name string")
    once = df.select(clean_name(F.col("name")).alias("name"))
    twice = once.select(clean_name(F.col("name")).alias("name"))
    assert [r["name"] for r in once.collect()] == ["José María", "José María", None, None]
    assert once.collect() == twice.collect()


def test_set_parameters_replaces_and_adds(spark):
    params = spark.createDataFrame(
        [(1, "cap", "2"), (1, "cap", "2"), (3, "every", "1")], "parameter_id long, name string, value string"
    )
    changes = spark.createDataFrame([(1, "cap", "3"), (4, "limit", "500")], params.schema)
    got = sorted(tuple(r) for r in set_parameters(params, changes).collect())
    assert got == [(1, "cap", "3"), (3, "every", "1"), (4, "limit", "500")]
    defaults = sorted(tuple(r) for r in with_defaults(params.limit(0)).collect())
    assert defaults == [(1, None, "2"), (2, None, "1")]


def test_store_publishes_once_per_run_and_appends_without_rewriting(spark, tmp_path):
    store = DeskStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1,), (2,)], "x long")
    first = store.publish("t", df, "run-a")
    again = store.publish("t", df.limit(1), "run-a")
    assert first == again and store.read_latest("t").count() == 2
    store.publish("t", df.limit(1), "run-b")
    assert store.read_latest("t").count() == 1
    assert store.append("log", df, "batch-1") and not store.append("log", df, "batch-1")
    store.append("log", df.limit(1), "batch-2")
    assert store.read_all("log", df.schema).count() == 3


def test_flag_known_splits_a_hot_key(spark):
    from deskroute.functions.joins import flag_known

    # One client holds a third of the rows; one row has no client; one is unknown.
    rows = [(i, 7) for i in range(300)] + [(1000 + i, 100 + i) for i in range(598)]
    rows += [(5000, None), (5001, 99999)]
    df = spark.createDataFrame(rows, "request_id long, client_id long")
    clients = spark.createDataFrame([(7,)] + [(100 + i,) for i in range(598)], "client_id long")
    got = {r["request_id"]: r["known"] for r in flag_known(df, "client_id", clients, "known").collect()}
    assert len(got) == len(rows)
    assert all(got[i] for i in range(300)) and got[1000] and not got[5000] and not got[5001]
