"""Shared pieces of the desk jobs: the snapshot clock, stores and the SQL stating results."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from deskroute.schemas import DESK_TABLES
from deskroute.session import store_root
from deskroute.sources.store import DeskStore
from deskroute.sources.tables import Desk, load_desk

# The registered desk tables are a snapshot taken at this instant; reports and
# sweeps "at the snapshot" run with it as their clock.
SNAPSHOT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)

_HERE = Path(__file__).parent


def desk(spark: SparkSession, tables_dir: str) -> Desk:
    return load_desk(spark, tables_dir)


def store_for(
    spark: SparkSession, tables_dir: str, job: str, per_application: bool = True
) -> DeskStore:
    """The published tables of one job over one input folder.

    By default each Spark application gets its own namespace, so a query
    always reflects the code that runs it rather than versions an earlier
    application committed under the same run id; reruns within the
    application stay idempotent. Scheduled jobs that must continue from the
    previous run's state pass ``per_application=False``.
    """
    root = store_root(spark, tables_dir)
    if per_application:
        root = f"{root}/{spark.sparkContext.applicationId}"
    return DeskStore(spark, f"{root}/{job}")


# What jobs change: tables replaced by new versions, and tables that only grow.
REPLACED = ("ledger", "desk_parameters", "agents")
APPENDED = ("requests", "product_requests", "support_requests")


@dataclass
class SharedDesk:
    """A desk whose jobs all read what the others published.

    Every job takes :meth:`tables` when it starts and publishes into ``store``.
    Desks with different stores don't see each other's changes.
    """

    spark: SparkSession
    tables_dir: str
    store: DeskStore

    def tables(self, resuming: str | None = None) -> Desk:
        """The desk as it stands: the newest versions, and all rows appended so far.

        A job that may have failed half-way passes its run id as ``resuming``, so that
        rows it appended then don't look like another job's.
        """
        d = desk(self.spark, self.tables_dir)
        newest = {t: self.store.read_latest(t, DESK_TABLES[t]) for t in REPLACED}
        grown = {
            t: d.table(t).unionByName(self.store.read_all(t, DESK_TABLES[t], without=resuming))
            for t in APPENDED
            if self.store.committed_runs(t)
        }
        return d.with_tables(**{t: df for t, df in newest.items() if df is not None}, **grown)


def shared_desk(
    spark: SparkSession, tables_dir: str, name: str = "desk", per_application: bool = True
) -> SharedDesk:
    """The desk ``name`` over one input folder; see :func:`store_for`."""
    return SharedDesk(spark, tables_dir, store_for(spark, tables_dir, name, per_application))


def run_id(job: str, as_of: dt.datetime) -> str:
    return f"{job}-{as_of:%Y%m%dT%H%M%S}"


def sql_text(name: str) -> str:
    """SQL stating what query ``name`` returns, over tables registered as views."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
