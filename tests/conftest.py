"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import os
import tempfile

import pytest

from deskroute.session import build_session
from table_folders import data_root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deskroute-tests-")
    session = build_session(
        master="local[*]",
        app_name="deskroute-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "4g"},
    )
    session.conf.set("spark.deskroute.store.dir", f"{scratch}/store")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def store_dir(spark):
    """A fresh store folder for one test."""
    folder = tempfile.mkdtemp(prefix="deskroute-store-")
    spark.conf.set("spark.deskroute.store.dir", folder)
    return folder


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
