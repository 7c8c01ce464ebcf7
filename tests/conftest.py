"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import tempfile

import pytest

from courtflow.session import build_session, ship_package
from landing_helpers import duck_views, tables_dir


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="courtflow-tests-")
    session = build_session(
        "local[4]",
        app_name="courtflow-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_small():
    return duck_views(tables_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(tables_dir("odd"))
