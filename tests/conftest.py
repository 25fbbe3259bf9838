"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tillbook.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    """Folder of one table set: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillbook-tests-")
    session = build_session(
        master="local[4]", app_name="tillbook-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": scratch + "/warehouse"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("tillbook.output.dir", scratch + "/out")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tillbook-case-")
