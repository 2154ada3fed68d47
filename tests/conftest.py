"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from fundsieve import build_session
from tests.tables import Make


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session without auto-broadcast or AQE coalescing, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def make(spark) -> Make:
    """Return a factory for small test versions of the bank's tables."""
    return Make(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    """Return a temporary path for a job's output."""
    return str(tmp_path / "out")
