"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tallyframe.session import build_session

TABLES = ["ratings", "movies", "genres", "game_orders", "rating_lines", "order_lines"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyframe-tests-")
    session = build_session(
        "local[8]", app_name="tallyframe-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallyframe-out-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
