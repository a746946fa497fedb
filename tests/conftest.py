"""Shared fixtures: one local Spark session and the test-table folders.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import build_session

    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = build_session("local[8]", extra_conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.shelfwise.output.dir": f"{scratch}/out",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfwise-run-")
