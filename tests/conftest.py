"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crease.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crease-test-")
    session = build_session("local[4]", "crease-tests", 8, {
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    candidate = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(candidate):
        candidate = os.path.join(data_root(), "odd")
    if not os.path.isdir(candidate):
        pytest.skip("no folder of odd rows beside the test data")
    return candidate


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="crease-case-")
