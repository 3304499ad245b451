"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from keelson.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="keelson-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"
