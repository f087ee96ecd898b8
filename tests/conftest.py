"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tabspark.session import build_session

TABLES = ("applications", "intake_files", "predictions", "runs", "run_params", "run_metrics")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    conf = {}
    session = build_session("local[4]", shuffle_partitions=8, extra_conf=conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="tabspark-test-")


