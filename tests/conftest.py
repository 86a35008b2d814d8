"""Shared fixtures: one local session and the test-data folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from relata.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="relata-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relata-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="relata-case-")
