"""Shared fixtures: one local Spark session and the folders of sample tables."""

from __future__ import annotations

import os

import pytest

from chainsentry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("chainsentry-tests", master="local[4]", shuffle_partitions=8,
                            driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path
