"""Shared fixtures: one local Spark session per test run and the test table folders."""

from __future__ import annotations

import os
import time

import pytest

from facetry.session import local_session

# Spark hands timestamps to Python in the process's local zone; compare everything in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = local_session(cores=4, app="facetry-tests", checkpoint_dir=str(ckpt), shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
