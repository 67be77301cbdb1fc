"""Shared fixtures: one local Spark session for the whole test run, and the folder
of the generated test tables taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from formlake.session import CHECKPOINT_DIR_KEY, local_session

    s = local_session(cores=4, shuffle_partitions=4, app="formlake-tests")
    if not s.conf.get(CHECKPOINT_DIR_KEY, None):
        # The cluster names no shared folder here: give the tests their own.
        s.stop()
        s = local_session(cores=4, shuffle_partitions=4, app="formlake-tests",
                          checkpoint_dir=tempfile.mkdtemp(prefix="formlake-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
