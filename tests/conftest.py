"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and, beside them, ``odd``: a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-tests-")
    s = build_session(master="local[4]", app_name="eventide-tests", shuffle_partitions=4,
                      extra_conf={"spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="eventide-run-")
