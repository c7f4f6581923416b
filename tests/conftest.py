"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the tables with nulls, repeated rows and repeated
keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from velostar.session import STORAGE_CONF


def _data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return Path(value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="velostar-tests-")
    session = (SparkSession.builder.master("local[8]").appName("velostar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set(STORAGE_CONF, scratch + "/storage")
    yield session
    session.stop()


@pytest.fixture()
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
