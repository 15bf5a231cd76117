"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyspark.session import build_session

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="tallyspark-tests",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(DATA_ROOT / "odd")
