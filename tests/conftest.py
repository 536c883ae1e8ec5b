"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from snapline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    session = build_session(master="local[4]", app_name="snapline-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh"))})
    session.sparkContext.setCheckpointDir(checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
