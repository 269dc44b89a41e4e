"""Shared fixtures: one local Spark session for the whole test run."""

import os
import tempfile

import pytest

from moatline.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="moatline-tests-")
    session = build_session("moatline-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
