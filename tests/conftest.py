"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os

import pytest

from tickflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone far from UTC, with daylight saving, to expose time zone bugs."""
    session = build_session(
        "tickflow-tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the dataset sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
