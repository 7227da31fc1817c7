"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from fleettally.session import build_session
from tests.builders import write_tables
from tests.odd_tables import generate_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with an unusual offset and DST exposes any dependence on local time.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.driver.memory": "4g",
            # The tests run many small plans once each, so full JIT optimization isn't worth the cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample data at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Data directory with realistic telemetry."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data directory with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
