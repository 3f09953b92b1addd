"""Shared fixtures: local Spark sessions, sample data, and a factory for temporary test tables."""

import os
from collections.abc import Callable

import pytest

from firmscope.session import get_local_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_plans(spark):
    """Return a session with auto broadcast joins and partition coalescing disabled, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the medium-sized sample dataset (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data, such as sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows per table to a new data directory, leaving other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
