"""Shared pytest fixtures for the Spark session and the test ledgers."""

import os

import pytest

from loanbook.session import build_session
from loanbook.sources.ledger import ParquetLedger
from tests.awkward_ledger import generate_edge_case_tables
from tests.helpers import settings, write_tables
from tests.worked_ledger import make_example_tables

# Treat any key with more than a few rows as a hot key, and disable broadcast joins.
FORCE_LARGE_SCALE_CONF = {
    "spark.loanbook.rowsPerSlice": "5",
    "spark.loanbook.maxListedIds": "0",
    "spark.loanbook.maxBroadcastIds": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def sample_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force small tables to use the query plans intended for very large, skewed data."""
    with settings(spark, FORCE_LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_data():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(spark, tmp_path):
    """Return the hand-calculated example ledger in a per-test directory, so tests can modify it."""
    return ParquetLedger(
        spark, write_tables(tmp_path / "ledger", **make_example_tables())
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
