"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from askmill import build_session
from tests.awkward_forum import generate_edge_case_tables
from tests.support import large_scale_ways, write_forum


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[8]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("askmill tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the directory containing the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small tables with malformed data, boundary values and hot keys, and return their directory."""
    return write_forum(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    with large_scale_ways(spark):
        yield
