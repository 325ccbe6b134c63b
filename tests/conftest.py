"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clickloom.session import build_session
from tests import awkward_tables
from tests.support import TEST_SPARK_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = TEST_SPARK_CONF | {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    with build_session("local[*]", "clickloom-tests", options) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the supplied sample tables, at a scale factor large enough to train the factor models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small, hand-written tables with nulls, duplicates, ties and malformed text."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
