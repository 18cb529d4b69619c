"""Shared fixtures for the local Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tallyline.session import get_local_spark_session
from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import DataFrameBuilder


@pytest.fixture(scope="session")
def spark():
    """Create a session with a DST gap (2023-10-01, 02:00-03:00) that must not affect results."""
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "4",
    }
    return get_local_spark_session("tests", os.cpu_count(), spark_conf)


@pytest.fixture(scope="session")
def build(spark):
    return DataFrameBuilder(spark)


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
