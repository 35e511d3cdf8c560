"""Shared SparkSession and data directory fixtures."""

import os
from pathlib import Path

import pytest

from kerbside.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_dataset


def _shared_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone far from UTC, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.shuffle.compress": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kerbside-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the shared sample of about 20,000 events."""
    return _shared_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the shared sample of about 200,000 events."""
    return _shared_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small dataset with ties, boundary values, duplicates and non-finite numbers."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))
