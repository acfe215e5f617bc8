"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skywx.session import build_session
from tests.awkward import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with two attempts per task and a time zone far from UTC, which must not affect results."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("skywx-tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the path to a dataset with enough days and flights for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    target_dir = str(tmp_path_factory.mktemp("awkward"))
    write_with_edge_case_rows(small_dir, target_dir)
    return target_dir
