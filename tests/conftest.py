"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from nudgeworks.session import start_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Reduce per-job startup overhead, since the tests run thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = start_session("nudgeworks-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    """Data directory with hand-written edge-case tables and the stored models."""
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """Data directory with empty input tables and the stored models."""
    return awkward_tables.write_data_dir(tmp_path_factory.mktemp("empty"), small_dir)
