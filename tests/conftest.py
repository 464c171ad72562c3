"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import session_setting
from trendmill.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # AQE would coalesce small inputs into one partition, hiding partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session's time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def merged_partitions(spark):
    """Re-enable Spark's default AQE partition coalescing for tests that write many tables."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "true"
    ):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
