"""Shared fixtures for the Spark session and input directories."""

import os

import pytest

from depotcast.session import build_session
from tests.builders import write_inputs
from tests.odd_business import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable broadcast joins and partition coalescing to mimic query plans for large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), generate_dirty_tables())
