"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import land
from tillwind.session import build_session
from tillwind.sources.catalog import SCHEMAS

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a daylight saving time zone; results must not depend on the zone."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


def _override_spark_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    yield from _override_spark_conf(spark, _BROADCAST_THRESHOLD_KEY, "-1")


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that keys cross partition boundaries."""
    yield from _override_spark_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case tables: nulls, duplicates, ties, hot keys and malformed payloads."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        land(data_dir, name, rows[::2])
        land(data_dir, name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        land(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_data_dir(request) -> str:
    """Parametrize over all data directories. Edge-case tables use the large-table code paths."""
    if request.param == "odd_dir":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
