"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_copy, write_empty_copy
from tillwatch.session import build_session

# Tests run many small query plans once each, so full JIT optimization is not worth its cost.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest standard dataset (1,000 transactions)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path to a dataset with enough fraud to evaluate models (10,000 transactions)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a copy of the smallest dataset with edge-case rows and many duplicates added."""
    return write_edge_case_copy(data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create empty tables with the standard schemas."""
    return write_empty_copy(data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path for a new output directory."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles still span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
