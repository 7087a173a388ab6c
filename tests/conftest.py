"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmart.session import build_session
from feedmart.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides session settings for the duration of one test."""
    original = {}

    def override_settings(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable partition coalescing and automatic broadcast joins so small test data is shuffled like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder with the edge-case dataset from `tests.awkward`."""
    return awkward.write_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
