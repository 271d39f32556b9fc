"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import hostile
from tests.support import lowered_limits
from tidemark import cli


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with an unusual time zone to catch zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile.write_tables(
        tmp_path_factory.mktemp("hostile"), hostile.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark: SparkSession) -> Callable[..., None]:
    """Return a function that runs a CLI command with the test session."""
    return lambda *argv: cli.main([str(arg) for arg in argv], spark)


@pytest.fixture
def low_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small inputs exercise the large-input code paths."""
    with lowered_limits(spark):
        yield


@pytest.fixture(params=["default limits", "low limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "low limits":
        request.getfixturevalue("low_limits")
