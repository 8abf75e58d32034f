"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesflow.plans.warehouse import Warehouse
from salesflow.session import create_session_builder
from tests import samples
from tests.settings import LARGE_SCALE_SETTINGS, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        create_session_builder("salesflow-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings, and with settings that force the large-table code paths."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_dir(
        tmp_path_factory.mktemp("odd"), **samples.generate_edge_case_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "medium_dir"])
def typical_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
