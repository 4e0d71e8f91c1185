"""Shared fixtures: a Spark session in a time zone unrelated to the data, exported tables and synthetic tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeward.session import build_session
from lakeward.sources.dataset import Dataset
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.helpers import INPUT_SETTINGS, NO_BROADCAST, settings

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that jobs take the same code paths as with large tables on a cluster."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def given_tables() -> Path:
    """Return the directory that contains the exported tables at several scale factors."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def folders(
    given_tables: Path, awkward_folder: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    empty_tables_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {
        "typical": str(given_tables / "sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_tables_dir,
    }


@pytest.fixture(params=INPUT_SETTINGS)
def folder(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[str]:
    """Yield the directory of each input dataset with its Spark configuration applied."""
    with settings(spark, INPUT_SETTINGS[request.param]):
        yield folders[request.param]


@pytest.fixture
def make_dataset(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Dataset]:
    """Return a factory that builds a dataset from lists of rows keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )
