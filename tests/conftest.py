"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom.session import build_session
from riskloom.sources.storage import OutputFolder
from tests.made_up_tables import awkward_tables, blank_tables, write_tables

_DATASET_FACTORIES = {"awkward": awkward_tables, "blank": blank_tables, "empty": dict}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help=f"what the job tests run on: folders in TEST_DATA_DIR, or {', '.join(_DATASET_FACTORIES)}",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "riskloom tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Daylight saving time exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[[str], str]:
    """Return a function that resolves a dataset name to its directory."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name in _DATASET_FACTORIES:
            return write_tables(
                tmp_path_factory.mktemp(name), _DATASET_FACTORIES[name]()
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], name)

    return get_dataset_dir


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    """Return an empty output folder."""
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, tables: Callable[[str], str]) -> str:
    """Return the directory of each dataset selected with ``--tables``."""
    return tables(request.param)
