"""Shared fixtures for the local Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from presslake.session import build_session
from tests import odd_tables


def supplied_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("presslake-tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return supplied_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return supplied_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the supplied dataset, handwritten edge cases and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
