"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from sensorloom.session import build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.support import tiny_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        min(os.cpu_count(), 8),
        {
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one unrelated to the data.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(folder)
    return str(folder)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def at_scale(spark):
    with tiny_limits(spark):
        yield
