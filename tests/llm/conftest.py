"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from sensorloom.sources.tables import table_path


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads an input table as a list of dictionaries."""
    return lambda name: pq.read_table(table_path(data_dir, name)).to_pylist()
