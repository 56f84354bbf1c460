"""Shared fixtures for the Spark session and input tables."""

import pytest

from tests import builders, support


@pytest.fixture(scope="session")
def spark():
    return support.local_session()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the unmodified sample tables."""
    return support.data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(sample, tmp_path_factory) -> str:
    """Return a directory of sample tables with extra nulls, duplicates and hot keys."""
    return builders.write_messy_tables(sample, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def duck(rough):
    """Return a DuckDB connection for querying the ``rough`` tables."""
    return support.connect(rough)
