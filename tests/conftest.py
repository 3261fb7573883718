"""Shared pytest fixtures for the Spark session and test tables."""

import pytest

from fleetledger.operators.skew import MIN_PART_ROWS_SETTING
from fleetledger.session import build_session
from fleetledger.sources.store import Store
from tests.awkward_tables import generate_edge_case_tables
from tests.support import TINY_PART_ROWS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_parts(spark):
    """Lower the threshold for splitting keys so that small tables exercise the skew-handling code paths."""
    with settings(spark, {MIN_PART_ROWS_SETTING: TINY_PART_ROWS}):
        yield


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of edge-case tables containing nulls, duplicates, ties and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def awkward_store(spark, awkward, tmp_path) -> Store:
    return Store(spark, awkward, str(tmp_path / "output"))


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that creates a store seeded with the given rows."""

    def make_store(**tables) -> Store:
        return Store(
            spark, write_tables(tmp_path / "input", **tables), str(tmp_path / "output")
        )

    return make_store
