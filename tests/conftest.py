"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from eventlens.session import build_session
from tests.builders import write_data_dir
from tests.odd_data import generate_edge_case_tables

DATASET_FIXTURES = ("medium_data", "odd_data", "empty_data")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a DST time zone to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data directory with rules, styles and requests but no events or export lines."""
    config_tables = ("content_rules", "store_styles", "report_requests")
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in config_tables
    }
    return write_data_dir(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def root(tmp_path) -> str:
    """Return an output root path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(params=DATASET_FIXTURES)
def any_data(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
