"""Fixtures shared by all tests. ``TEST_DATA_DIR`` must point to the directory of sample exports."""

import os
from pathlib import Path

import pytest

from poolstay.session import build_session
from poolstay.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    """Path to sample exports with a few thousand events."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case exports with ties, nulls, duplicates and extreme values."""
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to exports in which every table is empty."""
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
