"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables
from tillworks.operators.slicing import MIN_SLICE_ROWS_KEY
from tillworks.session import build_session, settings_applied
from tillworks.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Deliberately not UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``sf0.01`` to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return lambda scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small inputs exercise the slicing code path."""
    with settings_applied(spark, {MIN_SLICE_ROWS_KEY: "3"}):
        yield
