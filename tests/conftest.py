"""Shared fixtures: the Spark session and the sample, edge-case and empty datasets."""

import os

import pytest

from heftcast.session import build_session
from heftcast.sources.tables import SCHEMAS
from heftcast.sources.workspace import Workspace
from tests import awkward_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # A fractional UTC offset with DST, to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables, with enough births to measure a model's accuracy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small tables full of ties, boundary values, nulls, duplicates and bad data."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_tables.build_tables(seed=1).items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
