"""Shared pytest fixtures."""

import os
from contextlib import contextmanager

import pytest

from metricwatch.operators.blocks import HOT_KEY_ROWS_SETTING
from metricwatch.session import build_session
from metricwatch.sources.versioned import VersionedTable
from tests.odd_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with daylight saving, which must not affect any result."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "metricwatch tests",
        {
            "spark.master": "local[4]",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Create a directory of small tables containing edge-case rows."""
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small tables: split hot keys and disable automatic broadcast joins."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def state_writes_fail(monkeypatch):
    """Provide a context manager that injects an error into state writes and asserts that the job fails."""

    def fail_write(*_, **__):
        raise OSError("cut off")

    @contextmanager
    def expect_write_failure():
        with monkeypatch.context() as patch, pytest.raises(Exception, match="cut off"):
            patch.setattr(VersionedTable, "write", fail_write)
            yield

    return expect_write_failure
