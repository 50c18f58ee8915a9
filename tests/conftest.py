"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from careloop.operators.slicing import SLICE_ROWS_SETTING
from careloop.session import build_session
from tests.odd_tracker import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "careloop-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tracker datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    """Write a small edge-case tracker dataset with ties, nulls, duplicates and dangling foreign keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes the given rows as tracker tables and returns their location."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def small_slices(spark):
    """Lower the hot-key threshold and disable auto-broadcast so small tables exercise the large-table code paths."""
    settings = {SLICE_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run a check concurrently for each value of a test's ``job`` parameter.

    On small tables a job mostly waits for Spark, so the first case runs the check for all selected
    cases in a thread pool. Each case then reports its own result.
    """

    def run(check):
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        if request.node not in finished_cases:
            with ThreadPoolExecutor(4) as executor:
                finished_cases.update(
                    {
                        case: executor.submit(check, case.callspec.params["job"])
                        for case in cases
                    }
                )
        finished_cases[request.node].result()

    return run
