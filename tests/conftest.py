"""Shared fixtures for the Spark session and input data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugeflow.catalog import JOBS
from gaugeflow.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a dataset large enough for sketches to be approximate."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with frequent nulls, duplicates, ties and malformed text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty input tables along with two model bundles."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), model_bundles=made_up.make_model_bundles()
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield result futures, keyed by job name, for each ``job`` parameter in the module's tests.

    Query planning dominates the runtime on small tables, so the jobs run concurrently.
    """
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = sorted(
        {
            item.callspec.params["job"]
            for item in test_items
            if "job" in item.fixturenames
        }
    )
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job_fn: job_fn(spark, data_dir).toArrow(), JOBS[job])
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(tmp_path):
    """Provide a factory that writes rows by table name and returns the directory. Other tables are empty."""
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path / "input", **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
