"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeflow.session import build_session
from gaugeflow.sources.storage import ArrowStorage
from tests import odd_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone with daylight saving time; no result should depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("gaugeflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest set of sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample_dir():
    """Sample tables with enough rows to train an accurate model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Sample tables with enough rows for sketch results to become approximate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Small hand-built tables in which most rows are edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Tables for a deployed model, with all other tables empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **odd_tables.make_model_tables()
    )


@pytest.fixture(scope="module")
def run_ahead(spark):
    """Run ``run_case(session, case)`` for many cases concurrently, as tiny queries underuse cores.

    Submitting the cases returns a function that gets a case's result or re-raises its exception.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(run_case, cases):
        futures = {
            case: pool.submit(run_case, spark.newSession(), case) for case in cases
        }
        return lambda case: (
            run_case(spark, case) if futures[case].cancel() else futures[case].result()
        )

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the given rows as tables, along with a deployed model."""
    return lambda **rows: write_tables(
        tmp_path / "tables", **{**odd_tables.make_model_tables(), **rows}
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so tiny inputs still span several shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["in tasks", "in the application"])
def either_storage(request, monkeypatch):
    """Run a test twice: on storage Arrow can open from tasks, and simulating storage it cannot."""
    if request.param == "in the application":
        monkeypatch.setattr(ArrowStorage, "can_open", lambda uri: False)
