"""Fixtures shared by all tests."""

import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables
from wagenpark.session import session_builder
from wagenpark.sources.schemas import SCHEMAS
from wagenpark.storage.files import CommitLog

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # The tests run thousands of tiny jobs, so the optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
}


def sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("wagenpark-tests").config(map=LOCAL_SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Sample data directory with about 1,000 vehicles."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Sample data directory with about 10,000 vehicles."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Small synthetic data directory in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def many_partitions(spark):
    """Session with partition coalescing and auto-broadcast disabled, so small inputs are distributed like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure after files are written but before a commit whose path contains a given substring."""

    def inject_failure(path_substring):
        original_add = CommitLog.add
        failure_pending = [True]

        def add_or_fail(commit_log, *args, **kwargs):
            if failure_pending and path_substring in commit_log.path:
                failure_pending.clear()
                raise InterruptedError(commit_log.path)
            original_add(commit_log, *args, **kwargs)

        monkeypatch.setattr(CommitLog, "add", add_or_fail)

    return inject_failure
