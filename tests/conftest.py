"""Shared fixtures, including the Spark session and sample tables."""

import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from gatehold.runtime import build_session
from gatehold.sources.folder import Journal
from gatehold.sources.warehouse import Warehouse
from tests.building import LandingZone


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables("sf0.01")


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def store(spark, warehouse):
    return Warehouse(spark, warehouse)


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "tables")


@pytest.fixture
def stopping(monkeypatch):
    """Provide a context manager that injects a failure when a job commits under a given path.

    The failure is raised just before the commit, or just after it if ``published`` is true.
    """
    original_add = Journal.add

    @contextmanager
    def fail_on_commit(path: str, after_successes: int = 0, published: bool = False):
        commit_counter = itertools.count()

        def failing_add(journal, *args):
            should_fail = (
                f"/{path}/" in f"{journal.path}/"
                and next(commit_counter) >= after_successes
            )
            if published or not should_fail:
                original_add(journal, *args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Journal, "add", failing_add)
            yield

    return fail_on_commit


@pytest.fixture(scope="module")
def ahead_of_time(request):
    """Run a module's selected test cases concurrently, since one small job leaves most cores idle.

    Yields a callable that submits a function once per case, with that case's parameters, and
    returns a getter that blocks until a given case's result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    executor = ThreadPoolExecutor(4)

    def submit_cases(run_case):
        futures = [executor.submit(run_case, **case) for case in cases]
        return lambda **case: futures[cases.index(case)].result()

    yield submit_cases
    executor.shutdown(cancel_futures=True)
