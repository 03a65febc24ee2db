"""Shared fixtures, and hooks that run independent Spark tests concurrently.

A single test's jobs are too small to saturate the machine, so tests that only need ``spark`` and directory fixtures
run in a thread pool, each with its own session. Tests that use patching or capturing run sequentially afterwards.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import shops
from tillwise.plans.outputs import Outputs
from tillwise.session import build_session

INDEPENDENT_FIXTURES = {"spark", "data_root", "data_dirs", "tmp_path", "outputs"}
THREADS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        # Thousands of plans each run once on a few rows, so prefer fast compilation and small pages to peak speed.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input directories of the sample dataset and three small edge-case datasets."""
    datasets = {
        "awkward": shops.make_edge_case_tables(),
        "blank": shops.make_null_tables(),
        "empty": {},
    }
    dirs = {
        name: shops.write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return {"sample": str(data_root / "sf0.01"), **dirs}


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "output"))


def _get_fixture_names(test: pytest.Function) -> set[str]:
    return set(inspect.signature(test.obj).parameters) - set(_get_test_params(test))


def _get_test_params(test: pytest.Function) -> dict[str, object]:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _is_independent(test: pytest.Function) -> bool:
    return {"spark"} <= _get_fixture_names(test) <= INDEPENDENT_FIXTURES


@pytest.fixture(scope="session", autouse=True)
def started_tests(request, tmp_path_factory):
    """Submit all selected independent tests to a thread pool and yield their futures, keyed by test."""
    pool, futures = ThreadPoolExecutor(THREADS), {}
    for test in filter(_is_independent, request.session.items):
        session = request.getfixturevalue("spark").newSession()
        test_dir = tmp_path_factory.mktemp("test")
        overrides = {
            "spark": session,
            "tmp_path": test_dir,
            "outputs": Outputs(session, str(test_dir / "output")),
        }
        fixtures = {
            name: overrides.get(name) or request.getfixturevalue(name)
            for name in _get_fixture_names(test)
        }
        futures[test] = pool.submit(test.obj, **fixtures, **_get_test_params(test))
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda test: not _is_independent(test))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted test instead of calling it again."""
    if future := pyfuncitem.funcargs["started_tests"].get(pyfuncitem):
        future.result()
        return True
    return None
