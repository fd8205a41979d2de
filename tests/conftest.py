"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from feedmill.scratch import Scratch
from feedmill.session import session_builder
from feedmill.warehouse import open_warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST and a half-hour UTC offset, to expose time zone dependence."""
    session = (
        session_builder("feedmill-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def start_queries(request, spark):
    """Yield a function that submits the ``query`` of each selected test in the module and returns the futures.

    On small tables a query mostly waits on short Spark jobs, so running several in a thread pool saves minutes.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    queries = [
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield lambda data_dir: {
        query: pool.submit(query, spark, str(data_dir)) for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def shards() -> int:
    return 1


@pytest.fixture
def warehouse(spark, shards):
    return open_warehouse(spark, replace(open_warehouse(spark).settings, shards=shards))


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir
