"""Shared fixtures: the Spark session and the test dataset directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import Phase, settings
from payloom.operators.lookup import BROADCAST_LIMIT_SETTING
from payloom.queries.dataset import Dataset
from payloom.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import QueryOutcome, physical_plan, write_dataset

# Each example runs a Spark job over a batch of values, so use few examples and skip shrinking.
settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "payloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small dataset of edge-case values and return its directory."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty and return its directory."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the queries of the module's selected tests concurrently, as tiny jobs mostly wait."""

    def run_query(data_dir, query, args, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = query(session, data_dir, *args)
        return QueryOutcome(data_dir, physical_plan(result_df), result_df.toArrow())

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module and (mark := item.get_closest_marker("query")):
            dir_fixture, *run_args = mark.args
            if dir_fixture == "sample_dir" and "TEST_DATA_DIR" not in os.environ:
                continue
            futures[item] = pool.submit(
                run_query, request.getfixturevalue(dir_fixture), *run_args
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_queries):
    """Return the outcome of the query that the test declares with ``runs_query``."""
    request.getfixturevalue(request.node.get_closest_marker("query").args[0])
    return started_queries[request.node].result()


@pytest.fixture
def no_broadcasts(spark):
    """Treat every lookup table as too large to broadcast, as it may be on a cluster."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
