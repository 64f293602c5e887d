"""Shared fixtures for the Spark session, test datasets and query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fareline.session import build_session
from tests import odd_tables
from tests.support import Tables

DATASET_WRITERS = {"built": odd_tables.write, "empty": odd_tables.write_empty}

# Planning dominates query time on small tables, so run several queries concurrently.
PARALLEL_QUERIES = 5


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built,sf0.001,empty",
        help="the tables to query: 'built' odd rows, 'empty' ones, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("--tables").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone; this one has a DST gap in the generated data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("fareline-tests", "local[8, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    cache = {}

    def get_tables(name):
        if name not in cache:
            if name in DATASET_WRITERS:
                data_dir = tmp_path_factory.mktemp(name)
                DATASET_WRITERS[name](data_dir)
            else:
                data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
            cache[name] = Tables(data_dir)
        return cache[name]

    return get_tables


@pytest.fixture
def tables(open_tables, table_set):
    return open_tables(table_set)


@pytest.fixture(scope="module")
def answers(request, spark, open_tables):
    """Submit the queries for all selected tests in a module and yield their futures."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "answer" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (params["query"], params["table_set"]) for params in selected_params
    )
    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        yield {
            (query, name): pool.submit(run_query, query, str(open_tables(name).folder))
            for query, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(answers, query, table_set):
    """Return the result of the test's query on its dataset as an Arrow table."""
    return answers[query, table_set].result()
