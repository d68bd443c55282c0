"""Shared test fixtures. Set TEST_DATA_DIR to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import odd_tables, worked_tables
from tests.building import write_tables
from waitscope import build_session
from waitscope.plans.joins import TILE_ROWS_SETTING
from waitscope.plans.ordering import HOT_GROUP_ROWS_SETTING
from waitscope.queries import Query
from waitscope.warehouse import Warehouse

# Force queries on the dirty tables onto the large-data code paths, in a time zone with DST.
STRESS_SETTINGS = {
    HOT_GROUP_ROWS_SETTING: "12",
    TILE_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.session.timeZone": "America/Toronto",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), worked_tables.TABLES)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session", autouse=True)
def background_queries(request, spark) -> Iterator[dict[str, Future]]:
    """Start the `query_result` queries in background threads to use cores other tests leave idle."""

    def run_query(query: Query, data_dir: str, settings: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return query(session, data_dir).toArrow()

    def submit_query(query: Query, tables: str) -> Future:
        settings = STRESS_SETTINGS if tables == "odd_dir" else {}
        return pool.submit(run_query, query, request.getfixturevalue(tables), settings)

    tests = [
        item for item in request.session.items if "query_result" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {test.nodeid: submit_query(**test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(request, background_queries) -> pa.Table:
    """Return the result of the test's `query` on the data directory fixture named by `tables`."""
    return background_queries[request.node.nodeid].result()
