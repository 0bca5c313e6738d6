from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ledgerflow.operators.joins import BROADCAST_SETTING
from ledgerflow.queries import all_queries
from ledgerflow.session import build_session
from tests import made_up

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}
# Simulate the query plans of a large cluster, and override settings that the library must not depend on.
STRESS_SPARK_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(
        "ledgerflow-tests", "local[*]", {**LOCAL_SPARK_CONF, **dir_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in STRESS_SPARK_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, or skip the test if `TEST_DATA_DIR` is not set."""
    return _sample_folder() or pytest.skip("TEST_DATA_DIR is not set")


def _sample_folder() -> str | None:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return str(Path(data_dir, "sf0.01")) if data_dir else None


class Dataset(NamedTuple):
    session: SparkSession
    folder: str | None


@pytest.fixture(scope="session")
def datasets(spark, harsh_spark, tmp_path_factory) -> dict[str, Dataset]:
    edge_case_dir = made_up.write_tables(
        tmp_path_factory.mktemp("awkward"),
        made_up.generate_edge_case_tables(),
        n_files=3,
    )
    return {
        "sample": Dataset(spark, _sample_folder()),
        "awkward": Dataset(harsh_spark, edge_case_dir),
        "empty": Dataset(
            spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
        ),
    }


class QueryRun(NamedTuple):
    folder: str
    table: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()


@pytest.fixture(scope="module")
def query_runs(request, datasets) -> Iterator[dict]:
    """Run the queries for a module's selected tests concurrently, since each spends most of its time waiting."""

    def run_query(name: str, dataset: str) -> QueryRun:
        session, folder = datasets[dataset]
        return QueryRun(folder, all_queries()[name](session, folder).toArrow())

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        unique_cases = dict.fromkeys((case["query"], case["dataset"]) for case in cases)
        yield {
            case: pool.submit(run_query, *case)
            for case in unique_cases
            if datasets[case[1]].folder
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(query_runs, query: str, dataset: str) -> QueryRun:
    """Return the result of the test's `query` on its `dataset`."""
    if (query, dataset) not in query_runs:
        pytest.skip("TEST_DATA_DIR is not set")
    return query_runs[query, dataset].result()
