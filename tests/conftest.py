"""Shared test fixtures, including the Spark session and two input datasets."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from lonepine.session import TABLE_BUCKETS, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    SMALL_TASKS_CONF,
    physical_plan,
    session_settings,
)

pytest.register_assert_rewrite("tests.forest_checks")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # As on a cluster, workers must not import the package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            TABLE_BUCKETS: "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    """Return the directory of the smallest realistic dataset."""
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def small_tasks(configure):
    """Lower the task size limits so that the largest test groups are treated as skewed."""
    configure(SMALL_TASKS_CONF)


@pytest.fixture
def as_on_a_cluster(configure, small_tasks):
    """Force the large-table code paths: split skewed groups and disable broadcasts."""
    configure(NO_BROADCAST_CONF)


@pytest.fixture
def write_plans(monkeypatch, configure):
    """Capture the physical plan of every Parquet write."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
