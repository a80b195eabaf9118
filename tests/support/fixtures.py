"""Shared pytest fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from lakewright import Warehouse, build_session
from tests.support.rough_tables import write_empty_tables, write_edge_case_tables

# Tests run many short queries, so the optimising JIT compiler is not worth its overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Disable automatic broadcast joins and AQE partition coalescing so that Spark plans as it would for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with different, unusual session and JVM time zones to expose dependence on either."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Kathmandu {_FAST_STARTUP_JVM_OPTIONS}",
    }
    session = build_session("lakewright-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of a new, empty database. Derby ships with Spark and runs in-process, needing no server."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    """Return a directory of sample tables large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of sample tables with injected nulls, duplicates, ties, unusual strings and hot keys."""
    return write_edge_case_tables(Path(data_dir), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    """Return a directory of empty tables with the same schemas as the sample tables."""
    return write_empty_tables(Path(data_dir), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_sorts(spark):
    """Lower the per-task sort size so that sorting a few thousand rows requires several tasks."""
    spark.conf.set("spark.lakewright.sort.bytes", 100_000)
    yield
    spark.conf.unset("spark.lakewright.sort.bytes")


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)
