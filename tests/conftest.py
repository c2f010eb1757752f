"""Shared Spark session and registry fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.registries import write_edge_case_registry, write_registry

# Query planning and code generation dominate test time. These settings cut that overhead without affecting results.
TEST_SPARK_CONF = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("needscope-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A registry of about 30,000 interviews."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A registry of about 3,000 interviews."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A registry of a few hundred edge-case rows: ties, nulls, duplicates and unusual strings."""
    return write_edge_case_registry(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A registry with dimension tables but no interviews, changes or uploads."""
    return write_registry(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty registries."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def populated_dir(request) -> str:
    """Parametrize a test over registries large enough to fit models but small enough for brute-force checks."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def registry(tmp_path_factory):
    """A factory that writes a registry from rows keyed by table name and returns its directory."""
    return lambda **tables: write_registry(
        tmp_path_factory.mktemp("registry"), **tables
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
