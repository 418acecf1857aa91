"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loadwright.frames import create_literal_df
from loadwright.session import build_session
from loadwright.warehouse import Warehouse
from tests.odd_sources import generate_edge_case_tables
from tests.support import setting, write_sources


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the source tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", shuffle_partitions=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sources(spark, data_root, tmp_path_factory) -> dict[str, Path]:
    """Return the source directories for the standard, edge-case and empty datasets."""
    return {
        "ordinary": data_root / "sf0.001",
        "awkward": write_sources(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_sources(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def connection(spark, tmp_path_factory) -> dict[str, str]:
    """Return JDBC options for an in-memory Derby database embedded in the driver JVM."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return {"url": "jdbc:derby:memory:sources;create=true"}


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["small_right_side", "large_right_side"])
def either_size(request):
    """Run a test with both broadcast and shuffle joins."""
    if request.param == "large_right_side":
        request.getfixturevalue("no_broadcast")
