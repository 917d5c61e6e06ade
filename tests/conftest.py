"""Shared fixtures for the Spark session and test directories."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortforge import Warehouse, build_session
from cohortforge.schemas import SOURCE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_rows, get_sample_dir, read_table_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Xms2g -Dderby.system.home={temp_dir}",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """Return a data directory path for the test to populate."""
    return str(tmp_path / "data")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with the smallest sample tables plus the edge-case rows."""
    temp_dir = tmp_path_factory.mktemp("odd")
    for name in SOURCE_SCHEMAS:
        add_rows(temp_dir, name, read_table_rows(get_sample_dir("sf0.001"), name))
        add_rows(temp_dir, name, EDGE_CASE_ROWS[name])
    return str(temp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every source table exists but is empty."""
    temp_dir = tmp_path_factory.mktemp("empty")
    for name in SOURCE_SCHEMAS:
        add_rows(temp_dir, name, [])
    return str(temp_dir)
