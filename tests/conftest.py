"""Shared pytest fixtures, including the Spark session."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.rows import literal_rows
from stationflow.session import build_session
from stationflow.settings import Settings
from stationflow.sources.warehouse import Warehouse
from tests.builders import arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema string."""
    return partial(literal_rows, spark)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a named input table from dictionaries."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Return default settings with a temporary per-test warehouse."""
    return Settings(warehouse=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Return the warehouse that jobs write to when run with ``settings``."""
    return Warehouse(spark, settings.warehouse_root)
