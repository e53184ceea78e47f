"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from stationflow.schemas import INPUT_TABLES

_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each input table found in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert equal schemas and rows, ignoring row order, with a float tolerance of 1e-9; return the row count."""
    with connect(data_dir) as connection:
        connection.register("spark_rows", result_df.toArrow())
        connection.execute(f"CREATE TABLE sql_rows AS {query}")
        actual_types, expected_types = (
            _get_column_types(connection, name) for name in ("spark_rows", "sql_rows")
        )
        assert actual_types == expected_types, f"{actual_types} != {expected_types}"
        actual, expected = (
            _fetch_sorted_table(connection, name, actual_types)
            for name in ("spark_rows", "sql_rows")
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, data_type in actual_types:
        actual_column, expected_column = actual[name], expected[name]
        if data_type in _FLOAT_TYPES:
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_column, expected_column, strict=True)
                )
                if a != b
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")
    return len(actual)


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: str
) -> list[tuple[str, str]]:
    return [
        (name, data_type)
        for name, data_type, *_ in connection.execute(f"DESCRIBE {table}").fetchall()
    ]


def _fetch_sorted_table(
    connection: duckdb.DuckDBPyConnection,
    table: str,
    column_types: list[tuple[str, str]],
) -> pa.Table:
    sort_columns = sorted(column_types, key=lambda column: column[1] in _FLOAT_TYPES)
    order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
    return connection.sql(f"SELECT * FROM {table} ORDER BY {order_by}").to_arrow_table()


def compare_all(
    spark: SparkSession,
    data_dir: str,
    cases: Mapping[str, tuple[Callable[..., DataFrame], str]],
) -> dict[str, Future[int]]:
    """Compare each job with its reference query, four at a time because query planning dominates small jobs."""

    def compare(job: Callable[..., DataFrame], query: str) -> int:
        return assert_matches_sql(job(spark, data_dir), query, data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, *case) for name, case in cases.items()}


def get_selected_case_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each collected test that uses the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
