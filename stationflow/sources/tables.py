"""Batch and streaming readers for the input tables, based on their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.checks import require_columns
from stationflow.schemas import INPUT_TABLES, to_ddl
from stationflow.sources.archive import build_file_stream_reader


def read_dataset(
    spark: SparkSession,
    path: str,
    required_cols: Iterable[str] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Read a Parquet dataset, raising an error that lists any missing required columns.

    With a glob ``pattern``, matching files are read recursively. Without one, partition discovery
    turns ``key=value`` directory names into columns.
    """
    options = (
        {"recursiveFileLookup": "true", "pathGlobFilter": pattern} if pattern else {}
    )
    df = spark.read.options(**options).parquet(path)
    require_columns(df, required_cols, path)
    return df


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, pattern: str | None = None
) -> DataFrame:
    """Read the input table ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return read_dataset(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_TABLES[table_name], pattern
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(INPUT_TABLES[table_name])
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")
