"""Helpers for locating tokenizer files and materializing intermediate DataFrames with low disk usage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stationflow.session import create_scratch_folder
from stationflow.sources.storage import StoragePath

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the URI of a tokenizer file in a local directory, which defaults to ``TOKENIZER_DIR``."""
    return (
        f"file://{Path(directory or os.environ['TOKENIZER_DIR'], filename).resolve()}"
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet for the lifetime of the application and clean up its shuffle files."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession) / "rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``settle``, and delete its tables on exit."""
    scratch_dir = create_scratch_folder(spark)
    table_ids = count()
    try:
        yield lambda df: _write_and_read(df, scratch_dir / f"table-{next(table_ids)}")
    finally:
        scratch_dir.discard()


def _write_and_read(df: DataFrame, path: StoragePath) -> DataFrame:
    # Clean up shuffle files eagerly. Otherwise they remain until garbage collection and accumulate across steps.
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(str(path))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
