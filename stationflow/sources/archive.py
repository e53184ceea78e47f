"""Read a directory of raw files as the ``archive_files`` table: ``file_path``, ``modified_at`` and ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationflow.operators.rows import literal_rows
from stationflow.sources.storage import StoragePath

_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json*", "recursiveFileLookup": True}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every unprocessed file, regardless of age.

    By default, Spark skips files that are more than a week older than the latest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_archive(
    spark: SparkSession, archive_dir: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Recursively read plain or gzipped JSON files, one row per file, with paths relative to ``archive_dir``.

    Pass a reader from ``build_file_stream_reader`` to read incrementally. Zero-byte files produce no rows;
    see ``list_empty_files``.
    """
    files = (stream_reader or spark.read).text(
        archive_dir, wholetext=True, **_JSON_READ_OPTIONS
    )
    return files.select(
        relative_path(StoragePath(spark, archive_dir)).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def list_empty_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``file_path`` of each zero-byte JSON file. Spark lists these but never assigns them to a task."""
    files = spark.read.load(archive_dir, "binaryFile", **_JSON_READ_OPTIONS)
    root = StoragePath(spark, archive_dir)
    file_uris = literal_rows(
        spark, [(uri,) for uri in files.inputFiles()], "uri string"
    )
    return file_uris.select(relative_path(root, "uri").alias("file_path")).subtract(
        files.select(relative_path(root))
    )


def relative_path(root: StoragePath, uri_col: str = "_metadata.file_path") -> Column:
    """Convert a file URI column to a path relative to ``root``. Defaults to each row's source file."""
    # In a URI, a plus sign is a literal rather than an encoded space, and an empty authority may be omitted.
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri_col, r"\A(\w+:)///", "$1/"), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(path, F.lit(len(root.qualified()) + 2))
