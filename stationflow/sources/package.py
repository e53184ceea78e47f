"""Write and verify portable data packages: zstd Parquet tables, a manifest, and per-file checksums.

manifest.json   each table's directory, primary key, schema and row count; written last
checksums/      JSON Lines with the relative path, size and SHA-256 of every data file
tables/<name>/  the data files
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationflow.errors import AlreadyExistsError
from stationflow.functions.columns import to_aliased_columns
from stationflow.operators.checks import require_valid
from stationflow.operators.manifests import MANIFEST, VERIFIED, verify_files
from stationflow.operators.rows import literal_rows
from stationflow.session import map_concurrently
from stationflow.sources.archive import relative_path
from stationflow.sources.storage import StoragePath

# Each file is hashed as a single binary value, so keep files well below Spark's 2 GB limit per value.
ROWS_PER_FILE = 2_000_000
_CHECKSUM_SCHEMA = "package string, relative_path string, size bigint, sha256 string"


@dataclass(frozen=True)
class Dataset:
    """A table to include in a package."""

    name: str
    rows: DataFrame
    key: Sequence[str]


def write_package(datasets: Sequence[Dataset], root: StoragePath) -> None:
    """Write the tables, checksums and manifest to ``root``, which must not already exist."""
    if root.exists():
        raise AlreadyExistsError(f"{root} already exists")
    table_entries = map_concurrently(
        root.spark, lambda dataset: _write_table(dataset, root), datasets
    )
    _compute_checksums(root).write.json(str(root / "checksums"))
    (root / MANIFEST).write_json(
        {"format_version": 1, "checksums": "checksums", "tables": table_entries}
    )


def _write_table(dataset: Dataset, root: StoragePath) -> dict[str, object]:
    table_dir = f"tables/{dataset.name}"
    observation = Observation()
    observed_df = dataset.rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(
        compression="zstd", maxRecordsPerFile=ROWS_PER_FILE
    ).parquet(str(root / table_dir))
    row_count = observation.get["rows"]
    require_valid(
        root.spark.read.schema(observed_df.schema).parquet(str(root / table_dir)),
        dataset.name,
        rows=row_count,
    )
    return {
        "dataset": dataset.name,
        "folder": table_dir,
        "primary_key": list(dataset.key),
        "row_count": row_count,
        "schema": dict(observed_df.dtypes),
    }


def _compute_checksums(root: StoragePath) -> DataFrame:
    """Compute the size and SHA-256 of every data file on the executors."""
    files = root.spark.read.load(
        str(root / "tables"), "binaryFile", recursiveFileLookup="true"
    )
    path = relative_path(root)
    return files.select(
        *to_aliased_columns(
            package=F.get(F.split(path, "/"), 1),
            relative_path=path,
            size="length",
            sha256="sha2(content, 256)",
        )
    )


def verify_package(root: StoragePath) -> DataFrame:
    """Return one row per manifest table with its file count, total size, and whether all files pass verification."""
    manifest = (root / MANIFEST).read_json()
    expected_checksums = root.spark.read.json(
        str(root / manifest["checksums"]), _CHECKSUM_SCHEMA
    )
    by_table = verify_files(expected_checksums, _compute_checksums(root)).groupBy(
        F.col("package").alias("dataset")
    )
    file_stats = by_table.agg(
        *to_aliased_columns(
            file_count="count(actual_size)",
            size_bytes="sum(actual_size)",
            is_verified=F.every(F.col("verdict") == VERIFIED),
        )
    )
    entries = [
        (t["dataset"], t["folder"], ",".join(t["primary_key"]), t["row_count"])
        for t in manifest["tables"]
    ]
    tables = literal_rows(
        root.spark,
        entries,
        "dataset string, folder string, primary_key string, row_count bigint",
    )
    return tables.join(file_stats, "dataset", "left").fillna(
        {"file_count": 0, "size_bytes": 0, "is_verified": False}
    )
