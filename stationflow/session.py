"""Spark session setup, shared scratch space and lineage truncation that tolerates executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stationflow.errors import StationflowError
from stationflow.sources.storage import ScratchFolder, StoragePath

Item = TypeVar("Item")
Result = TypeVar("Result")

PREFERRED_CONF = {
    # These tables compress 10x or more, so even a small Parquet file is worth splitting across cores and
    # must not be mistaken for a table that is small enough to broadcast.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.sources.fileCompressionFactor": "10",
    # Without this, Spark leaves a skewed key in one task when a join is followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# A status row takes about 7 bytes in Parquet, 30 in a shuffle and hundreds in memory. With Spark's default
# partition sizes, each task would hold gigabytes and spill to disk.
SPLIT_BYTES = 4 << 20
SPLIT_ROWS = 200_000
COMPACT_TABLE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 << 20),
    # Let a task that writes a few date partitions keep a file open for each, instead of sorting by date first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_SPLITS = "spark.stationflow.inputSplits"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BROADCAST_ROWS = 500_000

_shipped_app_ids: set[str] = set()
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the value set by spark-submit."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Data skipping on time filters needs min/max statistics, which Parquet keeps only for 64-bit timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Consecutive jobs share most of their generated code, so use a larger codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("stationflow").config(map=options)
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(
    spark: SparkSession, preferences: Mapping[str, str] = PREFERRED_CONF
) -> SparkSession:
    """Set the time zone to UTC, which calendar expressions assume, and apply ``preferences`` to unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in preferences.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(
    spark: SparkSession, input_bytes: int = 0, rows: int = 0
) -> None:
    """Start shuffles with at least one partition per input split; AQE coalesces the small ones.

    Pass ``rows`` for highly compressed inputs, where the byte size underestimates the data volume.
    """
    num_splits = max(input_bytes // SPLIT_BYTES, rows // SPLIT_ROWS)
    if num_splits > get_target_parallelism(spark):
        current_partitions = spark.conf.get(
            _INITIAL_PARTITIONS, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        if num_splits > int(current_partitions):
            spark.conf.set(_INITIAL_PARTITIONS, num_splits)
        spark.conf.set(_INPUT_SPLITS, num_splits)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder. The context's checkpoint
    folder is set as a side effect, so that ``checkpoint()`` and iterative fits can use it.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise StationflowError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stationflow-")
        StoragePath(spark, folder).discard_at_exit()
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a temporary folder on shared storage for the lifetime of this application."""
    return ScratchFolder(StoragePath(spark, get_shared_folder(spark)))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application, so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        folder = create_scratch_folder(spark)
        zip_path = folder / f"{package_dir.name}-{folder.name}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.qualified())
        _shipped_app_ids.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, to avoid recomputing it across actions.

    Unlike a cache, Parquet survives executor loss and supports column pruning and predicate pushdown per reader.
    """
    path = str(create_scratch_folder(df.sparkSession) / "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for driver garbage collection.

    Not thread-safe: the setting applies to the whole session while the context manager is active.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitioning. Best suited to small results."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def hint_join_by_size(df: DataFrame) -> DataFrame:
    """Checkpoint and count the smaller side of a join, then hint broadcast if it is small enough, else sort-merge.

    Use this when the other side has been exploded. Spark's size estimates ignore ``explode``, so without
    a hint it may broadcast the much larger side.
    """
    checkpointed_df = checkpoint_dataframe(df)
    return checkpointed_df.hint(
        "broadcast" if checkpointed_df.count() <= BROADCAST_ROWS else "merge"
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use before a row fan-out, which size-based planning cannot anticipate."""
    partition_counts = (
        spark.conf.get(key, None)
        for key in ("spark.sql.shuffle.partitions", _INPUT_SPLITS)
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *(int(count or 0) for count in partition_counts),
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 10,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short stages do not leave cores idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
