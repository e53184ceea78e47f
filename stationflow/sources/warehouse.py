"""Named, versioned tables on shared storage, with write modes for scheduled jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.errors import (
    AlreadyExistsError,
    DataQualityError,
    NotFoundError,
    SchemaError,
)
from stationflow.functions.columns import is_true
from stationflow.functions.instants import DAY, EPOCH
from stationflow.operators.checks import require_empty, require_same_schema
from stationflow.operators.compare import table_diff
from stationflow.operators.forecast_archive import station_forecasts
from stationflow.operators.keys import first_by
from stationflow.operators.rows import compute_time_bounds
from stationflow.session import materialize
from stationflow.sources.storage import ScratchFolder, StoragePath
from stationflow.sources.versions import VersionRecord, VersionLog

Check = Callable[[DataFrame], object]

# The CSV options preserve padded, empty and multiline strings because identifiers must match exactly.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, file format, sort order and comments.

    ``day_of`` is an alternative to ``partition_by`` that partitions by the UTC date of a timestamp column, so the
    table can be read and replaced by time range. ``sorted_by`` records the sort order applied by compaction.
    """

    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    comment: str = ""
    column_comments: Mapping[str, str] = field(default_factory=dict)
    day_of: str | None = None
    sorted_by: Sequence[str] = ()


DEFAULT_LAYOUT = TableLayout()

# Maps each view kind to the function that builds it from its source tables.
VIEW_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "station_forecasts": station_forecasts
}

_DAY = "utc_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH = "batch-"


class MergeResult(NamedTuple):
    """The number of rows inserted by a merge, and the table's rows within the batch's time range."""

    inserted: int
    rows: DataFrame


class Table:
    """A versioned table. Replacing it publishes a new version; files are never overwritten or deleted."""

    def __init__(self, root: StoragePath) -> None:
        self.name = root.name
        self.spark = root.spark
        self._versions = VersionLog(root)

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return next(self._versions.history(), None) is not None

    @property
    def folder(self) -> StoragePath:
        """The current version's data directory."""
        return self._versions.folder(self._current())

    @property
    def schema(self) -> StructType:
        """The declared schema. Columns added after a file was written are read as null for that file."""
        return StructType.fromJson(self._current()["schema"])

    @property
    def layout(self) -> TableLayout:
        """The current version's partitioning, format and comments."""
        return TableLayout(**self._current()["layout"])

    def read(self) -> DataFrame:
        """Read the current version."""
        record = self._current()
        return self._load([record["folder"], *record.get("kept", [])], record)

    def between(
        self, time: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read rows within optional inclusive bounds, pruning partitions if ``time`` is the ``day_of`` column."""
        return self._days_around(time, start, end).filter(
            _is_in_time_range(time, start, end)
        )

    def has_appended_batches(self) -> bool:
        """Return whether the current version contains appended batches."""
        record = self._current()
        folders = self._parts(record) if self.layout.day_of else [record["folder"]]
        return any(
            name.startswith(_BATCH)
            for folder in folders
            for name in (self._versions.home / folder).children()
        )

    def partitions(self) -> list[str]:
        """List the first partition column's non-null values from directory names, sorted lexicographically."""
        values = (name.partition("=")[2] for name in self.folder.children())
        return [value for value in values if value not in ("", _NULL_PARTITION)]

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream."""
        schema = self.schema
        return (
            self.spark.readStream.schema(schema)
            .parquet(str(self.folder))
            .select(*schema.names)
        )

    def declare(self, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT) -> None:
        """Create an empty table if it does not exist; otherwise add any missing columns to its schema."""
        if not self.exists():
            folder = self._versions.new_folder()
            folder.make_folder()
            self._publish(folder, schema, layout)
            return
        current_schema = self.schema
        new_fields = [
            column for column in schema if column.name not in current_schema.names
        ]
        if new_fields:
            self._publish(
                self.folder,
                StructType([*current_schema, *new_fields]),
                self.layout,
                self._current().get("kept", []),
            )

    def replace(
        self,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        check: Check | None = None,
        chronological: bool = False,
    ) -> DataFrame:
        """Replace the table's data and schema with ``df``, and read the new version back.

        ``check`` validates the written rows before they are published; if it raises, the previous version stays
        active. Set ``chronological`` to skip the date-partitioning shuffle when each task already holds a
        contiguous time range.
        """
        return self._write_version(df, layout, check, chronological=chronological)

    def replace_between(
        self,
        df: DataFrame,
        start: datetime | None,
        end: datetime | None,
        layout: TableLayout,
        check: Check | None = None,
    ) -> DataFrame:
        """Replace rows whose ``layout.day_of`` is within optional inclusive bounds, and return the full table.

        Only date partitions that overlap the range are rewritten and validated. The new version reuses the rest.
        """
        in_range = _is_in_time_range(layout.day_of, start, end)
        retained_partitions = []
        output_df = df.filter(in_range)
        if self.exists():
            require_same_schema(self.schema, df.schema)
            output_df = output_df.unionByName(
                self._days_around(layout.day_of, start, end).filter(~is_true(in_range))
            )
            if self.layout.day_of == layout.day_of:
                retained_partitions = [
                    path
                    for path in self._parts(self._current())
                    if not _partition_overlaps_range(path, start, end)
                ]
        self._write_version(output_df, layout, check, retained_partitions)
        return self.read()

    def create(
        self,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        check: Check | None = None,
    ) -> DataFrame:
        """Create a write-once table. Raise if it already exists or the written and computed row counts differ."""
        if self.exists():
            raise AlreadyExistsError(f"table {self.name} already exists")
        observation = Observation()

        def validate_write(written_df: DataFrame) -> None:
            written_count = written_df.count()
            expected_count = observation.get["rows"]
            if written_count != expected_count:
                raise DataQualityError(
                    f"{self.name}: computed {expected_count} rows but saved {written_count}"
                )
            if check:
                check(written_df)

        return self.replace(
            df.observe(observation, F.count("*").alias("rows")), layout, validate_write
        )

    def create_or_verify(
        self,
        df: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        check: Check | None = None,
    ) -> DataFrame:
        """Create the table, or verify that its existing schema and rows match ``df``, including duplicates."""
        if not self.exists():
            return self.create(df, layout, check)
        existing_df = self.read()
        require_empty(
            table_diff(existing_df, df), f"table {self.name} differs from its rebuild"
        )
        return existing_df

    def append(self, df: DataFrame, layout: TableLayout = DEFAULT_LAYOUT) -> DataFrame:
        """Append to a table without ``partition_by``, creating it with ``layout`` if needed; return the full table.

        Rows are written to a hidden staging directory that is then renamed, so the append is atomic. For tables
        partitioned with ``day_of``, it is atomic per partition.
        """
        self._add(df, layout)
        return self.read()

    def insert_absent(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        time: str,
        layout: TableLayout = DEFAULT_LAYOUT,
    ) -> MergeResult:
        """Run an idempotent, insert-only merge that adds one row for each new key.

        The batch is deduplicated by keeping the row that sorts first for each key, and key matching is null-safe.
        ``time`` must be a timestamp column in ``keys``; the table scan is limited to the batch's time range.
        """
        return self.append_once(first_by(batch_df, keys), keys, time, layout)

    def append_once(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        time: str,
        layout: TableLayout = DEFAULT_LAYOUT,
    ) -> MergeResult:
        """Append all rows whose key is not already in the table, without deduplicating within the batch."""
        if not (self.exists() and self._parts(self._current())):
            written_df = self.append(batch_df, layout)
            return MergeResult(written_df.count(), written_df)
        batch_df = materialize(batch_df)
        time_bounds = compute_time_bounds(batch_df, time) or (EPOCH, EPOCH)

        def read_time_range() -> DataFrame:
            return self._days_around(time, *time_bounds).filter(
                _is_in_time_range(time, *time_bounds) | F.isnull(time)
            )

        existing_keys = (
            read_time_range().select(F.struct(*keys).alias("_key")).distinct()
        )
        inserts_df = materialize(
            batch_df.join(existing_keys, F.struct(*keys) == F.col("_key"), "left_anti")
        )
        if inserted_count := inserts_df.count():
            self._add(inserts_df, layout)
        return MergeResult(inserted_count, read_time_range())

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, for cleanup by a storage lifecycle rule."""
        record = self._current()
        retained_partitions, unreferenced = record.get("kept", []), []
        for folder in self._versions.folders():
            if any(path.startswith(f"{folder.name}/") for path in retained_partitions):
                unreferenced += [
                    folder / name
                    for name in folder.children()
                    if f"{folder.name}/{name}" not in retained_partitions
                ]
            elif folder.name != record["folder"]:
                unreferenced.append(folder)
        return [str(folder) for folder in unreferenced]

    def _current(self) -> VersionRecord:
        record = next(self._versions.history(), None)
        if record is None:
            raise NotFoundError(
                f"table {self.name} has not been published in {self._versions.home}"
            )
        return record

    def _add(self, df: DataFrame, layout: TableLayout) -> None:
        if not self.exists():
            self.replace(df, layout)
            return
        require_same_schema(self.schema, df.schema)
        folder = self.folder
        layout = replace(self.layout, sorted_by=())
        batch_name = f"{_BATCH}{uuid.uuid4().hex}"
        if layout.partition_by:
            raise SchemaError(
                f"table {self.name} is partitioned, and takes rows only from a stream or as whole days"
            )
        staging_dir = ScratchFolder(self._versions.home / "_drafts")
        _save(df, staging_dir / batch_name, layout)
        for partition in (
            (staging_dir / batch_name).children() if layout.day_of else [""]
        ):
            (folder / partition).make_folder()
            (staging_dir / batch_name / partition).move_to(
                folder / partition / batch_name
            )
        staging_dir.discard()

    def _write_version(
        self,
        df: DataFrame,
        layout: TableLayout,
        check: Check | None,
        retained_partitions: Sequence[str] = (),
        chronological: bool = False,
    ) -> DataFrame:
        for name, comment in layout.column_comments.items():
            df = df.withMetadata(name, {"comment": comment})
        folder = self._versions.new_folder()
        _save(df, folder, layout, chronological)
        written_df = self._load([folder.name], _build_table_metadata(df.schema, layout))
        if check:
            check(written_df)
        self._publish(folder, df.schema, layout, retained_partitions)
        return written_df

    def _publish(
        self,
        folder: StoragePath,
        schema: StructType,
        layout: TableLayout,
        retained_partitions: Sequence[str] = (),
    ) -> None:
        self._versions.publish(
            folder, kept=retained_partitions, **_build_table_metadata(schema, layout)
        )

    def _parts(self, record: VersionRecord) -> list[str]:
        """List a version's data paths relative to the table root. With ``day_of``, these are date partitions."""
        version_paths = (
            f"{record['folder']}/{name}"
            for name in self._versions.folder(record).children()
        )
        return [*version_paths, *record.get("kept", [])]

    def _days_around(
        self, time: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read partitions overlapping the range plus the null partition, or the full table if it cannot be pruned."""
        record = self._current()
        if record["layout"].get("day_of") != time:
            return self.read()
        return self._load(
            [
                path
                for path in self._parts(record)
                if _partition_overlaps_range(path, start, end)
            ],
            record,
        )

    def _load(self, folders: Sequence[str], metadata: VersionRecord) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        layout = TableLayout(**metadata["layout"])
        reader = (
            self.spark.read.format(layout.file_format)
            .schema(schema)
            .options(**FORMAT_OPTIONS[layout.file_format])
        )
        paths = [str(self._versions.home / folder) for folder in folders]
        if layout.partition_by:
            return reader.load(paths).select(*schema.names)
        return reader.load(paths, recursiveFileLookup=True)


def _build_table_metadata(schema: StructType, layout: TableLayout) -> VersionRecord:
    return {"schema": schema.toNullable().jsonValue(), "layout": asdict(layout)}


def _is_in_time_range(
    time: str, start: datetime | None, end: datetime | None
) -> Column:
    ts = F.col(time)
    return (ts.isNotNull() if start is None else ts >= start) & (
        ts.isNotNull() if end is None else ts <= end
    )


def _partition_overlaps_range(
    partition_path: str, start: datetime | None, end: datetime | None
) -> bool:
    day = partition_path.rpartition("=")[2]
    start_date, end_date = (
        bound.astimezone(UTC).date().isoformat() if bound else day
        for bound in (start, end)
    )
    return day == _NULL_PARTITION or start_date <= day <= end_date


def _save(
    df: DataFrame, folder: StoragePath, layout: TableLayout, chronological: bool = False
) -> None:
    partition_cols = list(layout.partition_by)
    if layout.day_of:
        utc_date = F.date_from_unix_date(
            F.floor(F.unix_seconds(layout.day_of) / DAY.total_seconds()).cast("int")
        )
        df = df.withColumn(_DAY, utc_date)
        partition_cols = [_DAY]
    if layout.sorted_by:
        # Use input position as a tiebreaker so that even heavily skewed sort keys are split across files.
        repartitioned_df = df.repartitionByRange(
            *layout.sorted_by, F.monotonically_increasing_id()
        )
        df = repartitioned_df.sortWithinPartitions(*partition_cols, *layout.sorted_by)
    elif layout.day_of and not chronological:
        # Rebalance to avoid one file per task per date. Large partitions are split and small ones are coalesced.
        df = df.hint("rebalance", _DAY)
    writer = df.write.format(layout.file_format).options(
        **FORMAT_OPTIONS[layout.file_format]
    )
    writer.partitionBy(*partition_cols).save(str(folder))


class View:
    """A persisted view definition for results too large to materialize, readable by name from any later session."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name, self._warehouse = name, warehouse
        self._versions = VersionLog(warehouse.root / "views" / name)

    def exists(self) -> bool:
        """Return whether the view has been published."""
        return next(self._versions.history(), None) is not None

    def publish(self, kind: str, tables: Sequence[str], rows: int) -> DataFrame:
        """Publish and return the view, recording its ``VIEW_BUILDERS`` key, source tables and row count."""
        self._versions.publish(self._versions.home, kind=kind, tables=tables, rows=rows)
        return self.read()

    def tables(self) -> list[DataFrame]:
        """Read the view's source tables."""
        return [
            self._warehouse.table(name).read() for name in self.definition["tables"]
        ]

    def read(self) -> DataFrame:
        """Return the view as a lazily evaluated DataFrame."""
        return VIEW_BUILDERS[self.definition["kind"]](*self.tables())

    @property
    def definition(self) -> VersionRecord:
        """The view's ``kind``, source ``tables``, and row count (``rows``) at publish time."""
        if not self.exists():
            raise NotFoundError(f"view {self.name} has not been published")
        return next(self._versions.history())


class Warehouse:
    """The tables, stream checkpoints, models and exports of one environment."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.root / "tables" / name)

    def table_names(self) -> list[str]:
        """List the names of published tables."""
        return [
            name
            for name in (self.root / "tables").children()
            if self.table(name).exists()
        ]

    def stream_progress(self, table_name: str) -> str:
        """Return the checkpoint location of the single streaming query that writes to a table."""
        return str(self.root / "streams" / table_name)

    def view(self, name: str) -> View:
        """Return a handle to the named view, which may not exist yet."""
        return View(self, name)

    def view_names(self) -> list[str]:
        """List the names of published views."""
        return [
            name
            for name in (self.root / "views").children()
            if self.view(name).exists()
        ]

    def register_views(self) -> list[str]:
        """Register every table and view as a temp view of the same name for ``spark.sql``, and return the names."""
        sources = [
            *map(self.table, self.table_names()),
            *map(self.view, self.view_names()),
        ]
        for source in sources:
            source.read().createOrReplaceTempView(f"`{source.name}`")
        return [source.name for source in sources]
